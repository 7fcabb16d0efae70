"""Download, read and extract monthly ZIP archives.

Each archive is a row of ``archive_name``, ``anio``, ``mes`` and ``payload``. The payload holds either the archive's
bytes or a reference to its file. Referenced files have no size limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skymart.errors import MissingInputError
from skymart.functions.dates import parse_month_from_file_name
from skymart.model import MONTH_COLUMN, Period
from skymart.operators.months import month_range
from skymart.operators.relational import repartition_for_parallelism
from skymart.sources import files, task_io

# Pickle these helpers by value so that the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(task_io)

INSPECTION_SCHEMA = """
    error string,
    members array<struct<
        position: int, csv_name: string, file_name: string, size_bytes: bigint, line_feeds: bigint, sha256: string
    >>
"""


def _map_rows(
    df: DataFrame,
    passthrough_columns: list[str],
    row_fn: Callable[..., dict],
    result_ddl: str,
) -> DataFrame:
    """Call ``row_fn(**row)`` on each row; return ``passthrough_columns`` plus the result fields in ``result_ddl``."""
    schema = StructType(
        [df.schema[name] for name in passthrough_columns]
        + StructType.fromDDL(result_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                batch.slice(index, 1).to_pylist()[0] for index in range(batch.num_rows)
            )
            results = [
                {name: row[name] for name in passthrough_columns} | row_fn(**row)
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def download_archives(
    spark: SparkSession,
    url_template: str,
    period: Period,
    folder: str,
    *,
    connections: int = 4,
    attempts: int = 3,
    pause_seconds: float = 5,
) -> DataFrame:
    """Lazily download the monthly archives missing from ``folder``, returning one status row per month.

    ``url_template`` takes ``{year}`` and ``{month}`` placeholders. A failed download doesn't stop the others.
    """
    target_uri = files.to_pyarrow_uri(spark, folder)

    def download_month(anio: int, mes: int) -> dict:
        url = url_template.format(year=anio, month=mes)
        return task_io.download(
            url, target_uri, f"flights_{anio}_{mes:02d}.zip", attempts, pause_seconds
        )

    months = month_range(spark, period).selectExpr(
        f"year({MONTH_COLUMN}) AS anio", f"month({MONTH_COLUMN}) AS mes"
    )
    return _map_rows(
        months.repartition(connections),
        ["anio", "mes"],
        download_month,
        "status string, error string",
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ZIP files in a folder, parsing the year and month from names ending in ``_YEAR_MONTH.zip``."""
    return _list_archives(spark, spark.read, folder)


def stream_archive_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ZIP files as they arrive, with the same schema as ``read_archive_folder``."""
    source_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _list_archives(
        spark, files.stream_reader(spark, source_schema, files_per_batch), folder
    )


def _list_archives(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    if not files.exists(spark, folder):
        raise MissingInputError(
            f"There is no folder {folder}; download the archives first."
        )
    month_expr = parse_month_from_file_name("path", "zip")
    return reader.load(folder, "binaryFile", pathGlobFilter="*.zip").selectExpr(
        "substring_index(path, '/', -1) AS archive_name",
        f"year({month_expr}) AS anio",
        f"month({month_expr}) AS mes",
        f"struct({files.FILE_URI} AS uri, length, unix_micros(modificationTime) AS modified) AS payload",
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace each archive's payload with its CSV ``members`` and an ``error`` column (null if readable)."""
    passthrough_columns = archives.drop("payload").columns
    return _map_rows(
        repartition_for_parallelism(archives, "archive_name"),
        passthrough_columns,
        lambda payload, **_: task_io.inspect_archive(payload),
        INSPECTION_SCHEMA,
    )


def extract_to_shared_folder(archives: DataFrame, folder: str) -> DataFrame:
    """Lazily extract ``members`` (position and file name), returning the number of files ``written`` per archive."""
    target_uri = files.to_pyarrow_uri(archives.sparkSession, folder)

    def extract_archive(payload: task_io.Payload, members: list[dict]) -> dict:
        names_by_position = {
            member["position"]: member["file_name"] for member in members
        }
        return {
            "written": task_io.extract_members(payload, names_by_position, target_uri)
        }

    return _map_rows(
        archives.select("payload", "members"), [], extract_archive, "written bigint"
    )


def extract_to_archive_folders(archives: DataFrame, folder: str) -> DataFrame:
    """Lazily extract each readable archive's CSVs to ``folder/ARCHIVE``, returning one inspection row per archive."""
    target_uri = files.to_pyarrow_uri(archives.sparkSession, folder)

    def extract_archive(archive_name: str, payload: task_io.Payload | None) -> dict:
        inspection = task_io.inspect_archive(payload)
        positions: dict[str, int] = {}
        for member in inspection["members"]:
            name, position = member["file_name"], member["position"]
            # File names can collide across directories within an archive.
            positions[
                (
                    task_io.safe_file_name(f"{position}/{name}")
                    if name in positions
                    else name
                )
            ] = position
        if positions:
            archive_dir = task_io.safe_file_name(archive_name)
            task_io.extract_members(
                payload,
                {index: f"{archive_dir}/{name}" for name, index in positions.items()},
                target_uri,
            )
        return inspection

    repartitioned = repartition_for_parallelism(
        archives.select("archive_name", "payload"), "archive_name"
    )
    return _map_rows(
        repartitioned, ["archive_name"], extract_archive, INSPECTION_SCHEMA
    )
