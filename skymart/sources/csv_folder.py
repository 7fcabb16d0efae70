"""Read a folder of CSV files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.errors import MissingInputError
from skymart.model import CSV_LINES
from skymart.operators.numbering import (
    number_rows_from_offsets,
    compute_row_id_offsets,
    with_row_id,
)
from skymart.operators.relational import lookup_join, materialise
from skymart.sources import files
from skymart.sources.scratch import ScratchFolder, spill
from skymart.sources.tables import SCHEMAS


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``size_bytes`` of each non-empty ``*.csv`` file in a folder."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
    csv_files = reader.load([folder] if files.exists(spark, folder) else [])
    return csv_files.selectExpr(
        f"{files.FILE_NAME} AS file_name", "length AS size_bytes"
    )


def read_csv_lines(
    spark: SparkSession,
    folder: str,
    scratch: ScratchFolder | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Read all ``*.csv`` files in a folder as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    If an extraction ``manifest`` is given, return exactly the files it lists, under their archive member names.

    Supports LF and CRLF line endings. Large files are read in splits and numbered without a shuffle. Lines are
    persisted in ``scratch`` if given, otherwise until the application exits. A missing folder is treated as empty.
    """
    if manifest is not None:
        missing_files = manifest.join(
            list_csv_files(spark, folder), ["file_name", "size_bytes"], "left_anti"
        )
        if first_missing := missing_files.filter("size_bytes > 0").first():
            raise MissingInputError(
                f"{folder} lacks {first_missing.file_name} as extracted; run the extraction again."
            )
    if not files.exists(spark, folder):
        return spark.read.schema(SCHEMAS[CSV_LINES]).parquet()
    raw_lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv"
    ).selectExpr(
        f"{files.FILE_NAME} AS file_name",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), substring(value, 1, length(value) - 1), value) AS line_text",
    )
    persisted_lines = (
        scratch.spill(with_row_id(raw_lines), "lines")
        if scratch
        else spill(with_row_id(raw_lines))
    )
    offsets = materialise(
        compute_row_id_offsets(
            persisted_lines, within=["file_name"], order=["split_start"]
        )
    )
    lines = number_rows_from_offsets(persisted_lines, offsets, "line_no")
    if manifest is None:
        return lines.select("file_name", "line_no", "line_text")
    manifest_lines = lookup_join(
        lines, manifest.select("file_name", "csv_name"), ["file_name"]
    )
    return manifest_lines.selectExpr("csv_name AS file_name", "line_no", "line_text")
