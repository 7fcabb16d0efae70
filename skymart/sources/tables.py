"""Read input tables with explicit schemas from a plain folder or a published store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart import model
from skymart.errors import MissingInputError
from skymart.sources import files
from skymart.sources.store import RELEASES, TableStore

# Staged facts hold unvalidated transformation output, so their measures and flags use wider types than stored facts.
_STAGED_TYPES = (
    model.FACT_TYPES
    | dict.fromkeys(model.MEASURES, "double")
    | dict.fromkeys(model.FLAG_COLUMNS, "bigint")
)

SCHEMAS = {
    model.ARCHIVES: "archive_name string, anio int, mes int, payload binary",
    model.CSV_LINES: "file_name string, line_no bigint, line_text string",
    model.RAW: """
        row_seq bigint, source_file string, delivered_at timestamp_ntz, flightdate string,
        marketing_airline_network string, iata_code_marketing_airline string, flight_number_marketing_airline string,
        operating_airline string, tail_number string,
        origin string, origincityname string, originstate string, originstatename string,
        dest string, destcityname string, deststate string, deststatename string,
        crsdeptime int, depdelay double, taxiout double, taxiin double, crsarrtime int, arrdelay double,
        cancelled double, cancellationcode string, diverted double, airtime double, distance double,
        carrierdelay double, weatherdelay double, nasdelay double, securitydelay double, lateaircraftdelay double,
        div1airport string, div2airport string, div3airport string, div4airport string, div5airport string
    """,
    model.STAGED: ", ".join(f"{name} {dtype}" for name, dtype in _STAGED_TYPES.items()),
    model.FACTS: ", ".join(
        [
            "flight_sk bigint",
            *(f"{name} {dtype}" for name, dtype in model.FACT_TYPES.items()),
        ]
    ),
    model.DAYS: "tiempo_sk bigint, fecha date",
    model.AIRLINES: "aerolinea_sk bigint, iata_code string, nombre_aerolinea string",
    model.AIRPORTS: "aeropuerto_sk bigint, iata_code string, ciudad string, estado_codigo string, estado_nombre string",
    model.FILTERS: """
        filter_id bigint, date_from date, date_to date, airline_code string, origin_code string,
        selected_months array<struct<anio: int, mes: int>>
    """,
}
SCHEMAS |= {
    unchecked: SCHEMAS[name] for name, unchecked in model.UNCHECKED_TABLES.items()
}


class TableFolder:
    """A folder in which each table is a Parquet file or folder named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def has(self, table: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        path = self._path(table)
        if files.is_file(self.spark, path):
            # The file stream source requires a folder or a glob, so express a single file as a glob.
            path = f"{self.root}/{{{table}}}.parquet"
        return files.stream_reader(self.spark, SCHEMAS[table], files_per_batch).parquet(
            path
        )

    def fingerprint(self, table: str) -> str:
        """Return a fingerprint that changes whenever the table changes."""
        path = self._path(table)
        return f"{path} {files.get_file_fingerprint(self.spark, path)}"

    def _path(self, table: str) -> str:
        if not self.has(table):
            raise MissingInputError(f"There is no {table}.parquet in {self.root}.")
        return f"{self.root}/{table}.parquet"


Tables = TableFolder | TableStore


def open_tables(spark: SparkSession, root: str) -> Tables:
    """Open ``root`` as a ``TableStore`` if it has releases, otherwise as a ``TableFolder``."""
    return (
        TableStore(spark, root)
        if files.exists(spark, f"{root}/{RELEASES}")
        else TableFolder(spark, root)
    )


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same release."""
    tables = open_tables(spark, root)
    return [tables.read(name) for name in names]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return open_tables(spark, root).read(name)


def read_dimensions(tables: Tables) -> model.Dimensions:
    return {name: tables.read(name) for name in model.DIMENSION_TABLES}
