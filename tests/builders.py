"""Builders for small test tables. All flights, names and corrupt files are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart import model
from skymart.sources.tables import SCHEMAS

FIRST_DAY = date(2022, 12, 30)

DIMENSIONS = {
    model.DAYS: [
        {"tiempo_sk": index + 1, "fecha": FIRST_DAY + timedelta(index)}
        for index in range(735)
    ],
    model.AIRLINES: [
        {"aerolinea_sk": 1, "iata_code": "Q1", "nombre_aerolinea": "Quill Air"},
        {"aerolinea_sk": 2, "iata_code": "Q2", "nombre_aerolinea": "Árbol Aéreo"},
        {"aerolinea_sk": 3, "iata_code": "Q3", "nombre_aerolinea": "Quill Air"},
        {"aerolinea_sk": 7, "iata_code": "Q7", "nombre_aerolinea": "zephyr"},
    ],
    model.AIRPORTS: [
        {
            "aeropuerto_sk": 1,
            "iata_code": "ZAA",
            "ciudad": "Alder, ZA",
            "estado_codigo": "ZA",
            "estado_nombre": "Zant",
        },
        {
            "aeropuerto_sk": 2,
            "iata_code": "ZBB",
            "ciudad": 'Birch "B"',
            "estado_codigo": "ZA",
            "estado_nombre": "Zant",
        },
        {
            "aeropuerto_sk": 3,
            "iata_code": "ZCC",
            "ciudad": "",
            "estado_codigo": None,
            "estado_nombre": None,
        },
        {
            "aeropuerto_sk": 4,
            "iata_code": "ZDD",
            "ciudad": None,
            "estado_codigo": None,
            "estado_nombre": None,
        },
        {
            "aeropuerto_sk": 9,
            "iata_code": "ZII",
            "ciudad": "Idle",
            "estado_codigo": "ZI",
            "estado_nombre": "Zill",
        },
    ],
}


def get_date_key(day: date) -> int:
    return (day - FIRST_DAY).days + 1


def make_raw_row(row_seq: int, **overrides) -> dict:
    return {
        "row_seq": row_seq,
        "source_file": "flights_2023_1.csv",
        "delivered_at": datetime(2023, 2, 10),
        "flightdate": "2023-01-05",
        model.AIRLINE_NAME: "Quill Air",
        model.AIRLINE_CODE: "Q1",
        model.FLIGHT_NUMBER: str(row_seq),
        "origin": "ZAA",
        "dest": "ZBB",
        "cancelled": 0.0,
        "diverted": 0.0,
        "arrdelay": 1.0,
        **overrides,
    }


def make_staged_row(flight_date: date | None = date(2023, 1, 5), **overrides) -> dict:
    keys = {
        "tiempo_sk": get_date_key(flight_date or FIRST_DAY),
        "aerolinea_sk": 1,
        "origen_sk": 1,
        "destino_sk": 2,
    }
    return {
        **keys,
        "flight_date": flight_date,
        "cancelled": 0,
        "diverted": 0,
        "arr_delay": 1.0,
        **overrides,
    }


def make_fact_row(
    flight_sk: int, flight_date: date = date(2023, 1, 5), **overrides
) -> dict:
    row = {"flight_sk": flight_sk, **make_staged_row(flight_date, **overrides)}
    return row | {
        name: Decimal(f"{row[name]:.2f}")
        for name in model.MEASURES
        if row.get(name) is not None
    }


def make_zip_archive(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_row(
    name: str, payload: bytes | None, anio: int = 2023, mes: int = 1
) -> dict:
    return {"archive_name": name, "anio": anio, "mes": mes, "payload": payload}


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet part file to each given table under ``output_dir``."""
    for table, rows in tables.items():
        table_dir = output_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
