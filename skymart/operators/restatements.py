"""Deduplicate delivered rows to the latest version of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.functions.numbers import nan_as_null
from skymart.model import AIRLINE_CODE, FLIGHT_KEY, FLIGHT_NUMBER
from skymart.operators.cleaning import with_flight_date
from skymart.operators.relational import summarise

FLIGHT_KEY_COLUMNS = ("flight_date", "airline_code", "flight_number", "origin")
# The ordering columns come first, so max() over a struct of these columns returns the latest version.
VERSION_COLUMNS = (
    "delivered_at",
    "row_seq",
    "dest",
    "depdelay",
    "arrdelay",
    "cancelled",
)

_HAS_COMPLETE_KEY = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("flight_date", AIRLINE_CODE, FLIGHT_NUMBER, "origin")
)


def to_flight_versions(raw_df: DataFrame) -> DataFrame:
    """Convert each raw row with a complete flight key to a flight version record."""
    return (
        with_flight_date(raw_df)
        .filter(_HAS_COMPLETE_KEY)
        .selectExpr(
            "flight_date",
            f"{AIRLINE_CODE} AS airline_code",
            f"{FLIGHT_NUMBER} AS flight_number",
            "origin",
            "delivered_at",
            "row_seq",
            "dest",
            *(
                f"{nan_as_null(name)} AS {name}"
                for name in ("depdelay", "arrdelay", "cancelled")
            ),
            "1L AS versions",
        )
    )


def find_rows_missing_key(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have an incomplete flight key, with a ``reason`` column."""
    reason_expr = "IF(flight_date IS NULL, 'bad_date', 'null_in_key') AS reason"
    return (
        with_flight_date(raw_df)
        .filter(f"NOT ({_HAS_COMPLETE_KEY})")
        .selectExpr("source_file", *FLIGHT_KEY, *VERSION_COLUMNS, reason_expr)
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest delivered version of each flight, along with its version count.

    The result has the same schema as the input, and applying this incrementally gives the same result as a single pass.
    """
    latest_df = summarise(
        versions_df,
        FLIGHT_KEY_COLUMNS,
        f"max(struct({', '.join(VERSION_COLUMNS)})) AS latest",
        "sum(versions) AS versions",
    )
    return latest_df.selectExpr(*FLIGHT_KEY_COLUMNS, "latest.*", "versions")
