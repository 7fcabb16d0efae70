"""Cleaning rules for raw flights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skymart.functions.dates import parse_strict_date
from skymart.functions.numbers import is_flag, missing_as_zero, nan_as_null
from skymart.model import (
    AIRLINE_CODE,
    FLAG_COLUMNS,
    MINUTE_MEASURES,
    NO_CANCELLATION,
    SOURCE_COLUMNS,
    raw_name,
)
from skymart.operators.relational import with_expensive_column

# Cleaning expressions by raw column name. Missing minute measures default to zero regardless of flight status, so
# averages over the facts include cancelled and diverted flights. Distance and the flags are never imputed.
CLEANING_EXPRS = {
    **{raw_name(name): missing_as_zero(raw_name(name)) for name in MINUTE_MEASURES},
    **{name: nan_as_null(name) for name in ("distance", *FLAG_COLUMNS)},
    "cancellationcode": f"coalesce(cancellationcode, '{NO_CANCELLATION}')",
}
VALID_FLAGS = " AND ".join(is_flag(flag) for flag in FLAG_COLUMNS)

# Conditions that exclude a raw row from the fact table. The first match is reported as the reason.
DROP_REASONS = {
    "bad_date": "flight_date IS NULL",
    "no_airline": f"{AIRLINE_CODE} IS NULL",
    "no_airport": "origin IS NULL OR dest IS NULL",
    "bad_flag": f"NOT ({VALID_FLAGS})",
}
DROP_REASON = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in DROP_REASONS.items()
    )
    + " END"
)


def with_flight_date(raw_df: DataFrame) -> DataFrame:
    """Add ``flight_date``, if absent, by parsing ``flightdate``. Invalid dates become null."""
    return (
        raw_df
        if "flight_date" in raw_df.columns
        else with_expensive_column(
            raw_df, "flight_date", parse_strict_date("flightdate")
        )
    )


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a valid date, parsed into ``flight_date``."""
    return with_flight_date(raw_df).filter("flight_date IS NOT NULL")


def clean(raw_df: DataFrame, id_columns: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Select the ID and source columns, parse the date, drop rows with invalid dates and fill missing values."""
    column_exprs = {
        name: CLEANING_EXPRS.get(name, name) for name in map(str.lower, SOURCE_COLUMNS)
    } | {"flightdate": "flight_date"}
    return filter_valid_dates(raw_df).selectExpr(
        *id_columns, *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
