"""Defaults and SQL fragments shared across queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from skymart.model import Period
from skymart.sources.scratch import new_scratch_path
from skymart.sources.store import TableStore

FIRST_QUARTER_2024 = Period(date(2024, 1, 1), date(2024, 3, 31))
JULY_2023 = ((2023, 7),)
NEW_YEAR_2024 = date(2024, 1, 1)


def output_store(spark: SparkSession, output_dir: str | None, label: str) -> TableStore:
    return TableStore(spark, output_dir or new_scratch_path(spark, label))


def day_sql(expr: str) -> str:
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def month_sql(date_expr: str = "flight_date") -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def mean_sql(measure: str) -> str:
    return f"(sum({measure}) * 100)::DOUBLE / (100 * nullif(count({measure}), 0))"


def nan_to_null_sql(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def fill_zero_sql(expr: str) -> str:
    return f"coalesce({nan_to_null_sql(expr)}, 0)"


def rounded_sql(expr: str, precision: int = 7) -> str:
    """Return SQL that rounds a double to two decimal places via its string form, yielding null on NaN or overflow."""
    return f"try_cast(try_cast({expr}::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL({precision}, 2))"


def overflow_check_sql(column: str) -> str:
    return f"({nan_to_null_sql(column)} IS NOT NULL AND {rounded_sql(column, 8 if column == 'distance' else 7)} IS NULL)"


def delay_sum_sql(expr: str = "arr_delay") -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(18, 2) AS arr_delay_sum"


# Raw flights with a parsed flight_date, and the subset where that date is valid.
PARSED_RAW_SQL = f"(SELECT *, {day_sql('flightdate')} AS flight_date FROM raw_flights)"
VALID_DATE_RAW_SQL = f"(FROM {PARSED_RAW_SQL} WHERE flight_date IS NOT NULL)"
LOAD_MONTHS_SQL = "(SELECT (DATE '2023-01-01' + to_months(step::INT))::DATE AS flight_month FROM range(24) steps(step))"
PARTITION_NAME_SQL = "'fact_vuelo_' || strftime(flight_month, '%Y_%m')"
