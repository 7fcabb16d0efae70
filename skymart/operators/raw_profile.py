"""Data quality checks for raw flights: file manifest, missing values, duplicates and row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skymart.functions.dates import parse_month_from_file_name
from skymart.functions.numbers import nan_as_null, percentage
from skymart.functions.reshape import stack_rows
from skymart.model import (
    AIRLINE_CODE,
    DELIVERY_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    LOAD_WINDOW,
    MEASURES,
    Period,
    raw_name,
)
from skymart.operators.cleaning import DROP_REASON, DROP_REASONS, with_flight_date
from skymart.operators.numbering import number_aggregated_rows
from skymart.operators.relational import (
    broadcast_if_small,
    materialise_if_large,
    summarise,
)


def build_file_manifest(raw_df: DataFrame) -> DataFrame:
    """Return each source file's read position, row count, date range and counts of rows outside its month."""
    daily_counts_df = summarise(
        raw_df, ["source_file", "flightdate"], "count(*) AS rows"
    )
    file_stats_df = summarise(
        with_flight_date(daily_counts_df).selectExpr(
            "*", f"{parse_month_from_file_name('source_file', 'csv')} AS file_month"
        ),
        ["source_file", "file_month"],
        "sum(rows) AS row_count",
        "sum(IF(flight_date IS NULL, rows, 0)) AS bad_date_rows",
        "min(flight_date) AS first_date",
        "max(flight_date) AS last_date",
        "sum(IF(flight_date < file_month, rows, 0)) AS late_rows",
        "sum(IF(flight_date > last_day(file_month), rows, 0)) AS early_rows",
    )
    numbered_df = number_aggregated_rows(
        file_stats_df, "read_position", ["source_file"]
    )
    return numbered_df.selectExpr("source_file", "* EXCEPT (source_file)")


def missing_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per group and ``column_name`` in one pass. NaN counts as missing."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    non_null_count_exprs = [
        f"count({nan_as_null(name) if name in float_columns else name}) AS {name}_filled"
        for name in columns
    ]
    unpivot_rows = [
        (f"'{name}'", "row_count", f"row_count - {name}_filled") for name in columns
    ]
    counts_df = summarise(df, group_by, "count(*) AS row_count", *non_null_count_exprs)
    return counts_df.selectExpr(
        *group_by, stack_rows(["column_name", "row_count", "null_count"], unpivot_rows)
    )


def missing_by_flight_status(raw_df: DataFrame) -> DataFrame:
    """Compute missing-value rates for each measure and the cancellation code, by flight status."""
    status_expr = """
        CASE WHEN cancelled = 1 THEN 'cancelled'
             WHEN diverted = 1 THEN 'diverted'
             WHEN cancelled = 0 AND diverted = 0 THEN 'completed'
             ELSE 'unknown' END AS status
    """
    counts_df = missing_counts(
        raw_df.selectExpr("*", status_expr),
        [*map(raw_name, MEASURES), "cancellationcode"],
        ["status"],
    )
    return counts_df.selectExpr(
        "*", f"{percentage('null_count', 'row_count')} AS null_pct"
    )


def reconcile_row_counts(
    raw_df: DataFrame, load_window: Period = LOAD_WINDOW
) -> DataFrame:
    """Reconcile raw and fact row counts for each file, breaking down dropped rows by reason."""
    reason_counts_df = summarise(
        with_flight_date(raw_df),
        [
            "source_file",
            f"{DROP_REASON} AS reason",
            f"{load_window.contains('flight_date')} AS loadable",
        ],
        "count(*) AS rows",
    )
    return summarise(
        reason_counts_df,
        ["source_file"],
        "sum(rows) AS raw_rows",
        "sum(IF(reason = 'bad_date', 0, rows)) AS cleaned_rows",
        *(
            f"sum(IF(reason = '{reason}', rows, 0)) AS {reason}_rows"
            for reason in DROP_REASONS
        ),
        "sum(IF(reason IS NULL, rows, 0)) AS fact_rows",
        "sum(IF(reason IS NULL AND NOT loadable, rows, 0)) AS out_of_range_rows",
    )


def find_duplicate_flights(raw_df: DataFrame) -> DataFrame:
    """Return flights that appear more than once, with the number of distinct versions of each.

    Most flights are unique, so a first pass shuffles only a key hash to find candidate duplicates; hash collisions are
    filtered out at the end. Rows are projected to their key, source metadata and a SHA-256 of the remaining columns
    before the join with the candidates, so full rows are never shuffled.
    """
    hashed_df = raw_df.dropna(subset=list(FLIGHT_KEY)).selectExpr(
        "*", f"xxhash64({', '.join(FLIGHT_KEY)}) AS key_hash"
    )
    candidates_df = materialise_if_large(
        summarise(hashed_df, ["key_hash"], "count(*) AS rows")
        .filter("rows > 1")
        .drop("rows")
    )
    # JSON distinguishes null, NaN and the empty string. Adding zero normalises -0.0 to 0.0.
    content_exprs = [
        f"{name} + 0D AS {name}" if dtype == "double" else name
        for name, dtype in raw_df.dtypes
        if name not in (*FLIGHT_KEY, *DELIVERY_COLUMNS)
    ]
    digest_expr = (
        f"unhex(sha2(to_json(struct({', '.join(content_exprs)})), 256)) AS version"
    )
    projected_df = hashed_df.selectExpr(
        "key_hash", *FLIGHT_KEY, "row_seq", "source_file", digest_expr
    )
    return summarise(
        projected_df.join(broadcast_if_small(candidates_df), "key_hash"),
        [
            "flightdate",
            f"{AIRLINE_CODE} AS airline_code",
            f"{FLIGHT_NUMBER} AS flight_number",
            "origin",
        ],
        "count(*) AS row_count",
        "count(DISTINCT source_file) AS file_count",
        "min(row_seq) AS first_row_seq",
        "max(row_seq) AS last_row_seq",
        "count(DISTINCT version) AS distinct_versions",
    ).filter("row_count > 1")
