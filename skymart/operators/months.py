"""Monthly partitioning and partition pruning for the fact table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skymart.functions.dates import is_in_dates, month_of
from skymart.model import FACTS, MONTH_COLUMN, Period
from skymart.operators import relational

# Sorting files by these columns lets date and airline lookups skip data using Parquet min/max statistics.
LOOKUP_SORT_COLUMNS = ("flight_date", "aerolinea_sk")
PARTITION_NAME = (
    f"format_string('{FACTS}_%04d_%02d', year({MONTH_COLUMN}), month({MONTH_COLUMN}))"
)
# A month is skewed if it meets both the share and row thresholds. Inputs below the size threshold fit in one task.
SKEW_SHARE_THRESHOLD = 1 / 8
SKEW_MIN_ROWS = 50_000
SKEW_MIN_INPUT_BYTES = 4 << 20
# Assumed number of months in the input, used to choose the salt bucket count for non-skewed months.
TYPICAL_MONTH_COUNT = 24


def with_month(facts_df: DataFrame) -> DataFrame:
    """Add the month column if absent. Stored facts already have it as their partition column."""
    return (
        facts_df
        if MONTH_COLUMN in facts_df.columns
        else facts_df.selectExpr("*", f"{month_of('flight_date')} AS {MONTH_COLUMN}")
    )


def find_skewed_months(df: DataFrame) -> list[date]:
    """Return the months with too large a share of the rows for one task, scanning only ``flight_date``."""
    if relational.estimate_input_bytes(df) < SKEW_MIN_INPUT_BYTES:
        return []
    month_counts = (
        with_month(filter_by_period(df, Period(date.min, date.max)))
        .groupBy(MONTH_COLUMN)
        .count()
        .collect()
    )
    skew_threshold = max(
        SKEW_MIN_ROWS, SKEW_SHARE_THRESHOLD * sum(count for _, count in month_counts)
    )
    return [month for month, count in month_counts if count >= skew_threshold]


def repartition_by_month(df: DataFrame, hot: Iterable[date] = ()) -> DataFrame:
    """Repartition rows to produce few files per month without overloading any task.

    Each month is salted into a number of buckets based on input size. Skewed (``hot``) and null months get more
    buckets. Rebalancing then coalesces small partitions and splits those too large for one file. For small inputs,
    buckets are instead assigned round-robin across all cores, because opening files dominates the cost.
    """
    max_buckets = relational.estimate_salt_buckets(df)
    bucket_count_expr = f"IF({MONTH_COLUMN} IS NULL OR {is_in_dates(MONTH_COLUMN, hot)}, {max_buckets}, {max(1, max_buckets // TYPICAL_MONTH_COUNT)})"
    salt = f"{relational.salt_expr(bucket_count_expr)} AS _salt"
    salted_df = with_month(df).selectExpr("*", salt)
    if relational.estimate_input_bytes(df) < relational.SPLIT_BYTES:
        partition_id = expr(
            f"coalesce(12 * year({MONTH_COLUMN}) + month({MONTH_COLUMN}), 0) + _salt"
        )
        return salted_df.repartitionById(
            df.sparkSession.sparkContext.defaultParallelism, partition_id
        ).drop("_salt")
    return salted_df.hint("rebalance", MONTH_COLUMN, "_salt").drop("_salt")


def cluster_by_month(
    df: DataFrame, *sort_columns: str, hot: Iterable[date] = ()
) -> DataFrame:
    """Prepare rows for a write partitioned by month, with each file sorted by ``sort_columns``."""
    return repartition_by_month(df, hot).sortWithinPartitions(
        MONTH_COLUMN, *sort_columns
    )


def filter_by_period(facts_df: DataFrame, period: Period) -> DataFrame:
    """Filter facts to a period. Also filter on month, as Spark can't prune partitions from the date predicate."""
    if MONTH_COLUMN in facts_df.columns:
        facts_df = facts_df.filter(
            Period(period.first.replace(day=1), period.last).contains(MONTH_COLUMN)
        )
    return facts_df.filter(period.contains("flight_date"))


def filter_by_months(facts_df: DataFrame, months: Iterable[date]) -> DataFrame:
    return with_month(facts_df).filter(is_in_dates(MONTH_COLUMN, months))


def collect_months(facts_df: DataFrame) -> list[date]:
    """Collect the distinct months in order. The result size is bounded by the date range, not the row count."""
    return sorted(
        row[MONTH_COLUMN]
        for row in with_month(facts_df).select(MONTH_COLUMN).distinct().collect()
    )


def month_range(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row for each month in the period."""
    months = period.months()
    return spark.range(0, len(months), 1, 1).selectExpr(
        f"add_months(DATE '{months[0]}', int(id)) AS {MONTH_COLUMN}"
    )


def list_partitions(facts_df: DataFrame, period: Period) -> DataFrame:
    """List every monthly partition in the period, including empty ones, with its bounds and summary statistics."""
    partition_stats_df = relational.summarise(
        with_month(filter_by_period(facts_df, period)),
        [MONTH_COLUMN],
        "count(*) AS flights",
        "min(flight_date) AS first_date",
        "max(flight_date) AS last_date",
        "min(flight_sk) AS min_flight_sk",
        "max(flight_sk) AS max_flight_sk",
        "count_if(cancelled = 1) AS cancelled_flights",
        "sum(arr_delay) AS arr_delay_sum",
    )
    return (
        month_range(facts_df.sparkSession, period)
        .join(partition_stats_df, MONTH_COLUMN, "left")
        .selectExpr(
            f"{PARTITION_NAME} AS partition_name",
            f"{MONTH_COLUMN} AS range_from",
            f"add_months({MONTH_COLUMN}, 1) AS range_to",
            "coalesce(flights, 0) AS flights",
            "first_date",
            "last_date",
            "min_flight_sk",
            "max_flight_sk",
            "coalesce(cancelled_flights, 0) AS cancelled_flights",
            "CAST(coalesce(arr_delay_sum, 0) AS decimal(18,2)) AS arr_delay_sum",
        )
    )
