"""Metrics for routine refreshes, computed from sketches, value counts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.functions.aggregates import mean
from skymart.model import FLIGHT_KEY, MONTH_COLUMN
from skymart.operators.months import with_month
from skymart.operators.quantiles import percentiles
from skymart.operators.raw_profile import missing_counts
from skymart.operators.relational import summarise

# A sketch keeps the 2 ** 14 smallest hashes: it is exact up to that many values, with a 0.8% standard error beyond.
SKETCH_BITS = 14
DISTINCT_COUNT_KEYS = {
    "aircraft": ("tail_number",),
    "routes": ("origin", "dest"),
    "flights": FLIGHT_KEY,
}


def compute_origin_delay_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the median, p90 and p99 arrival delay per month and origin.

    Delays have low cardinality, so value counts are both exact and cheaper than maintaining a quantile sketch for each
    of the many groups.
    """
    quantiles = percentiles(
        with_month(facts), [MONTH_COLUMN, "origen_sk"], "arr_delay", [50, 90, 99]
    )
    return quantiles.withColumnRenamed("value_count", "flights")


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct aircraft, routes and flights per file, plus a grand total with a null ``source_file``.

    Theta sketches are insensitive to input order and duplicates, and the per-file sketches merge into the grand total
    without a second scan.
    """

    def build_sketch_expr(columns: tuple[str, ...]) -> str:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        return f"theta_sketch_agg(IF({all_not_null}, xxhash64({', '.join(columns)}), NULL), {SKETCH_BITS})"

    sketch_exprs = [
        f"{build_sketch_expr(columns)} AS {name}"
        for name, columns in DISTINCT_COUNT_KEYS.items()
    ]
    per_file = summarise(raw, ["source_file"], "count(*) AS row_count", *sketch_exprs)
    return summarise(
        per_file.selectExpr(
            "explode(array(source_file, NULL)) AS source_file",
            "row_count",
            *DISTINCT_COUNT_KEYS,
        ),
        ["source_file"],
        "sum(row_count) AS row_count",
        *(
            f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS {name}"
            for name in DISTINCT_COUNT_KEYS
        ),
    )


def estimate_missing_percentages(sample: DataFrame) -> DataFrame:
    """Estimate the percentage of missing values in each column from a uniform sample."""
    return missing_counts(sample, sample.columns).selectExpr(
        "column_name",
        "row_count AS sample_rows",
        "coalesce(try_divide(100 * null_count, row_count), 0D) AS est_null_pct",
    )


def estimate_airline_kpis(sample: DataFrame) -> DataFrame:
    """Estimate each airline's mean arrival delay and percentage cancelled from a sample stratified by airline."""
    return summarise(
        sample,
        ["aerolinea_sk"],
        "max(stratum_rows) AS flights",
        "count(*) AS sample_rows",
        f"{mean('arr_delay')} AS est_avg_arr_delay",
        "100 * count_if(cancelled = 1) / count(*) AS est_pct_cancelled",
    )
