"""Compute exact quantiles for large groups from value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skymart.operators.relational import summarise


def percentiles(
    df: DataFrame, group_by: Sequence[str], value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``value_count`` and nearest-rank percentiles as ``pN`` columns, ignoring nulls.

    Rows are pre-aggregated to counts per distinct value before the shuffle. The remaining work for a group depends on
    its value cardinality (a few thousand for delays in minutes) rather than its row count.
    """
    value_counts_df = summarise(
        df.filter(f"{value_column} IS NOT NULL"),
        [*group_by, value_column],
        "count(*) AS times",
    )
    partition_clause = f"PARTITION BY {', '.join(group_by)}"
    cumulative_df = value_counts_df.selectExpr(
        *group_by,
        value_column,
        f"sum(times) OVER ({partition_clause} ORDER BY {value_column}) AS reached",
        f"sum(times) OVER ({partition_clause}) AS total",
    )
    percentile_exprs = [
        f"min(IF(100 * reached >= {percent} * total, {value_column}, NULL)) AS p{percent}"
        for percent in percents
    ]
    return summarise(
        cumulative_df, group_by, "max(total) AS value_count", *percentile_exprs
    )
