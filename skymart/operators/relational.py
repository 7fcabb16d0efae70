"""Size-aware aggregation, join and materialisation helpers for large and skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr

from skymart.sources import scratch

# Maximum on-disk size of a table that can be broadcast.
BROADCAST_BYTES = 8 << 20
# Approximate size of the input split that Spark assigns to one task.
SPLIT_BYTES = 128 << 20
# Minimum number of salt buckets per salted key. Adaptive execution splits partitions that are still too large.
MIN_SALTS = 16
# Maximum number of values to collect and push down to a scan as an IN filter.
MAX_LISTED = 1000
# Target sample size per shuffle partition for skew detection. A key with more sampled rows than this is skewed.
SAMPLE_PER_TASK = 100
# Below this on-disk size, detecting skew costs more than the skew itself.
TINY_BYTES = 64 << 10


def summarise(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with SQL expression strings. Without keys, the result is always one row."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def with_expensive_column(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is evaluated only once per row.

    The optimizer inlines a column's expression into every filter on it, unless the column comes from a generator.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total on-disk size of the plan's inputs. An input of unknown size is treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the inputs fit the broadcast threshold. Assumes the plan only selects from or aggregates them."""
    return estimate_input_bytes(rows) <= BROADCAST_BYTES


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage: as a checkpoint if it is small, otherwise as a Parquet table."""
    return scratch.checkpoint(rows) if is_broadcastable(rows) else scratch.spill(rows)


def materialise_if_large(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame with large inputs, so that ``is_broadcastable`` uses its own size instead of theirs."""
    return rows if is_broadcastable(rows) else scratch.spill(rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table. Larger ones are shuffled unsalted, so the other side must have few rows per key."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per join key."""
    return broadcast_or_salted_join(rows, materialise_if_large(lookup_df), on, how)


def single_partition_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that it can be grouped or ranked without a shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


def filter_by_values(rows: DataFrame, values_df: DataFrame) -> DataFrame:
    """Keep rows that match the single-column ``values_df``. Short lists become an IN filter to enable data skipping."""
    (column,) = values_df.columns
    values = [value for (value,) in values_df.limit(MAX_LISTED + 1).collect()]
    if len(values) > MAX_LISTED:
        return lookup_join(rows, values_df, [column], "left_semi")
    return rows.filter(col(column).isin(values))


def estimate_salt_buckets(rows: DataFrame) -> int:
    """Estimate how many salt buckets are needed for each to fit in one task, even if all rows share a key."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        MIN_SALTS,
        min(math.ceil(estimate_input_bytes(rows) / SPLIT_BYTES), shuffle_partitions),
    )


def salt_expr(num_buckets: int | str) -> str:
    """Build a salt expression from the partition ID, which spreads even identical rows and is stable across retries."""
    return f"spark_partition_id() % {num_buckets}"


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Use a sample to find keys with more rows than an average shuffle partition. Return None if none are found.

    Skewed keys can't greatly outnumber the shuffle partitions, so the result is safe to broadcast.
    """
    if estimate_input_bytes(rows) < TINY_BYTES:
        return None
    sample_size = SAMPLE_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = rows.select(*keys).sample(
        fraction=sample_size / max(rows.count(), sample_size), seed=0
    )
    skewed_keys = (
        sample_df.groupBy(*keys)
        .count()
        .filter(col("count") > SAMPLE_PER_TASK)
        .select(*keys)
        .toArrow()
    )
    return (
        broadcast(rows.sparkSession.createDataFrame(skewed_keys))
        if skewed_keys.num_rows
        else None
    )


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of known size, using a broadcast join if it is small and a salted join otherwise.

    Salting replicates the lookup rows. All keys are salted if the replicated table is no larger than the other side;
    otherwise only skewed keys are salted, which requires scanning the rows first.
    """
    on = list(on)
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), on, how)
    num_buckets = min(
        estimate_salt_buckets(rows),
        estimate_input_bytes(rows) // max(estimate_input_bytes(lookup_df), 1),
    )
    if num_buckets < MIN_SALTS:
        if (skewed_keys := find_skewed_keys(rows, on)) is None:
            return rows.join(lookup_df.hint("merge"), on, how)
        skewed_keys = skewed_keys.selectExpr(
            "*", f"{estimate_salt_buckets(rows)} AS _parts"
        )
        num_buckets = "coalesce(_parts, 1)"
        rows = rows.join(skewed_keys, on, "left")
        lookup_df = lookup_df.join(skewed_keys, on, "left")
    replicated_df = (
        lookup_df.selectExpr("*", f"explode(sequence(0, {num_buckets} - 1)) AS _salt")
        .drop("_parts")
        .hint("merge")
    )
    return (
        rows.selectExpr("*", f"{salt_expr(num_buckets)} AS _salt")
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt", "_parts")
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without sending a skewed group to a single task.

    Skewed keys are aggregated separately and broadcast. The input is read several times, so materialise it first.
    """
    keys = list(keys)
    window_columns = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    if (skewed_keys := find_skewed_keys(rows, keys)) is None:
        return rows.withColumns(window_columns)
    aliases = [f"_crowded_{key}" for key in keys]
    skewed_keys = skewed_keys.toDF(*aliases)
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, aliases)
    ]
    skewed_totals = (
        rows.join(skewed_keys, join_condition)
        .groupBy(*aliases)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    non_skewed_df = rows.join(skewed_keys, join_condition, "left_anti").withColumns(
        window_columns
    )
    return non_skewed_df.unionByName(
        rows.join(broadcast(skewed_totals), join_condition).drop(*aliases)
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that is small or has few files across all cores, ahead of expensive per-row work.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(rows)
    if input_bytes < SPLIT_BYTES or (
        input_bytes < parallelism * SPLIT_BYTES and len(rows.inputFiles()) < parallelism
    ):
        return rows.repartition(parallelism, *keys)
    return rows
