"""Fixed-size sampling from groups of any size.

Both first-N and random sampling compute a cutoff that keeps slightly more rows than needed, then rank only those rows.
This avoids sorting an entire large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.operators.relational import lookup_join, materialise, summarise


def first_rows_per_group(
    df: DataFrame, group_col: str, sequence_col: str, size: int, rank_col: str
) -> DataFrame:
    """Return the first ``size`` rows per group, ordered by the unique ``sequence_col``, with a 1-based ``rank_col``."""
    # Any sequence bucket with at least `size` rows of a group gives an upper bound for that group's first rows.
    bucket_expr = f"{sequence_col} div {16 * size}"
    bucket_stats = summarise(
        df,
        [group_col, bucket_expr],
        "count(*) AS rows",
        f"max({sequence_col}) AS block_end",
    )
    cutoffs = summarise(
        bucket_stats.filter(f"rows >= {size}"), [group_col], "min(block_end) AS cutoff"
    )
    return (
        lookup_join(df, cutoffs, [group_col], "left")
        .filter(f"cutoff IS NULL OR {sequence_col} <= cutoff")
        .selectExpr(
            *df.columns,
            f"row_number() OVER (PARTITION BY {group_col} ORDER BY {sequence_col}) AS {rank_col}",
        )
        .filter(f"{rank_col} <= {size}")
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, size: int, seed: int, margin: float = 6
) -> DataFrame:
    """Uniformly sample ``size`` rows per non-null stratum (all rows if fewer), adding its row count as ``stratum_rows``.

    Rows are ranked by a hash of their unique ``key``, so the sample is deterministic regardless of partitioning.
    The cutoff oversamples by ``margin`` standard deviations, and is raised in the rare case that a stratum still
    yields too few rows.
    """
    hash_expr = f"xxhash64({key}, {seed})"
    stratum_counts = materialise(
        summarise(
            df.dropna(subset=stratum_col), [stratum_col], "count(*) AS stratum_rows"
        )
    )
    with_counts_df = lookup_join(df, stratum_counts, [stratum_col])
    (target_count,) = summarise(
        stratum_counts, [], f"coalesce(sum(least({size}, stratum_rows)), 0)"
    ).first()
    oversample_size = size + margin * (size**0.5 + margin)
    while True:
        sample_df = materialise(
            with_counts_df.filter(
                f"{hash_expr} / pow(2, 64) + 0.5 <= {oversample_size}D / stratum_rows"
            )
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {stratum_col} ORDER BY {hash_expr}, {key}) AS draw",
            )
            .filter(f"draw <= {size}")
            .selectExpr(*df.columns, "stratum_rows")
        )
        if sample_df.count() == target_count:
            return sample_df
        oversample_size *= 2


def uniform_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of ``size`` rows, or all rows if there are fewer."""
    sample_df = stratified_sample(
        df.selectExpr("*", "0 AS stratum"), "stratum", key, size, seed
    )
    return sample_df.selectExpr(*df.columns)
