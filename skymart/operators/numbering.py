"""Assign consecutive row numbers at any scale without moving all rows to a single partition.

Each row gets an ID from ``monotonically_increasing_id``, which is consecutive within a partition. The rows are then
materialised to shared storage so that task retries can't change the IDs. Finally, each partition's IDs are offset
by the number of rows in the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.operators.relational import (
    is_broadcastable,
    lookup_join,
    materialise,
    materialise_if_large,
    summarise,
    with_group_totals,
)

ROW_ID_COLUMN = "_stamp"
# A row ID stores the partition ID above its lowest 33 bits.
_PARTITION_ID_EXPR = f"shiftright({ROW_ID_COLUMN}, 33) AS _task"


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a row ID in the current order. Materialise the result before passing it to ``number_rows_from_offsets``."""
    return df.selectExpr("*", f"monotonically_increasing_id() AS {ROW_ID_COLUMN}")


def compute_row_id_offsets(
    materialised_df: DataFrame, *, order: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run of consecutive row IDs, with its ``run_rows`` and the offset from ID to row number.

    Runs are ordered by the ``order`` columns and then by partition ID, and numbering restarts for each ``within``
    group. These columns must be non-null, and rows that share their values must have been contiguous in their
    partition when the IDs were assigned. There is roughly one run per original partition.
    """
    run_keys = [*within, *order, "_task"]
    runs_df = summarise(
        materialised_df.selectExpr("*", _PARTITION_ID_EXPR),
        run_keys,
        "count(*) AS run_rows",
        f"min({ROW_ID_COLUMN}) AS first_stamp",
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    preceding_rows_expr = f"sum(run_rows) OVER ({partition_clause} ORDER BY {', '.join([*order, '_task'])}) - run_rows"
    return runs_df.selectExpr(
        *run_keys, "run_rows", f"{preceding_rows_expr} - first_stamp AS _shift"
    )


def number_rows_from_offsets(
    materialised_df: DataFrame,
    offsets_df: DataFrame,
    output_column: str,
    after: int = 0,
) -> DataFrame:
    """Replace the row IDs with a leading ``output_column`` of row numbers starting at ``after + 1``."""
    offsets_df = offsets_df.drop("run_rows")
    joined_df = lookup_join(
        materialised_df.selectExpr("*", _PARTITION_ID_EXPR),
        offsets_df,
        offsets_df.columns[:-1],
    )
    return joined_df.selectExpr(
        f"{ROW_ID_COLUMN} + _shift + {after + 1}L AS {output_column}",
        *materialised_df.drop(ROW_ID_COLUMN).columns,
    )


def number_rows(
    df: DataFrame, output_column: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend ``output_column`` with row numbers starting at ``after + 1``, following the ``order`` columns."""
    materialised_df = materialise(with_row_id(df.orderBy(*order)))
    return number_rows_from_offsets(
        materialised_df, compute_row_id_offsets(materialised_df), output_column, after
    )


def number_aggregated_rows(
    df: DataFrame, output_column: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Number an aggregation result like ``number_rows``, using a single-partition window if it is small."""
    df = materialise_if_large(df)
    if is_broadcastable(df):
        return df.selectExpr(
            f"row_number() OVER (ORDER BY {', '.join(order)}) + {after}L AS {output_column}",
            "*",
        )
    return number_rows(df, output_column, order, after)


def rank_aggregated_rows(
    df: DataFrame, output_column: str, value_column: str
) -> DataFrame:
    """Rank rows by a numeric column, descending. Ties share the minimum rank, and null values get a null rank."""
    df = materialise_if_large(df)
    if is_broadcastable(df):
        return df.selectExpr(
            "*",
            f"nvl2({value_column}, rank() OVER (ORDER BY {value_column} DESC), NULL) AS {output_column}",
        )
    sortable_df = df.selectExpr(
        "*", f"{value_column} IS NULL AS _unranked", f"-{value_column} AS _order"
    )
    ranked_df = with_group_totals(
        number_rows(sortable_df, "_place", ["_unranked", "_order"]),
        [value_column],
        _best=F.min("_place"),
    )
    return ranked_df.selectExpr(
        *df.columns, f"nvl2({value_column}, int(_best), NULL) AS {output_column}"
    )
