"""Build fact rows from raw flights by looking up their dimension keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skymart.model import (
    DIMENSION_KEYS,
    FACT_TYPES,
    FLAG_COLUMNS,
    FOREIGN_KEYS,
    KEY_COLUMNS,
    Dimensions,
    raw_name,
)
from skymart.operators.cleaning import CLEANING_EXPRS, VALID_FLAGS, with_flight_date
from skymart.operators.relational import (
    single_partition_if_small,
    broadcast_or_salted_join,
    materialise_if_large,
    summarise,
)

# Cleaning expression for each fact column other than the keys and the date.
FACT_VALUE_EXPRS = {
    name: CLEANING_EXPRS[raw_name(name)]
    for name in FACT_TYPES
    if raw_name(name) in CLEANING_EXPRS
}


def with_dimension_keys(
    flights_df: DataFrame, dimensions: Dimensions, how: str = "left"
) -> DataFrame:
    """Add the four dimension keys to raw flights. An inner join drops flights with any unmatched key.

    If a dimension has duplicate natural keys, the maximum surrogate key is used to prevent join fan-out.
    """
    key_lookups = {}
    for name, (surrogate_key, natural_key) in DIMENSION_KEYS.items():
        key_lookups[name] = materialise_if_large(
            summarise(
                single_partition_if_small(dimensions[name]),
                [natural_key],
                f"max({surrogate_key})",
            )
        )
    keyed_df = with_flight_date(flights_df)
    for _, foreign_key, dimension, join_key in FOREIGN_KEYS:
        keyed_df = broadcast_or_salted_join(
            keyed_df,
            key_lookups[dimension].toDF(join_key, foreign_key),
            [join_key],
            how,
        )
    return keyed_df


def to_facts(keyed_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Select the ID and fact columns from keyed flights with valid flags. Measures are cleaned but not rounded."""
    column_exprs = FACT_VALUE_EXPRS | {
        flag: f"smallint({flag})" for flag in FLAG_COLUMNS
    }
    aliased_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return keyed_df.selectExpr(*id_columns, *KEY_COLUMNS, "flight_date", *aliased_exprs)


def build_facts(
    flights_df: DataFrame,
    dimensions: Dimensions,
    id_columns: Sequence[str] = ("row_seq",),
) -> DataFrame:
    """Build a fact row for each raw flight that has valid flags and a match in every dimension."""
    return to_facts(
        with_dimension_keys(flights_df.filter(VALID_FLAGS), dimensions, "inner"),
        id_columns,
    )
