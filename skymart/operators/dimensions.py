"""Build the date, airline and airport dimensions from flights, and merge new flights into them.

"First" and "last" always refer to read order, defined by ``order_by``: ``row_seq`` for raw flights, file name and
line number for CSV files. The last ``order_by`` column must be numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skymart.functions.dates import calendar_attributes
from skymart.functions.reshape import stack_rows
from skymart.model import AIRLINE_CODE, AIRLINE_NAME, AIRPORT_ATTRIBUTES, MAX_LENGTH
from skymart.operators.cleaning import filter_valid_dates
from skymart.operators.numbering import number_aggregated_rows
from skymart.operators.relational import (
    broadcast_if_small,
    lookup_join,
    materialise,
    summarise,
)

RAW_ORDER = ("row_seq",)
AIRPORT_COLUMNS = ("aeropuerto_sk", "iata_code", *AIRPORT_ATTRIBUTES)

# Raw code, city, state code and state name columns for the origin and destination airports.
_ORIGIN = ("origin", "origincityname", "originstate", "originstatename")
_DESTINATION = ("dest", "destcityname", "deststate", "deststatename")


def is_usable(expr: str, column: str) -> str:
    """Build a predicate that checks a string is non-empty and within the warehouse column's length limit."""
    return f"(length({expr}) BETWEEN 1 AND {MAX_LENGTH[column]})"


def is_too_long(column: str) -> str:
    return f"(length({column}) > {MAX_LENGTH[column]})"


def with_calendar_attributes(dates_df: DataFrame) -> DataFrame:
    """Derive the full date dimension from ``tiempo_sk`` and ``fecha``."""
    return dates_df.selectExpr("tiempo_sk", "fecha", *calendar_attributes("fecha"))


def extract_dates(flights_df: DataFrame) -> DataFrame:
    return filter_valid_dates(flights_df.select("flightdate").distinct()).selectExpr(
        "flight_date AS fecha"
    )


def extract_airlines(
    flights_df: DataFrame, order_by: Sequence[str] = RAW_ORDER
) -> DataFrame:
    """Return one row per airline code, with its last seen name and the position of its first occurrence."""
    *prefix_columns, sequence_column = order_by
    # Pre-aggregate with numeric buffers to get a hash aggregation; aggregating strings directly would sort all rows.
    variants_df = summarise(
        filter_valid_dates(flights_df).filter(f"{AIRLINE_CODE} IS NOT NULL"),
        [f"{AIRLINE_CODE} AS iata_code", AIRLINE_NAME, *prefix_columns],
        f"min({sequence_column}) AS first_at",
        f"max({sequence_column}) AS last_at",
    )
    return summarise(
        variants_df,
        ["iata_code"],
        f"max_by({AIRLINE_NAME}, struct({', '.join([*prefix_columns, 'last_at'])})) AS nombre_aerolinea",
        f"min(struct({', '.join([*prefix_columns, 'first_at'])})) AS first_seen",
    )


def extract_airports(
    flights_df: DataFrame, order_by: Sequence[str] = RAW_ORDER
) -> DataFrame:
    """Return the attributes and position of each airport code's first occurrence, origins before destinations."""
    *prefix_columns, sequence_column = order_by
    unpivot_expr = stack_rows(
        ["role", "iata_code", *AIRPORT_ATTRIBUTES], [(0, *_ORIGIN), (1, *_DESTINATION)]
    )
    occurrences_df = (
        filter_valid_dates(flights_df)
        .selectExpr(*order_by, unpivot_expr)
        .filter("iata_code IS NOT NULL")
    )
    variants_df = summarise(
        occurrences_df,
        ["iata_code", *AIRPORT_ATTRIBUTES, "role", *prefix_columns],
        f"min({sequence_column}) AS first_at",
    )
    position_expr = f"struct({', '.join(['role', *prefix_columns, 'first_at'])})"
    return summarise(
        variants_df,
        ["iata_code"],
        f"min_by(struct({', '.join(AIRPORT_ATTRIBUTES)}), {position_expr}) AS attributes",
        f"min({position_expr}) AS first_seen",
    ).selectExpr("iata_code", "attributes.*", "first_seen")


def build_date_dim(flights_df: DataFrame) -> DataFrame:
    """Build the date dimension with one row per flight date, keyed in date order. Calendar gaps are not filled."""
    return with_calendar_attributes(
        number_aggregated_rows(extract_dates(flights_df), "tiempo_sk", ["fecha"])
    )


def build_airline_dim(
    flights_df: DataFrame, order_by: Sequence[str] = RAW_ORDER
) -> DataFrame:
    """Build the airline dimension, assigning surrogate keys in first-seen order and using the last seen name."""
    return number_aggregated_rows(
        extract_airlines(flights_df, order_by), "aerolinea_sk", ["first_seen"]
    ).drop("first_seen")


def build_airport_dim(
    flights_df: DataFrame, order_by: Sequence[str] = RAW_ORDER
) -> DataFrame:
    """Build one dimension for origins and destinations. The first occurrence sets key order and attributes."""
    return number_aggregated_rows(
        extract_airports(flights_df, order_by), "aeropuerto_sk", ["first_seen"]
    ).drop("first_seen")


def enforce_airline_limits(airlines_df: DataFrame) -> DataFrame:
    """Keep airlines whose code fits the warehouse column. Missing or overlong names fall back to the code."""
    name_expr = f"IF({is_usable('nombre_aerolinea', 'nombre_aerolinea')}, nombre_aerolinea, iata_code)"
    valid_df = airlines_df.filter(f"NOT {is_too_long('iata_code')}")
    return valid_df.selectExpr(
        "aerolinea_sk", "iata_code", f"{name_expr} AS nombre_aerolinea"
    )


def enforce_airport_limits(airports_df: DataFrame) -> DataFrame:
    """Keep airports whose code fits the warehouse column. Overlong attributes become null."""
    attribute_exprs = [
        f"IF({is_too_long(name)}, NULL, {name}) AS {name}"
        for name in AIRPORT_ATTRIBUTES
    ]
    return airports_df.filter(f"NOT {is_too_long('iata_code')}").selectExpr(
        "aeropuerto_sk", "iata_code", *attribute_exprs
    )


def _build_new_members(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    surrogate_key: str,
    natural_key: str,
    order_column: str,
) -> DataFrame:
    max_key = summarise(existing_df, [], f"coalesce(max({surrogate_key}), 0)").first()[
        0
    ]
    new_members_df = incoming_df.join(
        broadcast_if_small(existing_df.select(natural_key)), natural_key, "left_anti"
    )
    return number_aggregated_rows(
        new_members_df, surrogate_key, [order_column], after=max_key
    )


def merge_dates(existing_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Add new flight dates to the date dimension, continuing from its maximum surrogate key."""
    new_dates_df = _build_new_members(
        extract_dates(flights_df), existing_df, "tiempo_sk", "fecha", "fecha"
    )
    return with_calendar_attributes(
        existing_df.select("tiempo_sk", "fecha").unionByName(new_dates_df)
    )


def build_new_airlines(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Build dimension rows for new airlines from ``extract_airlines``, continuing from the maximum surrogate key."""
    return enforce_airline_limits(
        _build_new_members(
            incoming_df, existing_df, "aerolinea_sk", "iata_code", "first_seen"
        )
    )


def merge_airlines(existing_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Upsert airlines with their last valid name, preserving existing keys and tagging each row with its ``action``."""
    valid_df = flights_df.filter(
        f"{is_usable(AIRLINE_CODE, 'iata_code')} AND {is_usable(AIRLINE_NAME, 'nombre_aerolinea')}"
    )
    incoming_df = materialise(extract_airlines(valid_df))
    joined_df = existing_df.join(
        incoming_df.selectExpr("iata_code", "nombre_aerolinea AS delivered"),
        "iata_code",
        "left",
    )
    return joined_df.selectExpr(
        "aerolinea_sk",
        "iata_code",
        "coalesce(delivered, nombre_aerolinea) AS nombre_aerolinea",
        "IF(delivered <> nombre_aerolinea, 'updated', 'unchanged') AS action",
    ).unionByName(
        build_new_airlines(existing_df, incoming_df).selectExpr(
            "*", "'inserted' AS action"
        )
    )


def merge_airports(existing_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Insert new airports, leaving existing ones unchanged and tagging each row with its ``action``."""
    incoming_df = extract_airports(flights_df).filter(
        is_usable("iata_code", "iata_code")
    )
    new_airports_df = enforce_airport_limits(
        _build_new_members(
            incoming_df, existing_df, "aeropuerto_sk", "iata_code", "first_seen"
        )
    )
    unchanged_df = existing_df.selectExpr(*AIRPORT_COLUMNS, "'kept' AS action")
    return unchanged_df.unionByName(
        new_airports_df.selectExpr("*", "'inserted' AS action")
    )


def find_limit_violations(flights_df: DataFrame) -> DataFrame:
    """Find airline and airport dimension values that violate the warehouse's length or NOT NULL constraints."""

    def unpivot_lengths(
        members_df: DataFrame, dimension: str, *columns: str
    ) -> DataFrame:
        length_rows = [
            (f"'{name}'", f"length({name})", MAX_LENGTH[name]) for name in columns
        ]
        unpivot_expr = stack_rows(
            ["column_name", "value_length", "max_length"], length_rows
        )
        return members_df.selectExpr(
            f"'{dimension}' AS dimension", "iata_code", unpivot_expr
        )

    airline_lengths_df = unpivot_lengths(
        extract_airlines(flights_df), "airline", "iata_code", "nombre_aerolinea"
    )
    airport_lengths_df = unpivot_lengths(
        extract_airports(flights_df), "airport", "iata_code", *AIRPORT_ATTRIBUTES
    )
    is_violation = "value_length > max_length OR (value_length IS NULL AND column_name = 'nombre_aerolinea')"
    rule_expr = "IF(value_length IS NULL, 'not_null', 'length') AS rule_name"
    violations_df = airline_lengths_df.union(airport_lengths_df).filter(is_violation)
    return violations_df.selectExpr(
        "dimension", "iata_code", "column_name", rule_expr, "value_length"
    )


def find_attribute_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return every value of each airline or airport attribute that has multiple distinct values for the same code."""
    member_rows = [
        ("true", AIRLINE_CODE, AIRLINE_NAME, "NULL", "NULL"),
        ("false", *_ORIGIN),
        ("false", *_DESTINATION),
    ]
    member_columns = ["is_airline", "iata_code", "label", "state_code", "state_name"]
    occurrences_df = filter_valid_dates(raw_df).selectExpr(
        "row_seq", stack_rows(member_columns, member_rows)
    )
    variants_df = summarise(
        occurrences_df.filter("iata_code IS NOT NULL"),
        member_columns,
        "count(*) AS sightings",
        "min(row_seq) AS first_row_seq",
        "max(row_seq) AS last_row_seq",
    )
    attribute_rows = [
        ("IF(is_airline, 'name', 'city')", "label"),
        ("'state_code'", "state_code"),
        ("'state_name'", "state_name"),
    ]
    attributes_df = variants_df.selectExpr(
        "*",
        "IF(is_airline, 'airline', 'airport') AS dimension",
        stack_rows(["attribute", "attribute_value"], attribute_rows),
    )
    attribute_keys = ["dimension", "iata_code", "attribute"]
    value_counts_df = materialise(
        summarise(
            attributes_df.filter("attribute_value IS NOT NULL"),
            [*attribute_keys, "attribute_value"],
            "sum(sightings) AS sightings",
            "min(first_row_seq) AS first_row_seq",
            "max(last_row_seq) AS last_row_seq",
        )
    )
    conflicts_df = (
        summarise(value_counts_df, attribute_keys, "count(*) AS variants")
        .filter("variants > 1")
        .drop("variants")
    )
    return lookup_join(value_counts_df, conflicts_df, attribute_keys, "left_semi")
