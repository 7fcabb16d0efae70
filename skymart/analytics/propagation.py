"""Delay propagation across an aircraft's daily legs, and root-cause attribution.

An aircraft has at most one leg per scheduled minute, so after deduplication each aircraft-day is a small group,
regardless of how many duplicates the input contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.functions.numbers import is_finite
from skymart.functions.reshape import stack_rows
from skymart.operators.cleaning import filter_valid_dates
from skymart.operators.relational import (
    find_skewed_keys,
    lookup_join,
    materialise,
    summarise,
)

AIRCRAFT_DAY_KEY = ("tail_number", "flight_date")
_LEG_WINDOW = f"OVER (PARTITION BY {', '.join(AIRCRAFT_DAY_KEY)} ORDER BY crsdeptime)"
# Maps each delay cause to the raw column with its reported minutes.
_DELAY_CAUSE_COLUMNS = {
    "carrier": "carrierdelay",
    "weather": "weatherdelay",
    "security": "securitydelay",
    "air_traffic": "nasdelay",
    "inherited": "lateaircraftdelay",
}


def _clean_minutes(column: str) -> str:
    return f"IF({column} > 0 AND {is_finite(column)}, {column}, 0D)"


def _filter_operated_flights(raw: DataFrame) -> DataFrame:
    return filter_valid_dates(
        raw.filter("cancelled = 0 AND origin IS NOT NULL AND dest IS NOT NULL")
    )


def _deduplicate_legs(flights: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each leg, with its ``row_seq``, ``origin``, ``dest`` and the given columns."""
    leg_key = [*AIRCRAFT_DAY_KEY, "crsdeptime"]
    latest_expr = f"max(struct(row_seq, origin, dest, {', '.join(columns)})) AS latest"
    return summarise(flights, leg_key, latest_expr).selectExpr(*leg_key, "latest.*")


def _repartition_by_aircraft_day(
    flights: DataFrame, skewed_keys: DataFrame | None, *columns: str
) -> DataFrame:
    """Repartition by aircraft-day so that deduplicating, linking and chaining legs need no further shuffle.

    Skew comes only from duplicate records, so rows with ``skewed_keys`` are deduplicated first to avoid sending them
    all to one task.
    """
    if skewed_keys is not None:
        deduplicated = _deduplicate_legs(
            flights.join(skewed_keys, skewed_keys.columns, "left_semi"), *columns
        )
        flights = (
            flights.join(skewed_keys, skewed_keys.columns, "left_anti")
            .select(deduplicated.columns)
            .union(deduplicated)
        )
    return flights.repartition(*AIRCRAFT_DAY_KEY)


def _link_consecutive_legs(legs: DataFrame, can_hand_on: str = "true") -> DataFrame:
    """Flag legs that inherit delay from the previous leg (``follows``) or propagate it to the next (``followed``).

    ``can_hand_on`` is the SQL predicate that a leg must satisfy to propagate delay.
    """
    follows_expr = (
        f"inherited > 0 AND lag(IF({can_hand_on}, dest, NULL)) {_LEG_WINDOW} = origin"
    )
    followed_expr = (
        f"{can_hand_on} AND lead(IF(inherited > 0, origin, NULL)) {_LEG_WINDOW} = dest"
    )
    return legs.selectExpr(
        "*",
        f"coalesce({follows_expr}, false) AS follows",
        f"coalesce({followed_expr}, false) AS followed",
    )


def _aggregate_chains(linked_legs: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate each delay chain: a root leg and the one or more consecutive legs that inherit delay after it."""
    chained_legs = linked_legs.filter("follows OR followed").selectExpr(
        "*", f"count_if(NOT follows) {_LEG_WINDOW} AS chain"
    )
    return summarise(chained_legs, [*AIRCRAFT_DAY_KEY, "chain"], *aggregates)


def find_delay_chains(raw: DataFrame) -> DataFrame:
    """Return one row per flight that started a chain of late-aircraft delays, with the chain's inherited minutes."""
    flights = _filter_operated_flights(
        raw.filter("tail_number IS NOT NULL AND crsdeptime IS NOT NULL")
    )
    flights = flights.selectExpr(
        "*", f"{_clean_minutes('lateaircraftdelay')} AS inherited"
    )
    flights = _repartition_by_aircraft_day(
        flights, find_skewed_keys(raw, ["tail_number", "flightdate"]), "inherited"
    )
    return _aggregate_chains(
        _link_consecutive_legs(_deduplicate_legs(flights, "inherited")),
        "min_by(row_seq, crsdeptime) AS root_row_seq",
        "min_by(origin, crsdeptime) AS root_origin",
        "max_by(dest, crsdeptime) AS last_dest",
        "int(count_if(follows)) AS followers",
        "sum(IF(follows, inherited, 0D)) AS inherited_minutes",
    ).selectExpr(
        "root_row_seq",
        *AIRCRAFT_DAY_KEY,
        "root_origin",
        "last_dest",
        "followers",
        "inherited_minutes",
    )


def attribute_delay(raw: DataFrame) -> DataFrame:
    """Attribute every reported delay minute to an airport and root cause, preserving the total.

    * ``direct_minutes``: carrier, weather and security minutes are attributed to the flight's origin.
    * ``air_traffic_minutes`` are split between origin and destination in proportion to their congestion that day. A
      fraction equal to the airport's weather share for the day is attributed to weather.
    * ``knock_on_minutes``: late-aircraft minutes are attributed recursively to the previous leg, in proportion to that
      leg's own delay minutes. With no delayed previous leg, they are attributed to the origin as ``untraced``.
    """
    legs = materialise(_prepare_legs(raw))
    conditions = materialise(_compute_airport_conditions(legs).filter("congestion > 0"))
    delayed_legs = _with_amplification(legs.filter("total > 0"))
    for endpoint in ("origin", "dest"):
        endpoint_conditions = conditions.toDF(
            endpoint, "flight_date", f"{endpoint}_congestion", f"{endpoint}_weather"
        )
        delayed_legs = lookup_join(
            delayed_legs, endpoint_conditions, [endpoint, "flight_date"], "left"
        )
    outbound_expr = "air_traffic * coalesce(try_divide(origin_congestion, origin_congestion + dest_congestion), 0)"
    allocated = delayed_legs.selectExpr(
        "*", f"{outbound_expr} AS outbound", f"air_traffic - {outbound_expr} AS inbound"
    )
    attribution_rows = [
        ("origin", "'carrier'", "'direct'", "carrier"),
        ("origin", "'weather'", "'direct'", "weather"),
        ("origin", "'security'", "'direct'", "security"),
        ("origin", "'weather'", "'air_traffic'", "outbound * origin_weather"),
        ("origin", "'congestion'", "'air_traffic'", "outbound * (1 - origin_weather)"),
        ("dest", "'weather'", "'air_traffic'", "inbound * dest_weather"),
        ("dest", "'congestion'", "'air_traffic'", "inbound * (1 - dest_weather)"),
        ("origin", "'untraced'", "'knock_on'", "IF(follows, 0D, inherited)"),
    ]
    attributions = allocated.selectExpr(
        "amplification",
        stack_rows(["airport", "first_cause", "way", "minutes"], attribution_rows),
    )
    return summarise(
        attributions.filter("minutes > 0"),
        ["airport", "first_cause"],
        "sum(IF(way = 'direct', minutes, 0D)) AS direct_minutes",
        "sum(IF(way = 'air_traffic', minutes, 0D)) AS air_traffic_minutes",
        "sum(minutes * (amplification + IF(way = 'knock_on', 1, 0))) AS knock_on_minutes",
        "sum(minutes * (amplification + 1)) AS total_minutes",
    )


def _prepare_legs(raw: DataFrame) -> DataFrame:
    """Return operated legs with their delay minutes and link flags.

    Legs without a tail number or a valid scheduled departure time are left unlinked.
    """
    flights = _filter_operated_flights(raw).selectExpr(
        "*",
        *(
            f"{_clean_minutes(column)} AS {name}"
            for name, column in _DELAY_CAUSE_COLUMNS.items()
        ),
    )
    total_expr = " + ".join(_DELAY_CAUSE_COLUMNS)
    # Restricting times to 0-2400 bounds the length of a chain, whose legs are later collected into one row.
    is_linkable = (
        "tail_number IS NOT NULL AND coalesce(crsdeptime BETWEEN 0 AND 2400, false)"
    )
    linked_legs = _link_consecutive_legs(
        _deduplicate_legs(flights.filter(is_linkable), *_DELAY_CAUSE_COLUMNS),
        can_hand_on=f"{total_expr} > 0",
    )
    unlinked_legs = flights.filter(f"NOT ({is_linkable})").selectExpr(
        "*", "false AS follows", "false AS followed"
    )
    return linked_legs.union(unlinked_legs.selectExpr(*linked_legs.columns)).selectExpr(
        "* EXCEPT (row_seq)", f"{total_expr} AS total"
    )


def _with_amplification(legs: DataFrame) -> DataFrame:
    """Add ``amplification`` to each delayed leg: the downstream delay minutes caused per minute of its own delay."""
    leg_columns = [
        "crsdeptime",
        "flight_date",
        "origin",
        "dest",
        *_DELAY_CAUSE_COLUMNS,
        "total",
        "follows",
    ]
    # Fold from the last leg to the first. Each leg attributes its inherited minutes to the previous leg, plus the
    # inherited fraction of the downstream delay attributed to it.
    propagated_expr = "leg.inherited * (1 + element_at(charged, -1) / leg.total)"
    downstream_delays_expr = f"aggregate(legs, array(0D), (charged, leg) -> array_append(charged, {propagated_expr}))"
    chained_legs = (
        _aggregate_chains(
            legs,
            f"sort_array(collect_list(struct({', '.join(leg_columns)})), false) AS legs",
        )
        .selectExpr(
            f"inline(arrays_zip(legs, slice({downstream_delays_expr}, 1, size(legs)))) AS (leg, charged)"
        )
        .selectExpr("leg.*", "charged / leg.total AS amplification")
    )
    return chained_legs.union(
        legs.filter("NOT (follows OR followed)").selectExpr(*leg_columns, "0D")
    )


def _compute_airport_conditions(legs: DataFrame) -> DataFrame:
    """Compute congestion and weather share per airport and day.

    ``congestion`` is the mean air-traffic delay per movement, and ``weather_share`` is weather minutes as a fraction
    of weather plus air-traffic minutes.
    """
    movements = legs.selectExpr(
        "flight_date",
        "air_traffic",
        "stack(2, origin, weather, dest, 0D) AS (airport, weather)",
    )
    return summarise(
        movements,
        ["airport", "flight_date"],
        "avg(air_traffic) AS congestion",
        "coalesce(try_divide(sum(weather), sum(weather + air_traffic)), 0D) AS weather_share",
    )
