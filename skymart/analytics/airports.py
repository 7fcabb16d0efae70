"""Traffic, cancellations and diversions by airport and state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.analytics.star import with_airport
from skymart.functions.aggregates import FLIGHTS, safe_divide, partial_aggregates
from skymart.model import DIVERSION_COLUMNS, NO_CANCELLATION
from skymart.operators.relational import summarise

CANCELLATIONS = "count_if(cancelled = 1) AS cancellations"
# An airport-day counts as disrupted when at least 10% of its departures are cancelled.
IS_DISRUPTED = "10 * cancellations >= flights"


def count_cancellations_by_origin(facts: DataFrame) -> DataFrame:
    return summarise(
        facts.filter("cancelled = 1"), ["origen_sk"], "count(*) AS cancellations"
    )


def rank_by_cancellations(
    counts: DataFrame, top_n: int, tie_breaker: str = "origen_sk"
) -> DataFrame:
    """Return the ``top_n`` rows by ``cancellations``, with their ``cancellation_rank``."""
    top_rows = counts.orderBy(
        ["cancellations", tie_breaker], ascending=[False, True]
    ).limit(top_n)
    return top_rows.selectExpr(
        "*",
        f"row_number() OVER (ORDER BY cancellations DESC, {tie_breaker}) AS cancellation_rank",
    )


def rank_airports_by_cancellations(
    counts: DataFrame, airports: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` known airports and their states, given one ``cancellations`` count per ``origen_sk``."""
    enriched = with_airport(counts, airports, "origen_sk", "iata_code", "estado_nombre")
    airport_counts = enriched.selectExpr(
        "origen_sk", "iata_code", "estado_nombre", "cancellations"
    )
    return rank_by_cancellations(airport_counts, top_n, "iata_code")


def summarise_airports_by_role(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarise each airport's traffic and punctuality as origin and destination in one scan of the fact table."""
    routes = summarise(
        facts,
        ["origen_sk", "destino_sk"],
        FLIGHTS,
        CANCELLATIONS,
        "count_if(diverted = 1) AS diversions",
        *partial_aggregates("dep_delay", "taxi_out", "arr_delay", "taxi_in"),
    )
    endpoints = routes.selectExpr(
        "*",
        "stack(2, origen_sk, true, destino_sk, false) AS (aeropuerto_sk, departing)",
    )
    departure_filter = "FILTER (WHERE departing)"
    arrival_filter = "FILTER (WHERE NOT departing)"

    def build_mean_expr(measure: str, role_filter: str) -> str:
        return f"{safe_divide(f'sum({measure}_sum) {role_filter}', f'sum({measure}_values) {role_filter}')} AS avg_{measure}"

    per_airport = summarise(
        endpoints,
        ["aeropuerto_sk"],
        f"sum(flights) {departure_filter} AS departures",
        f"sum(cancellations) {departure_filter} AS cancelled_departures",
        f"count(*) {departure_filter} AS destinations",
        build_mean_expr("dep_delay", departure_filter),
        build_mean_expr("taxi_out", departure_filter),
        f"sum(flights) {arrival_filter} AS arrivals",
        f"sum(diversions) {arrival_filter} AS diverted_arrivals",
        build_mean_expr("arr_delay", arrival_filter),
        build_mean_expr("taxi_in", arrival_filter),
    )
    count_columns = [
        "departures",
        "cancelled_departures",
        "destinations",
        "arrivals",
        "diverted_arrivals",
    ]
    return (
        airports.select("aeropuerto_sk", "iata_code")
        .join(per_airport, "aeropuerto_sk", "left")
        .fillna(0, count_columns)
    )


def summarise_cancellations_by_state(
    facts: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count cancellations by origin state and reason, with their percentage of the state's flights."""
    # Group non-cancelled flights under a null code so the same scan also yields each state's total flights.
    code_expr = f"IF(cancelled = 1, coalesce(cancellation_code, '{NO_CANCELLATION}'), NULL) AS cancellation_code"
    enriched = with_airport(
        summarise(facts, ["origen_sk", code_expr], FLIGHTS),
        airports,
        "origen_sk",
        "estado_nombre",
    )
    return (
        summarise(
            enriched,
            ["estado_nombre", "cancellation_code"],
            "sum(flights) AS cancellations",
        )
        .selectExpr(
            "*", "sum(cancellations) OVER (PARTITION BY estado_nombre) AS state_flights"
        )
        .filter("cancellation_code IS NOT NULL")
        .selectExpr("*", "100 * cancellations / state_flights AS pct_of_flights")
    )


def find_disruption_streaks(facts: DataFrame) -> DataFrame:
    """Return one row per maximal streak of consecutive disrupted days at each origin."""
    disrupted_days = summarise(
        facts, ["origen_sk", "flight_date"], FLIGHTS, CANCELLATIONS
    ).filter(IS_DISRUPTED)
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id_expr = "unix_date(flight_date) - row_number() OVER (PARTITION BY origen_sk ORDER BY flight_date) AS spell"
    return summarise(
        disrupted_days.selectExpr("*", streak_id_expr),
        ["origen_sk", "spell"],
        "min(flight_date) AS first_date",
        "max(flight_date) AS last_date",
        "int(count(*)) AS spell_days",
        "sum(flights) AS flights",
        "sum(cancellations) AS cancellations",
    ).drop("spell")


def summarise_diversions(raw: DataFrame) -> DataFrame:
    """Count landings, flights and distinct planned destinations for each diversion airport."""
    landings = (
        raw.filter("diverted = 1")
        .selectExpr("origin", "dest", f"array({', '.join(DIVERSION_COLUMNS)}) AS stops")
        .selectExpr("*", "posexplode(stops) AS (stop, diversion_airport)")
        .filter("diversion_airport IS NOT NULL")
    )
    return summarise(
        landings,
        ["diversion_airport"],
        "count(*) AS landings",
        "count_if(array_position(stops, diversion_airport) = stop + 1) AS flights",
        "count_if(stop = 0) AS first_landings",
        "count_if(diversion_airport = origin) AS returns_to_origin",
        "count(DISTINCT dest) AS planned_destinations",
    )
