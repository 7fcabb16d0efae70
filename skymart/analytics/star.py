"""Star schema joins from facts, or their aggregates, to dimensions. Each report joins only the dimensions it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.model import AIRLINES, AIRPORTS, DAYS, Dimensions
from skymart.operators.relational import lookup_join

# A flight that reached its destination and reported an arrival delay.
IS_COMPLETED = "cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL"


def with_day(df: DataFrame, days: DataFrame) -> DataFrame:
    """Join the day dimension to add ``fecha``, dropping unmatched rows."""
    return lookup_join(df, days.selectExpr("tiempo_sk", "fecha"), ["tiempo_sk"])


def with_airline(
    df: DataFrame, airlines: DataFrame, *exprs: str, how: str = "inner"
) -> DataFrame:
    """Join the airline dimension to add the columns selected by ``exprs``."""
    return lookup_join(
        df, airlines.selectExpr("aerolinea_sk", *exprs), ["aerolinea_sk"], how
    )


def with_airport(
    df: DataFrame, airports: DataFrame, join_key: str, *exprs: str, how: str = "inner"
) -> DataFrame:
    """Join the airport dimension on ``join_key`` to add the columns selected by ``exprs``."""
    return lookup_join(
        df, airports.selectExpr(f"aeropuerto_sk AS {join_key}", *exprs), [join_key], how
    )


def with_route(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the ``origen`` and ``destino`` codes by joining the role-playing airport dimension twice."""
    with_origin = with_airport(df, airports, "origen_sk", "iata_code AS origen")
    return with_airport(with_origin, airports, "destino_sk", "iata_code AS destino")


def denormalise_flights(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the flights whose four foreign keys resolve, with their airline name and airport codes."""
    enriched = with_airline(
        with_day(facts, dimensions[DAYS]), dimensions[AIRLINES], "nombre_aerolinea"
    )
    return with_route(enriched, dimensions[AIRPORTS]).selectExpr(
        "flight_sk",
        "flight_date",
        "nombre_aerolinea",
        "origen",
        "destino",
        "arr_delay",
        "cancelled",
    )
