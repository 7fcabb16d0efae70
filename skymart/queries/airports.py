"""Queries on airport traffic, cancellations, diversions and the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics import airports, network, propagation
from skymart.model import AIRPORTS, FACTS, RAW
from skymart.queries.shared import VALID_DATE_RAW_SQL
from skymart.sources.tables import read_table, read_tables


def top_cancellation_origin_keys(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the origin keys with the most cancelled flights, using only the fact table."""
    return airports.rank_by_cancellations(
        airports.count_cancellations_by_origin(read_table(spark, data_dir, FACTS)), top
    )


TOP_CANCELLATION_ORIGIN_KEYS_SQL = """
SELECT origen_sk, count(*) AS cancellations,
       row_number() OVER (ORDER BY count(*) DESC, origen_sk)::INT AS cancellation_rank
FROM fact_vuelo WHERE cancelled = 1 GROUP BY origen_sk QUALIFY cancellation_rank <= 20
"""


def top_cancellation_origins(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the origin airports with the most cancelled flights, along with their states."""
    facts, airport_dim = read_tables(spark, data_dir, FACTS, AIRPORTS)
    return airports.rank_airports_by_cancellations(
        airports.count_cancellations_by_origin(facts), airport_dim, top
    )


TOP_CANCELLATION_ORIGINS_SQL = """
SELECT origen_sk, iata_code, estado_nombre, count(*) AS cancellations,
       row_number() OVER (ORDER BY count(*) DESC, iata_code)::INT AS cancellation_rank
FROM fact_vuelo JOIN dim_aeropuerto ON aeropuerto_sk = origen_sk
WHERE cancelled = 1 GROUP BY origen_sk, iata_code, estado_nombre QUALIFY cancellation_rank <= 20
"""


def airport_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each airport's traffic and on-time performance as an origin and as a destination."""
    return airports.summarise_airports_by_role(
        *read_tables(spark, data_dir, FACTS, AIRPORTS)
    )


AIRPORT_ROLE_SUMMARY_SQL = """
WITH leaving AS (
    SELECT aeropuerto_sk, iata_code, count(flight_sk) AS departures,
           count(*) FILTER (cancelled = 1) AS cancelled_departures, count(DISTINCT destino_sk) AS destinations,
           avg(dep_delay) AS avg_dep_delay, avg(taxi_out) AS avg_taxi_out
    FROM dim_aeropuerto LEFT JOIN fact_vuelo ON aeropuerto_sk = origen_sk GROUP BY ALL
), landing AS (
    SELECT aeropuerto_sk, count(flight_sk) AS arrivals, count(*) FILTER (diverted = 1) AS diverted_arrivals,
           avg(arr_delay) AS avg_arr_delay, avg(taxi_in) AS avg_taxi_in
    FROM dim_aeropuerto LEFT JOIN fact_vuelo ON aeropuerto_sk = destino_sk GROUP BY ALL
)
SELECT * FROM leaving JOIN landing USING (aeropuerto_sk)
"""


def state_cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cancellations by origin state and reason, relative to the state's traffic, for a heat map."""
    return airports.summarise_cancellations_by_state(
        *read_tables(spark, data_dir, FACTS, AIRPORTS)
    )


STATE_CANCELLATION_REASONS_SQL = """
WITH flights AS (
    SELECT estado_nombre, cancelled, coalesce(cancellation_code, 'N/A') AS code,
           count(*) OVER (PARTITION BY estado_nombre) AS traffic
    FROM fact_vuelo JOIN dim_aeropuerto ON aeropuerto_sk = origen_sk
)
SELECT estado_nombre, code AS cancellation_code, count(*) AS cancellations, max(traffic) AS state_flights,
       100 * count(*) / max(traffic) AS pct_of_flights
FROM flights WHERE cancelled = 1 GROUP BY ALL
"""


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which at least 10% of an airport's departures were cancelled."""
    return airports.find_disruption_streaks(read_table(spark, data_dir, FACTS))


AIRPORT_DISRUPTION_SPELLS_SQL = """
WITH disrupted AS (
    SELECT origen_sk, flight_date, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations
    FROM fact_vuelo GROUP BY origen_sk, flight_date HAVING cancellations * 10 >= flights
), starts AS (
    SELECT today.origen_sk, today.flight_date AS first_date
    FROM disrupted today ANTI JOIN disrupted eve
      ON eve.origen_sk = today.origen_sk AND eve.flight_date + 1 = today.flight_date
)
SELECT starts.origen_sk, first_date, max(flight_date) AS last_date, count(*)::INT AS spell_days,
       sum(flights)::BIGINT AS flights, sum(cancellations)::BIGINT AS cancellations
FROM disrupted ASOF JOIN starts ON disrupted.origen_sk = starts.origen_sk AND flight_date >= first_date
GROUP BY ALL
"""


def diversion_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise where diverted flights landed, using the sparse diversion columns that cleaning drops."""
    return airports.summarise_diversions(read_table(spark, data_dir, RAW))


DIVERSION_AIRPORTS_SQL = """
SELECT diversion_airport, count(*) AS landings, count(DISTINCT row_seq) AS flights,
       count(*) FILTER (stop = 'div1airport') AS first_landings,
       count(*) FILTER (diversion_airport = origin) AS returns_to_origin, count(DISTINCT dest) AS planned_destinations
FROM raw_flights
UNPIVOT (diversion_airport FOR stop IN (div1airport, div2airport, div3airport, div4airport, div5airport))
WHERE diverted = 1 GROUP BY ALL
"""


def airport_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank in the graph of flown routes. The scores sum to 1."""
    return network.pagerank(
        *read_tables(spark, data_dir, FACTS, AIRPORTS), iterations, damping
    )


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in legs, between connected airports in each airline's network."""
    return network.compute_shortest_path_lengths(read_table(spark, data_dir, FACTS))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back through each aircraft's same-day legs to the root flight."""
    return propagation.find_delay_chains(read_table(spark, data_dir, RAW))


DELAY_PROPAGATION_CHAINS_SQL = f"""
WITH RECURSIVE latest AS (
    FROM {VALID_DATE_RAW_SQL}
    WHERE cancelled = 0 AND tail_number IS NOT NULL AND crsdeptime IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY tail_number, flight_date, crsdeptime)
), legs AS MATERIALIZED (
    SELECT row_seq, tail_number, flight_date, origin, dest, lateaircraftdelay,
           CASE WHEN lag(dest) OVER aircraft = origin AND isfinite(lateaircraftdelay) AND lateaircraftdelay > 0
                THEN lag(row_seq) OVER aircraft END AS follows
    FROM latest WINDOW aircraft AS (PARTITION BY tail_number, flight_date ORDER BY crsdeptime)
), chains AS (
    SELECT row_seq AS root_row_seq, tail_number, flight_date, origin AS root_origin, dest AS last_dest,
           0 AS followers, 0::DOUBLE AS inherited_minutes, row_seq AS last_leg
    FROM legs WHERE follows IS NULL
    UNION ALL
    SELECT root_row_seq, chains.tail_number, chains.flight_date, root_origin, dest,
           followers + 1, inherited_minutes + lateaircraftdelay, row_seq
    FROM chains JOIN legs ON follows = last_leg
)
SELECT * EXCLUDE (last_leg) FROM chains ANTI JOIN legs ON follows = last_leg WHERE followers > 0
"""


def network_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute all reported delay minutes to an airport and root cause, tracing propagated delay to its source."""
    return propagation.attribute_delay(read_table(spark, data_dir, RAW))
