"""Queries on flight delays by airline, route and time period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics import delays, star
from skymart.model import AIRLINES, AIRPORTS, DAYS, FACTS, RAW, Period
from skymart.operators.months import filter_by_period
from skymart.queries.shared import (
    VALID_DATE_RAW_SQL,
    FIRST_QUARTER_2024,
    mean_sql,
    month_sql,
)
from skymart.sources.tables import open_tables, read_dimensions, read_table, read_tables

_MEAN_DELAY = f"{mean_sql('arr_delay')} AS avg_arr_delay"
_IN_QUARTER = "flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
_COMPLETED = "cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL"


def avg_delay_by_airline_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airline keys by mean arrival delay over all facts."""
    return delays.rank_airline_keys(read_table(spark, data_dir, FACTS))


AVG_DELAY_BY_AIRLINE_KEY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_arr_delay DESC NULLS FIRST, aerolinea_sk)::INT AS delay_rank
FROM (SELECT aerolinea_sk, {_MEAN_DELAY} FROM fact_vuelo GROUP BY aerolinea_sk)
"""


def avg_delay_by_airline_key_in_quarter(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Rank airline keys by mean arrival delay in a period, with partition pruning on month-partitioned facts."""
    return delays.rank_airline_keys(
        filter_by_period(read_table(spark, data_dir, FACTS), period)
    )


AVG_DELAY_BY_AIRLINE_KEY_IN_QUARTER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_arr_delay DESC NULLS FIRST, aerolinea_sk)::INT AS delay_rank
FROM (SELECT aerolinea_sk, {_MEAN_DELAY} FROM fact_vuelo WHERE {_IN_QUARTER} GROUP BY aerolinea_sk)
"""


def avg_delay_by_airline_in_quarter(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Rank airline names by mean arrival delay in a period, with partition pruning on month-partitioned facts."""
    facts, airlines = read_tables(spark, data_dir, FACTS, AIRLINES)
    return delays.rank_airlines(filter_by_period(facts, period), airlines)


AVG_DELAY_BY_AIRLINE_IN_QUARTER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_arr_delay DESC NULLS FIRST, nombre_aerolinea)::INT AS delay_rank
FROM (
    SELECT nombre_aerolinea, {_MEAN_DELAY}
    FROM fact_vuelo JOIN dim_aerolinea USING (aerolinea_sk) WHERE {_IN_QUARTER} GROUP BY nombre_aerolinea
)
"""


def top_airlines_by_delay(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the airlines with the highest mean arrival delay, rounded to two decimal places."""
    return delays.get_most_delayed_airlines(
        *read_tables(spark, data_dir, FACTS, AIRLINES), top
    )


TOP_AIRLINES_BY_DELAY_SQL = """
WITH sums AS (
    SELECT nombre_aerolinea, (sum(arr_delay) * 100)::BIGINT AS cents, nullif(count(arr_delay), 0) AS n
    FROM fact_vuelo JOIN dim_aerolinea USING (aerolinea_sk) GROUP BY nombre_aerolinea
), means AS (
    SELECT nombre_aerolinea,
           (sign(cents) * (abs(cents) // n + (2 * (abs(cents) % n) >= n)::INT) * 0.01)::DECIMAL(9, 2) AS avg_arr_delay
    FROM sums
)
SELECT *, row_number() OVER (ORDER BY avg_arr_delay DESC NULLS FIRST, nombre_aerolinea)::INT AS delay_rank
FROM means QUALIFY delay_rank <= 10
"""


def daily_airline_delay(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER_2024
) -> DataFrame:
    """Compute each airline's daily flight count and mean arrival delay in a period, for a line chart."""
    facts, airlines = read_tables(spark, data_dir, FACTS, AIRLINES)
    return delays.compute_daily_delay(filter_by_period(facts, period), airlines)


DAILY_AIRLINE_DELAY_SQL = f"""
SELECT flight_date, nombre_aerolinea, count(*) AS flights, {_MEAN_DELAY}
FROM fact_vuelo JOIN dim_aerolinea USING (aerolinea_sk) WHERE {_IN_QUARTER} GROUP BY flight_date, nombre_aerolinea
"""


def drilldown_day_airline(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 1, 15),
    airline_key: int = 1,
) -> DataFrame:
    """Compute one airline's flight count and mean arrival delay on one day.

    If the facts are partitioned by month, only one partition is read.
    """
    return delays.summarise_airline_day(
        read_table(spark, data_dir, FACTS), day, airline_key
    )


DRILLDOWN_DAY_AIRLINE_SQL = f"""
SELECT count(*) AS total_flights, {_MEAN_DELAY}
FROM fact_vuelo WHERE flight_date = DATE '2024-01-15' AND aerolinea_sk = 1
"""


def star_join_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the flight facts to all their dimensions to produce one denormalised table."""
    tables = open_tables(spark, data_dir)
    return star.denormalise_flights(tables.read(FACTS), read_dimensions(tables))


STAR_JOIN_FLIGHTS_SQL = """
SELECT flight_sk, flight_date, nombre_aerolinea, departure.iata_code AS origen, arrival.iata_code AS destino,
       arr_delay, cancelled
FROM fact_vuelo
JOIN dim_tiempo USING (tiempo_sk)
JOIN dim_aerolinea USING (aerolinea_sk)
JOIN dim_aeropuerto departure ON departure.aeropuerto_sk = origen_sk
JOIN dim_aeropuerto arrival ON arrival.aeropuerto_sk = destino_sk
"""


def star_join_preview(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the first ``size`` denormalised flights in key order, as a spot check after a load."""
    return star_join_flights(spark, data_dir).orderBy("flight_sk").limit(size)


STAR_JOIN_PREVIEW_SQL = f"{STAR_JOIN_FLIGHTS_SQL} ORDER BY flight_sk LIMIT 20"


def arrival_delay_histogram(
    spark: SparkSession, data_dir: str, bin_minutes: int = 15
) -> DataFrame:
    """Compute a histogram of arrival delays."""
    return delays.compute_delay_histogram(
        read_table(spark, data_dir, FACTS), bin_minutes
    )


ARRIVAL_DELAY_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT (floor(arr_delay / 15) * 15)::INT AS bin_start, count(*) AS flights
    FROM fact_vuelo WHERE arr_delay IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * flights / (SELECT sum(flights) FROM bins) AS pct,
       100 * sum(flights) OVER (ORDER BY bin_start) / (SELECT sum(flights) FROM bins) AS cumulative_pct
FROM bins
"""


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of each airline's arrival delays, which the mean does not show."""
    return delays.compute_delay_percentiles(read_table(spark, data_dir, FACTS))


ARRIVAL_DELAY_PERCENTILES_SQL = f"""
SELECT aerolinea_sk, flights, delays[1] AS min_delay, delays[(50 * flights + 99) // 100] AS p50,
       delays[(90 * flights + 99) // 100] AS p90, delays[(99 * flights + 99) // 100] AS p99, delays[-1] AS max_delay
FROM (
    SELECT aerolinea_sk, count(*) AS flights, list(arr_delay ORDER BY arr_delay) AS delays
    FROM fact_vuelo WHERE {_COMPLETED} GROUP BY aerolinea_sk
)
"""


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each airline's monthly delay and cancellations, with its rank and prior-year delay."""
    return delays.build_monthly_scorecard(
        *read_tables(spark, data_dir, FACTS, AIRLINES)
    )


AIRLINE_MONTHLY_SCORECARD_SQL = f"""
WITH months AS (
    SELECT iata_code, {month_sql()} AS flight_month, count(*) AS flights, {_MEAN_DELAY},
           100 * avg(cancelled) AS pct_cancelled
    FROM fact_vuelo JOIN dim_aerolinea USING (aerolinea_sk) GROUP BY ALL
)
SELECT own.*,
       CASE WHEN own.avg_arr_delay IS NOT NULL THEN (
           SELECT 1 + count(*) FROM months other
           WHERE other.flight_month = own.flight_month AND other.avg_arr_delay > own.avg_arr_delay
       )::INT END AS delay_rank,
       earlier.avg_arr_delay AS prior_year_avg_arr_delay
FROM months own
LEFT JOIN months earlier
  ON earlier.iata_code = own.iata_code AND earlier.flight_month + INTERVAL 12 MONTH = own.flight_month
"""


def rolling_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily rolling mean arrival delay over the last seven calendar days."""
    return delays.compute_rolling_weekly_delay(read_table(spark, data_dir, FACTS))


ROLLING_AIRLINE_DELAY_SQL = f"""
SELECT days.*, count(*) AS flights_7d, {mean_sql('arr_delay')} AS avg_arr_delay_7d
FROM (SELECT aerolinea_sk, flight_date, count(*) AS flights FROM fact_vuelo GROUP BY ALL) days
JOIN fact_vuelo recent
  ON recent.aerolinea_sk = days.aerolinea_sk AND recent.flight_date BETWEEN days.flight_date - 6 AND days.flight_date
GROUP BY ALL
"""


def worst_routes_per_airline(
    spark: SparkSession, data_dir: str, top: int = 5, min_flights: int = 5
) -> DataFrame:
    """Return each airline's routes with the highest mean arrival delay."""
    return delays.get_most_delayed_routes(
        *read_tables(spark, data_dir, FACTS, AIRLINES, AIRPORTS), top, min_flights
    )


WORST_ROUTES_PER_AIRLINE_SQL = f"""
WITH routes AS (
    SELECT airline.iata_code AS airline_code, departure.iata_code AS origen, arrival.iata_code AS destino,
           count(*) AS flights, {_MEAN_DELAY}
    FROM fact_vuelo
    JOIN dim_aerolinea airline USING (aerolinea_sk)
    JOIN dim_aeropuerto departure ON departure.aeropuerto_sk = origen_sk
    JOIN dim_aeropuerto arrival ON arrival.aeropuerto_sk = destino_sk
    WHERE {_COMPLETED} GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, row_number() OVER (PARTITION BY airline_code ORDER BY avg_arr_delay DESC, origen, destino)::INT AS route_rank
FROM routes QUALIFY route_rank <= 5
"""


def weekday_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delays and cancellations by year and day of week."""
    return delays.summarise_by_weekday(*read_tables(spark, data_dir, FACTS, DAYS))


WEEKDAY_DELAY_PROFILE_SQL = """
SELECT year(fecha)::INT AS anio, isodow(fecha)::INT AS dia_semana, isodow(fecha) IN (6, 7) AS es_fin_semana,
       count(*) AS flights, count(DISTINCT fecha) AS flight_days, avg(dep_delay) AS avg_dep_delay,
       avg(arr_delay) AS avg_arr_delay, 100 * avg(cancelled) AS pct_cancelled
FROM fact_vuelo JOIN dim_tiempo USING (tiempo_sk) GROUP BY ALL
"""


def delay_cause_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose per-cause minutes do not sum to their arrival delay, which distorts the cause charts."""
    return delays.find_delay_cause_mismatches(read_table(spark, data_dir, FACTS))


DELAY_CAUSE_MISMATCHES_SQL = """
SELECT flight_sk, flight_date, arr_delay,
       list_sum([0, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])::DECIMAL(10, 2)
           AS cause_minutes,
       if(cancelled = 0 AND diverted = 0 AND arr_delay >= 15, arr_delay, 0)::DECIMAL(10, 2) AS expected_minutes,
       CASE WHEN expected_minutes = 0 THEN 'unexpected' WHEN cause_minutes > expected_minutes THEN 'over' ELSE 'under'
       END AS issue
FROM fact_vuelo WHERE cause_minutes <> expected_minutes
"""


def imputation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing missing arrival delays with zero changes each airline's mean and rank."""
    return delays.measure_imputation_effect(read_table(spark, data_dir, RAW))


IMPUTATION_BIAS_SQL = f"""
WITH flights AS (
    SELECT iata_code_marketing_airline AS airline_code, CASE WHEN isfinite(arrdelay) THEN arrdelay END AS reported
    FROM {VALID_DATE_RAW_SQL} WHERE airline_code IS NOT NULL
), means AS (
    SELECT airline_code, count(*) AS flights, count(*) - count(reported) AS filled_flights,
           avg(coalesce(reported, 0)) AS avg_filled, avg(reported) AS avg_reported
    FROM flights GROUP BY airline_code
)
SELECT *, rank() OVER (ORDER BY avg_filled DESC)::INT AS rank_filled,
       if(avg_reported IS NULL, NULL, rank() OVER (ORDER BY avg_reported DESC NULLS LAST))::INT AS rank_reported
FROM means
"""
