"""Approximate queries based on sketches and samples, and machine learning jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics import estimates
from skymart.learning import (
    airport_clusters,
    arrival_delay,
    cancellation_risk,
    delay_forecast,
)
from skymart.model import FACTS, RAW, Period
from skymart.plans import summaries
from skymart.queries.shared import NEW_YEAR_2024, month_sql, output_store
from skymart.sources.tables import read_table

LAST_QUARTER_2024 = Period(date(2024, 10, 1), date(2024, 12, 31))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of arrival delay by month and origin. Cheap enough for routine refreshes."""
    return estimates.compute_origin_delay_quantiles(read_table(spark, data_dir, FACTS))


APPROX_DELAY_QUANTILES_SQL = f"""
SELECT flight_month, origen_sk, flights, delays[(50 * flights + 99) // 100] AS p50,
       delays[(90 * flights + 99) // 100] AS p90, delays[(99 * flights + 99) // 100] AS p99
FROM (
    SELECT {month_sql()} AS flight_month, origen_sk, count(*) AS flights, list(arr_delay ORDER BY arr_delay) AS delays
    FROM fact_vuelo WHERE arr_delay IS NOT NULL GROUP BY ALL
)
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft, route and flight counts per source file and overall, as a volume check."""
    return estimates.estimate_distinct_counts(read_table(spark, data_dir, RAW))


def approx_dashboard_from_sample(
    spark: SparkSession,
    data_dir: str,
    per_airline: int = 2000,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a weighted sample of each airline's facts, and use it to estimate the airline's delay and cancellations."""
    store = output_store(spark, output_dir, "fact-sample")
    sample = summaries.refresh_fact_sample(
        read_table(spark, data_dir, FACTS), store, per_airline
    )
    return estimates.estimate_airline_kpis(sample)


def profile_random_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 10_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a uniform sample of the raw flights, and use it to estimate each column's percentage of missing values."""
    store = output_store(spark, output_dir, "raw-sample")
    return estimates.estimate_missing_percentages(
        summaries.refresh_raw_sample(read_table(spark, data_dir, RAW), store, size)
    )


def learn_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = date(2024, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts arrival delay at take-off.

    Flights before ``first_scored_day`` are used for training, and flights from that day on are scored.
    """
    store = output_store(spark, output_dir, "arrival-delay-model")
    scored = arrival_delay.train_and_score(
        read_table(spark, data_dir, FACTS), first_scored_day, store
    )
    return scored.select("flight_sk", "arr_delay", "predicted_arr_delay")


def learn_cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = NEW_YEAR_2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts the cancellation probability of scheduled flights.

    Flights before ``first_scored_day`` are used for training, and flights from that day on are scored.
    """
    store = output_store(spark, output_dir, "cancellation-model")
    scored = cancellation_risk.learn(
        read_table(spark, data_dir, FACTS), first_scored_day, store
    )
    return scored.select("flight_sk", "cancelled", "cancel_probability")


def learn_airport_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_flights: int = 20
) -> DataFrame:
    """Cluster origin airports by departure delay, taxi time and cancellations."""
    return airport_clusters.cluster_airports(
        read_table(spark, data_dir, FACTS), clusters, min_flights
    )


def learn_monthly_delay_forecast(
    spark: SparkSession, data_dir: str, period: Period = LAST_QUARTER_2024
) -> DataFrame:
    """Forecast each airline's monthly mean arrival delay in a period from earlier months, alongside the actuals."""
    return delay_forecast.forecast_monthly_delay(
        read_table(spark, data_dir, FACTS), period
    )
