"""Arrival delay metrics by airline, day and route, and delay distributions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skymart.analytics.star import IS_COMPLETED, with_airline, with_day, with_route
from skymart.functions.aggregates import (
    CANCELLED_SUM,
    FLIGHTS,
    ROLLUP_PCT_CANCELLED,
    mean,
    rollup_mean,
    safe_divide,
    partial_aggregates,
)
from skymart.functions.dates import is_weekend, iso_weekday
from skymart.functions.numbers import is_finite, rounded_ratio
from skymart.model import AIRLINE_CODE, DELAY_CAUSE_COLUMNS, MONTH_COLUMN, Period
from skymart.operators.cleaning import filter_valid_dates
from skymart.operators.months import filter_by_period, with_month
from skymart.operators.numbering import rank_aggregated_rows
from skymart.operators.quantiles import percentiles
from skymart.operators.relational import summarise

# Delay causes are reported only for flights that arrive at least this many minutes late.
REPORTABLE_DELAY = 15

MEAN_DELAY = f"{mean('arr_delay')} AS avg_arr_delay"
ROLLUP_MEAN_DELAY = f"{rollup_mean('arr_delay')} AS avg_arr_delay"
SUMMED_FLIGHTS = "sum(flights) AS flights"


def delay_rank(tie_breaker: str, within: str = "") -> str:
    """Build a window expression that ranks airlines (one row each) by descending mean delay, nulls first."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"row_number() OVER ({partition_clause} ORDER BY avg_arr_delay DESC NULLS FIRST, {tie_breaker}) AS delay_rank"


def rank_airline_keys(facts: DataFrame) -> DataFrame:
    """Rank airline surrogate keys by mean arrival delay."""
    return summarise(facts, ["aerolinea_sk"], MEAN_DELAY).selectExpr(
        "*", delay_rank("aerolinea_sk")
    )


def _aggregate_with_airline_names(
    facts: DataFrame, airlines: DataFrame, *keys: str
) -> DataFrame:
    partials = summarise(
        facts, [*keys, "aerolinea_sk"], FLIGHTS, *partial_aggregates("arr_delay")
    )
    return with_airline(partials, airlines, "nombre_aerolinea")


def rank_airlines(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank airlines by mean arrival delay. Airlines with the same name are aggregated together."""
    means = summarise(
        _aggregate_with_airline_names(facts, airlines),
        ["nombre_aerolinea"],
        ROLLUP_MEAN_DELAY,
    )
    return means.selectExpr("*", delay_rank("nombre_aerolinea"))


def get_most_delayed_airlines(
    facts: DataFrame, airlines: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` airline names, ranked by mean arrival delay rounded to two decimal places."""
    rounded_mean_expr = f"CAST({rounded_ratio('sum(arr_delay_sum)', 'sum(arr_delay_values)')} AS decimal(9,2)) AS avg_arr_delay"
    means = summarise(
        _aggregate_with_airline_names(facts, airlines),
        ["nombre_aerolinea"],
        rounded_mean_expr,
    )
    return means.selectExpr("*", delay_rank("nombre_aerolinea")).filter(
        f"delay_rank <= {top_n}"
    )


def compute_daily_delay(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute the flight count and mean arrival delay per day and airline name."""
    partials = _aggregate_with_airline_names(facts, airlines, "flight_date")
    return summarise(
        partials, ["flight_date", "nombre_aerolinea"], SUMMED_FLIGHTS, ROLLUP_MEAN_DELAY
    )


def summarise_airline_day(facts: DataFrame, day: date, airline_key: int) -> DataFrame:
    """Return one row with the flight count and mean arrival delay for the given airline and day."""
    filtered = filter_by_period(facts, Period(day, day)).filter(
        f"aerolinea_sk = {airline_key:d}"
    )
    return summarise(filtered, [], "count(*) AS total_flights", MEAN_DELAY)


def compute_rolling_weekly_delay(facts: DataFrame) -> DataFrame:
    """Compute the flight count and mean arrival delay over a rolling seven calendar days, per airline-day with flights."""
    window = "OVER (PARTITION BY aerolinea_sk ORDER BY unix_date(flight_date) RANGE 6 PRECEDING)"
    return summarise(
        facts,
        ["aerolinea_sk", "flight_date"],
        FLIGHTS,
        *partial_aggregates("arr_delay"),
    ).selectExpr(
        "aerolinea_sk",
        "flight_date",
        "flights",
        f"sum(flights) {window} AS flights_7d",
        f"{safe_divide(f'sum(arr_delay_sum) {window}', f'sum(arr_delay_values) {window}')} AS avg_arr_delay_7d",
    )


def build_monthly_scorecard(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Build monthly metrics per airline, with its delay rank that month and its mean delay a year earlier."""
    partials = summarise(
        with_month(facts),
        ["aerolinea_sk", MONTH_COLUMN],
        FLIGHTS,
        CANCELLED_SUM,
        *partial_aggregates("arr_delay"),
    )
    enriched = with_airline(partials, airlines, "iata_code")
    prior_year_frame = f"ORDER BY 12 * year({MONTH_COLUMN}) + month({MONTH_COLUMN}) RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    return summarise(
        enriched,
        ["iata_code", MONTH_COLUMN],
        SUMMED_FLIGHTS,
        ROLLUP_MEAN_DELAY,
        ROLLUP_PCT_CANCELLED,
    ).selectExpr(
        "*",
        f"nvl2(avg_arr_delay, rank() OVER (PARTITION BY {MONTH_COLUMN} ORDER BY avg_arr_delay DESC), NULL) AS delay_rank",
        f"max(avg_arr_delay) OVER (PARTITION BY iata_code {prior_year_frame}) AS prior_year_avg_arr_delay",
    )


def get_most_delayed_routes(
    facts: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    top_n: int,
    min_flights: int,
) -> DataFrame:
    """Return each airline's ``top_n`` routes by mean arrival delay, requiring at least ``min_flights`` completed flights."""
    partials = summarise(
        facts.filter(IS_COMPLETED),
        ["aerolinea_sk", "origen_sk", "destino_sk"],
        *partial_aggregates("arr_delay"),
    )
    enriched = with_route(
        with_airline(partials, airlines, "iata_code AS airline_code"), airports
    )
    rank_expr = "row_number() OVER (PARTITION BY airline_code ORDER BY avg_arr_delay DESC, origen, destino) AS route_rank"
    return (
        summarise(
            enriched,
            ["airline_code", "origen", "destino"],
            "sum(arr_delay_values) AS flights",
            ROLLUP_MEAN_DELAY,
        )
        .filter(f"flights >= {min_flights}")
        .selectExpr("*", rank_expr)
        .filter(f"route_rank <= {top_n}")
    )


def summarise_by_weekday(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Summarise delays and cancellations by year and day of the week."""
    partials = summarise(
        facts,
        ["tiempo_sk"],
        FLIGHTS,
        CANCELLED_SUM,
        *partial_aggregates("dep_delay", "arr_delay"),
    )
    return summarise(
        with_day(partials, date_dim),
        [
            "year(fecha) AS anio",
            f"{iso_weekday('fecha')} AS dia_semana",
            f"{is_weekend('fecha')} AS es_fin_semana",
        ],
        SUMMED_FLIGHTS,
        "bigint(size(collect_set(fecha))) AS flight_days",
        f"{rollup_mean('dep_delay')} AS avg_dep_delay",
        ROLLUP_MEAN_DELAY,
        ROLLUP_PCT_CANCELLED,
    )


def compute_delay_histogram(facts: DataFrame, bin_minutes: int) -> DataFrame:
    """Count flights per arrival delay bin, with percentage and cumulative percentage.

    The number of bins is bounded by the column's value range.
    """
    bin_start_expr = (
        f"int(floor(double(arr_delay) / {bin_minutes}) * {bin_minutes}) AS bin_start"
    )
    return summarise(
        facts.filter("arr_delay IS NOT NULL"), [bin_start_expr], FLIGHTS
    ).selectExpr(
        "*",
        "100 * flights / sum(flights) OVER () AS pct",
        "100 * sum(flights) OVER (ORDER BY bin_start) / sum(flights) OVER () AS cumulative_pct",
    )


def compute_delay_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the exact min, median, p90, p99 and max arrival delay of each airline's completed flights."""
    quantiles = percentiles(
        facts.filter(IS_COMPLETED), ["aerolinea_sk"], "arr_delay", [0, 50, 90, 99, 100]
    )
    return quantiles.withColumnsRenamed(
        {"value_count": "flights", "p0": "min_delay", "p100": "max_delay"}
    )


def find_delay_cause_mismatches(facts: DataFrame) -> DataFrame:
    """Return flights whose delay cause minutes do not reconcile with their reportable arrival delay."""
    reported_expr = " + ".join(
        f"coalesce({cause}, 0.00)" for cause in DELAY_CAUSE_COLUMNS
    )
    expected_expr = (
        f"IF({IS_COMPLETED} AND arr_delay >= {REPORTABLE_DELAY}, arr_delay, 0.00)"
    )
    comparison = facts.selectExpr(
        "flight_sk",
        "flight_date",
        "arr_delay",
        f"CAST({reported_expr} AS decimal(10,2)) AS cause_minutes",
        f"CAST({expected_expr} AS decimal(10,2)) AS expected_minutes",
    )
    issue_expr = "IF(expected_minutes = 0, 'unexpected', IF(cause_minutes > expected_minutes, 'over', 'under')) AS issue"
    return comparison.filter("cause_minutes <> expected_minutes").selectExpr(
        "*", issue_expr
    )


def measure_imputation_effect(raw: DataFrame) -> DataFrame:
    """Compare each airline's mean arrival delay and rank with missing delays imputed as zero versus excluded."""
    reported_filter = f"FILTER (WHERE {is_finite('arrdelay')})"
    means = summarise(
        filter_valid_dates(raw).filter(f"{AIRLINE_CODE} IS NOT NULL"),
        [f"{AIRLINE_CODE} AS airline_code"],
        FLIGHTS,
        f"count(*) - count(*) {reported_filter} AS filled_flights",
        f"coalesce(sum(arrdelay) {reported_filter}, 0) / count(*) AS avg_filled",
        f"avg(arrdelay) {reported_filter} AS avg_reported",
    )
    return rank_aggregated_rows(
        rank_aggregated_rows(means, "rank_filled", "avg_filled"),
        "rank_reported",
        "avg_reported",
    )
