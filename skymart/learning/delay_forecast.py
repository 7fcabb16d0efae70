"""Forecast each airline's monthly mean arrival delay as a per-airline level plus a shared seasonal component."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.functions.aggregates import (
    FLIGHTS,
    rollup_mean,
    safe_divide,
    partial_aggregates,
)
from skymart.model import MONTH_COLUMN, Period
from skymart.operators.months import filter_by_months
from skymart.operators.relational import lookup_join, materialise, summarise

# Regularisation strength: the effect of a calendar month with this many airline-days is shrunk by half.
PRIOR_DAYS = 10


def _fit(daily_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate each airline's ``level`` and each calendar month's ``season`` from totals per airline and day.

    Weather correlates flights on the same day, so each airline-day counts as one observation: its mean delay.
    """
    delay_expr = f"{safe_divide('arr_delay_sum', 'flights')} AS delay"
    history = daily_totals.selectExpr(
        "aerolinea_sk", "month(flight_date) AS calendar_month", delay_expr
    )
    # Subtract each airline's own mean so that a changing airline mix doesn't bias the seasonal component.
    residual_expr = "delay - avg(delay) OVER (PARTITION BY aerolinea_sk) AS excess"
    season_expr = f"sum(excess) / (count(*) + {PRIOR_DAYS}) AS season"
    seasonality = summarise(
        history.selectExpr("*", residual_expr), ["calendar_month"], season_expr
    )
    levels = summarise(
        lookup_join(history, seasonality, ["calendar_month"]),
        ["aerolinea_sk"],
        "avg(delay - season) AS level",
    )
    return levels, seasonality


def forecast_monthly_delay(facts: DataFrame, horizon: Period) -> DataFrame:
    """Return the forecast and actual mean delay per month of ``horizon`` for each airline with earlier flights."""
    months = horizon.months()
    reported = facts.filter("arr_delay IS NOT NULL")
    daily_totals = materialise(
        summarise(
            reported,
            ["aerolinea_sk", "flight_date"],
            FLIGHTS,
            *partial_aggregates("arr_delay"),
        )
    )
    levels, seasonality = _fit(daily_totals.filter(f"flight_date < DATE '{months[0]}'"))
    actual_expr = f"{rollup_mean('arr_delay')} AS actual_avg_arr_delay"
    actuals = summarise(
        filter_by_months(daily_totals, months),
        ["aerolinea_sk", MONTH_COLUMN],
        "sum(flights) AS flights",
        actual_expr,
    )

    month_literals = ", ".join(f"DATE '{month}'" for month in months)
    forecasts = levels.selectExpr(
        "*", f"explode(array({month_literals})) AS {MONTH_COLUMN}"
    )
    forecasts = lookup_join(
        forecasts.selectExpr("*", f"month({MONTH_COLUMN}) AS calendar_month"),
        seasonality,
        ["calendar_month"],
        "left",
    )
    return forecasts.join(actuals, ["aerolinea_sk", MONTH_COLUMN], "left").selectExpr(
        "aerolinea_sk",
        MONTH_COLUMN,
        "coalesce(flights, 0) AS flights",
        "actual_avg_arr_delay",
        "level + coalesce(season, 0) AS forecast_avg_arr_delay",
    )
