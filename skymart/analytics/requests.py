"""Batch evaluation of a table of dashboard requests.

Facts are pre-aggregated before they are joined to the requests, so the cost scales with facts plus requests rather
than with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.analytics.dashboard import ROLLUP_KPIS
from skymart.analytics.delays import ROLLUP_MEAN_DELAY, SUMMED_FLIGHTS, delay_rank
from skymart.analytics.star import with_airline, with_airport, with_day
from skymart.functions.aggregates import CANCELLED_SUM, FLIGHTS, partial_aggregates
from skymart.operators.relational import lookup_join, summarise

SCOPE = "struct(airline_code, origin_code) AS scope"

_DELAY_TOTALS = ("flights", "arr_delay_sum", "arr_delay_values")
_KPI_TOTALS = (*_DELAY_TOTALS, "cancelled_sum")
# Sentinel epoch days that sort before and after any valid date.
_EARLIEST, _LATEST = -(2**32), 2**32


def repartition_requests(requests: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition requests by ``filter_id`` before they fan out, so aggregation and ranking need no further shuffle.

    Requests are far smaller than their results, so ``num_partitions`` is fixed. It defaults to the shuffle partitions.
    """
    num_partitions = num_partitions or int(
        requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return requests.repartition(num_partitions, "filter_id")


def explode_scopes(
    df: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Explode each row into one row per matching ``airline_code`` and ``origin_code`` pair; null is a wildcard."""
    df = with_airline(df, airlines, "iata_code AS airline", how="left")
    df = with_airport(df, airports, "origen_sk", "iata_code AS origin", how="left")
    for column in ("airline", "origin"):
        df = df.selectExpr(
            "*",
            f"explode(nvl2({column}, array(NULL, {column}), array({column}))) AS {column}_code",
        )
    return df


def rank_airlines_per_request(
    requests: DataFrame,
    facts: DataFrame,
    days: DataFrame,
    airlines: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank airline names by mean arrival delay over each request's ``selected_months``."""
    daily_totals = summarise(
        facts, ["tiempo_sk", "aerolinea_sk"], FLIGHTS, *partial_aggregates("arr_delay")
    )
    daily_totals = with_airline(
        with_day(daily_totals, days), airlines, "nombre_aerolinea"
    )
    period_totals = summarise(
        daily_totals.selectExpr(
            "*",
            "explode(array('all', concat(year(fecha), '/', month(fecha)))) AS period",
        ),
        ["period", "nombre_aerolinea"],
        *(f"sum({name}) AS {name}" for name in _DELAY_TOTALS),
    )
    periods_expr = "array_distinct(transform(selected_months, pair -> concat(pair.anio, '/', pair.mes)))"
    request_periods = repartition_requests(
        requests.select("filter_id", "selected_months"), num_partitions
    )
    request_periods = request_periods.selectExpr(
        "filter_id",
        f"explode(IF(size(selected_months) > 0, {periods_expr}, array('all'))) AS period",
    )
    airline_delays = summarise(
        lookup_join(request_periods, period_totals, ["period"]),
        ["filter_id", "nombre_aerolinea"],
        SUMMED_FLIGHTS,
        ROLLUP_MEAN_DELAY,
    )
    return airline_delays.selectExpr(
        "*", delay_rank("nombre_aerolinea", within="filter_id")
    )


def compute_kpis_per_request(
    requests: DataFrame, facts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute the KPIs for each request, filtered by its date range, airline code and origin code.

    A request's scope is its pair of codes, where null is a wildcard. Its totals are the scope's running totals on the
    end date minus those on the day before the start date, so a range of any length costs two lookups.
    """
    day_before_start = f"coalesce(unix_date(date_from) - 1L, {_EARLIEST}L)"
    end_day = f"greatest(coalesce(unix_date(date_to), {_LATEST}L), {day_before_start})"
    endpoints = requests.selectExpr(
        "filter_id",
        SCOPE,
        f"stack(2, {end_day}, 1, {day_before_start}, -1) AS (day, sign)",
    )

    totals = summarise(
        facts,
        ["flight_date", "aerolinea_sk", "origen_sk"],
        FLIGHTS,
        CANCELLED_SUM,
        *partial_aggregates("arr_delay"),
    )
    totals = explode_scopes(totals, airlines, airports)
    scope_totals = totals.selectExpr(
        "airline_code",
        "origin_code",
        "bigint(unix_date(flight_date)) AS day",
        *_KPI_TOTALS,
    )

    # Union the range endpoints with the totals, and aggregate to one row per scope and day before the window sort.
    daily_totals = summarise(
        scope_totals.unionByName(
            endpoints.selectExpr("scope.*", "day", "true AS asked"),
            allowMissingColumns=True,
        ),
        ["airline_code", "origin_code", "day"],
        "bool_or(asked) AS asked",
        *(f"sum({name}) AS {name}" for name in _KPI_TOTALS),
    )
    window = "OVER (PARTITION BY airline_code, origin_code ORDER BY day ROWS UNBOUNDED PRECEDING)"
    running_totals = daily_totals.selectExpr(
        SCOPE,
        "day",
        "asked",
        *(f"sum({name}) {window} AS {name}" for name in _KPI_TOTALS),
    )
    endpoint_totals = lookup_join(
        endpoints, running_totals.filter("asked"), ["scope", "day"]
    )
    signed_totals = endpoint_totals.selectExpr(
        "filter_id", *(f"sign * {name} AS {name}" for name in _KPI_TOTALS)
    )
    return summarise(signed_totals, ["filter_id"], *ROLLUP_KPIS)
