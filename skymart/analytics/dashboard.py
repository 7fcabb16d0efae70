"""Dashboard sheets: KPIs, monthly trend, delay by airline and delay causes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skymart.analytics.delays import MEAN_DELAY, ROLLUP_MEAN_DELAY, SUMMED_FLIGHTS
from skymart.analytics.star import with_airline, with_day
from skymart.functions.aggregates import (
    CANCELLED_SUM,
    FLIGHTS,
    PCT_CANCELLED,
    ROLLUP_FLIGHTS,
    ROLLUP_PCT_CANCELLED,
    minutes_sum,
    rollup_mean,
    partial_aggregates,
)
from skymart.functions.reshape import stack_rows
from skymart.model import DELAY_CAUSE_COLUMNS, MONTH_COLUMN
from skymart.operators.months import filter_by_months, with_month
from skymart.operators.relational import filter_by_values, summarise

# The (year, month) pairs selected in the trend chart. None or an empty sequence selects all months.
MonthSelection = Sequence[tuple[int, int]] | None

KPIS = ("count(*) AS total_flights", MEAN_DELAY, PCT_CANCELLED)
ROLLUP_KPIS = (
    f"{ROLLUP_FLIGHTS} AS total_flights",
    ROLLUP_MEAN_DELAY,
    ROLLUP_PCT_CANCELLED,
)
KPI_NAMES = ("total_flights", "avg_arr_delay", "pct_cancelled")
# The causes in the stacked chart, bottom to top. Security delay is too small to show.
CHARTED_CAUSES = ("carrier_delay", "late_aircraft_delay", "nas_delay", "weather_delay")

_CAUSE_MEANS = tuple(f"{rollup_mean(cause)} AS {cause}" for cause in CHARTED_CAUSES)


def _build_month_filter(selection: MonthSelection) -> str:
    predicates = [
        f"(year(fecha) = {year:d} AND month(fecha) = {month:d})"
        for year, month in selection or ()
    ]
    return f"({' OR '.join(predicates) or 'true'})"


def _aggregate_by_day(
    facts: DataFrame, date_dim: DataFrame, selection: MonthSelection, *aggregates: str
) -> DataFrame:
    """Aggregate the selected months by day. A flight's date comes from the date dimension, via its date key."""
    date_dim = date_dim.filter(_build_month_filter(selection))
    if selection:
        facts = filter_by_values(facts, date_dim.select("tiempo_sk"))
    return with_day(summarise(facts, ["tiempo_sk"], *aggregates), date_dim)


def compute_kpis(facts: DataFrame, selection: MonthSelection = None) -> DataFrame:
    """Return one row with the flight count, mean arrival delay and percentage cancelled.

    The selection filters on flight date, which allows partition pruning when the facts are partitioned by month.
    """
    if selection:
        facts = filter_by_months(
            facts, (date(year, month, 1) for year, month in selection)
        )
    return summarise(facts, [], *KPIS)


def compute_monthly_trend(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Compute the flight count and mean arrival delay per month."""
    daily = _aggregate_by_day(
        facts, date_dim, None, FLIGHTS, *partial_aggregates("arr_delay")
    )
    return summarise(
        daily,
        ["year(fecha) AS anio", "month(fecha) AS mes"],
        SUMMED_FLIGHTS,
        ROLLUP_MEAN_DELAY,
    )


def compute_delay_cause_means(
    facts: DataFrame, date_dim: DataFrame, selection: MonthSelection = None
) -> DataFrame:
    """Compute mean delay minutes per flight by quarter (across years) and charted cause."""
    daily = _aggregate_by_day(
        facts, date_dim, selection, *partial_aggregates(*CHARTED_CAUSES)
    )
    cause_rows = [
        (f"'{cause}'", order, cause) for order, cause in enumerate(CHARTED_CAUSES, 1)
    ]
    means = summarise(daily, ["quarter(fecha) AS trimestre"], *_CAUSE_MEANS)
    return means.selectExpr(
        "trimestre", stack_rows(["cause", "cause_order", "avg_minutes"], cause_rows)
    )


def compute_delay_cause_shares(
    facts: DataFrame, date_dim: DataFrame, selection: MonthSelection = None
) -> DataFrame:
    """Compute the total minutes and share of each of the five delay causes by quarter (across years)."""
    daily = _aggregate_by_day(
        facts,
        date_dim,
        selection,
        *(f"sum({cause}) AS {cause}" for cause in DELAY_CAUSE_COLUMNS),
    )
    sum_exprs = [f"{minutes_sum(cause)} AS {cause}" for cause in DELAY_CAUSE_COLUMNS]
    return (
        summarise(daily, ["quarter(fecha) AS trimestre"], *sum_exprs)
        .selectExpr("*", f"double({' + '.join(DELAY_CAUSE_COLUMNS)}) AS all_minutes")
        .unpivot(
            ["trimestre", "all_minutes"],
            list(DELAY_CAUSE_COLUMNS),
            "cause",
            "total_minutes",
        )
        .selectExpr(
            "trimestre",
            "cause",
            "total_minutes",
            "try_divide(double(total_minutes), all_minutes) AS share",
        )
    )


def build_dashboard_sheets(
    facts: DataFrame,
    date_dim: DataFrame,
    airlines: DataFrame,
    selection: MonthSelection = None,
) -> DataFrame:
    """Build all sheets as rows of ``sheet``, ``item`` and ``value`` in one scan of the fact table.

    The selection filters every sheet except the trend. If it spans several quarters, causes are reported per quarter,
    as items such as ``Q3 nas_delay``.
    """
    partials = summarise(
        facts,
        ["tiempo_sk", "aerolinea_sk"],
        FLIGHTS,
        CANCELLED_SUM,
        *partial_aggregates("arr_delay", *CHARTED_CAUSES),
    )
    partials = with_airline(
        with_day(partials, date_dim), airlines, "nombre_aerolinea", how="left"
    )

    # Each pre-aggregated row contributes to one bar in every sheet that includes it.
    is_single_quarter = len({(month - 1) // 3 for _, month in selection or ()}) == 1
    quarter_prefix = "''" if is_single_quarter else "concat('Q', quarter(fecha), ' ')"
    month_filter = _build_month_filter(selection)
    sheet_groupings = [
        ("'trend'", "date_format(fecha, 'yyyy-MM')"),
        ("'kpi'", f"IF({month_filter}, '', NULL)"),
        ("'airline'", f"IF({month_filter}, nombre_aerolinea, NULL)"),
        ("'causes'", f"IF({month_filter}, {quarter_prefix}, NULL)"),
    ]
    bars = partials.selectExpr(
        "*", stack_rows(["sheet", "bar"], sheet_groupings)
    ).filter("bar IS NOT NULL")
    required_sheets = "array('kpi', 'causes')" if is_single_quarter else "array('kpi')"
    placeholder_bars = facts.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode({required_sheets}) AS sheet", "'' AS bar"
    )
    metrics = summarise(
        bars.unionByName(placeholder_bars, True),
        ["sheet", "bar"],
        *ROLLUP_KPIS,
        *_CAUSE_MEANS,
    )

    def build_item_map(columns: Sequence[str]) -> str:
        return (
            "map("
            + ", ".join(f"concat(bar, '{name}'), double({name})" for name in columns)
            + ")"
        )

    items_expr = f"""
        CASE sheet WHEN 'kpi' THEN {build_item_map(KPI_NAMES)}
                   WHEN 'causes' THEN {build_item_map(CHARTED_CAUSES)}
                   ELSE map(bar, avg_arr_delay) END
    """
    return metrics.selectExpr("sheet", f"explode({items_expr}) AS (item, value)")


def build_summary_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of additive measures and mean delay over month, airline and origin; a null key means all values."""
    keys = [MONTH_COLUMN, "aerolinea_sk", "origen_sk"]
    # The cube expands each input row into eight, so pre-aggregate to the finest grain first.
    partials = summarise(
        with_month(facts),
        keys,
        FLIGHTS,
        "count_if(cancelled = 1) AS cancelled",
        *partial_aggregates("arr_delay"),
    )
    aggregates = [
        SUMMED_FLIGHTS,
        "sum(cancelled) AS cancelled_flights",
        "sum(arr_delay_values) AS delay_values",
        f"{minutes_sum('arr_delay_sum')} AS arr_delay_sum",
        ROLLUP_MEAN_DELAY,
    ]
    return partials.cube(*keys).agg(*map(expr, aggregates))
