"""The four dashboard charts with user filters applied: trend, airline ranking, causes and delay distribution.

A request filters on date range, airline code and origin code, where null matches any value. It also lists the months
selected in the trend chart, which filter the other three charts. The output has one row per non-empty bar, with
``sheet``, ``item``, ``flights`` and ``value``, plus ``delay_rank`` for airlines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skymart.analytics.dashboard import CHARTED_CAUSES, MonthSelection
from skymart.analytics.requests import SCOPE, explode_scopes, repartition_requests
from skymart.analytics.star import with_airline
from skymart.functions.aggregates import (
    FLIGHTS,
    minutes_sum,
    rollup_mean,
    partial_aggregates,
)
from skymart.functions.dates import is_in_dates
from skymart.functions.reshape import stack_rows
from skymart.model import MONTH_COLUMN, Period
from skymart.operators.months import filter_by_period, with_month
from skymart.operators.relational import (
    filter_by_values,
    find_skewed_keys,
    lookup_join,
    summarise,
)
from skymart.sources.scratch import spill

BIN_MINUTES = 15

_MEASURES = ("arr_delay", *CHARTED_CAUSES)
_TOTALS = (
    "flights",
    *(f"{measure}_{suffix}" for measure in _MEASURES for suffix in ("sum", "values")),
)
_SUMS = tuple(
    f"{minutes_sum(name) if name.endswith('_sum') else f'sum({name})'} AS {name}"
    for name in _TOTALS
)
_MONTHLY_KEYS = ["scope", MONTH_COLUMN, "slice"]
_SPAN_KEYS = [*_MONTHLY_KEYS, "first_day", "last_day"]


def build_filtered_sheets(
    facts: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    period: Period | None = None,
    airline_code: str | None = None,
    origin_code: str | None = None,
    selection: MonthSelection = None,
) -> DataFrame:
    """Build all four charts in one scan, pushing down the month, date, airline key and origin key filters."""
    if period:
        facts = filter_by_period(facts, period)
    if airline_code is not None:
        facts = filter_by_values(
            facts,
            airlines.filter(col("iata_code") == airline_code).select("aerolinea_sk"),
        )
    if origin_code is not None:
        facts = filter_by_values(
            facts,
            airports.filter(col("iata_code") == origin_code).selectExpr(
                "aeropuerto_sk AS origen_sk"
            ),
        )
    month_filter = (
        is_in_dates(MONTH_COLUMN, (date(year, month, 1) for year, month in selection))
        if selection
        else "true"
    )
    slices = _explode_slices(
        _pre_aggregate_facts(with_month(facts), airlines, MONTH_COLUMN)
    )
    return _build_charts(
        slices.selectExpr("*", "0L AS filter_id", f"{month_filter} AS selected")
    ).drop("filter_id")


def build_sheets_for_requests(
    requests: DataFrame,
    facts: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build all four charts for each ``filter_id`` in one scan of the fact table.

    Each request's date range is split into spans of at most one month. A month has a bounded number of spans and most
    requests cover it in full, so daily totals are aggregated once per distinct span and shared across requests.

    Totals are repartitioned before each fan-out, first by day and then by scope, month and slice. Group sizes are
    bounded by the dimension cardinalities and the number of delay bins, regardless of flight and request volume.
    """
    num_partitions = num_partitions or int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    requests = requests.selectExpr(
        "filter_id", SCOPE, "date_from", "date_to", "selected_months"
    )
    daily_partials = _pre_aggregate_facts(
        facts, airlines, "flight_date", "origen_sk"
    ).repartition(num_partitions, "flight_date")
    scoped_partials = explode_scopes(daily_partials, airlines, airports)
    requested_partials = lookup_join(
        scoped_partials.selectExpr("*", SCOPE),
        requests.select("scope").distinct(),
        ["scope"],
        "left_semi",
    )
    daily_totals = spill(
        with_month(
            summarise(
                _explode_slices(requested_partials),
                ["scope", "flight_date", "slice", "label"],
                *_SUMS,
            )
        )
    )

    month_filter = f"exists(selected_months, pair -> pair.anio = year({MONTH_COLUMN}) AND pair.mes = month({MONTH_COLUMN}))"
    request_spans = lookup_join(
        requests, daily_totals.select("scope", MONTH_COLUMN).distinct(), ["scope"]
    ).selectExpr(
        "filter_id",
        "scope",
        MONTH_COLUMN,
        f"greatest(date_from, {MONTH_COLUMN}) AS first_day",
        f"least(date_to, last_day({MONTH_COLUMN})) AS last_day",
        f"IF(size(selected_months) > 0, {month_filter}, true) AS selected",
    )
    # Unselected months appear only in the trend chart.
    slice_expr = "explode(IF(selected, array('all', 'airline', 'histogram'), array('all'))) AS slice"
    request_spans = spill(
        request_spans.filter("first_day <= last_day").selectExpr("*", slice_expr)
    )
    return _build_charts(
        repartition_requests(
            _join_span_totals(
                request_spans,
                _aggregate_spans(daily_totals, request_spans, num_partitions),
            ),
            num_partitions,
        )
    )


def _aggregate_spans(
    daily_totals: DataFrame, request_spans: DataFrame, num_partitions: int
) -> DataFrame:
    """Aggregate daily totals by requested span, slice and label, and materialise the result."""
    daily_totals = lookup_join(
        daily_totals,
        request_spans.select(*_MONTHLY_KEYS).distinct(),
        _MONTHLY_KEYS,
        "left_semi",
    ).repartition(num_partitions, *_MONTHLY_KEYS)
    span_days = daily_totals.join(
        request_spans.select(*_SPAN_KEYS).distinct().hint("merge"), _MONTHLY_KEYS
    )
    span_days = span_days.filter("flight_date BETWEEN first_day AND last_day")
    return spill(summarise(span_days, [*_SPAN_KEYS, "label"], *_SUMS))


def _join_span_totals(request_spans: DataFrame, span_totals: DataFrame) -> DataFrame:
    """Join requests to their span totals. The totals grow with request volume, so only skewed keys are broadcast."""
    if (skewed_keys := find_skewed_keys(request_spans, _SPAN_KEYS)) is None:
        return request_spans.join(span_totals.hint("merge"), _SPAN_KEYS)
    non_skewed = request_spans.join(skewed_keys, _SPAN_KEYS, "left_anti").join(
        span_totals.hint("merge"), _SPAN_KEYS
    )
    return non_skewed.unionByName(
        lookup_join(
            request_spans,
            span_totals.join(skewed_keys, _SPAN_KEYS, "left_semi"),
            _SPAN_KEYS,
        )
    )


def _pre_aggregate_facts(
    facts: DataFrame, airlines: DataFrame, *keys: str
) -> DataFrame:
    delay_bin_expr = (
        f"bigint(floor(arr_delay / {BIN_MINUTES})) * {BIN_MINUTES} AS delay_bin"
    )
    partials = summarise(
        facts,
        [*keys, "aerolinea_sk", delay_bin_expr],
        FLIGHTS,
        *partial_aggregates(*_MEASURES),
    )
    return with_airline(partials, airlines, "nombre_aerolinea", how="left")


def _explode_slices(partials: DataFrame) -> DataFrame:
    """Explode each pre-aggregated row into three slices: overall, by airline and by delay bin.

    Totals that a slice's charts don't use are set to null to reduce storage and shuffle size.
    """

    def mask_totals_except(*columns: str) -> list[str]:
        return [name if name in columns else "NULL" for name in _TOTALS]

    slice_rows = [
        ("'all'", "''", *_TOTALS),
        (
            "'airline'",
            "nombre_aerolinea",
            *mask_totals_except("flights", "arr_delay_sum", "arr_delay_values"),
        ),
        ("'histogram'", "string(delay_bin)", *mask_totals_except("flights")),
    ]
    slices = partials.selectExpr(
        f"* EXCEPT ({', '.join(_TOTALS)})",
        stack_rows(["slice", "label", *_TOTALS], slice_rows),
    )
    return slices.filter("label IS NOT NULL")


def _build_charts(slices: DataFrame) -> DataFrame:
    """Aggregate each request's monthly slices into chart bars. All charts but the trend use only ``selected`` months."""

    def build_map_expr(pairs: Sequence[tuple[str, str]]) -> str:
        return f"map({', '.join(f'{key}, {value}' for key, value in pairs)})"

    period_map = build_map_expr(
        [
            ("'trend'", f"date_format({MONTH_COLUMN}, 'yyyy-MM')"),
            ("'causes'", f"concat('Q', quarter({MONTH_COLUMN}))"),
        ]
    )
    bars = slices.selectExpr(
        "*",
        f"explode(IF(slice = 'all', {period_map}, map(slice, label))) AS (sheet, bar)",
    )
    mean_exprs = [f"{rollup_mean(measure)} AS {measure}" for measure in _MEASURES]
    metrics = summarise(
        bars.filter("selected OR sheet = 'trend'"),
        ["filter_id", "sheet", "bar"],
        _SUMS[0],
        *mean_exprs,
    )
    partition_clause = "PARTITION BY filter_id, sheet"
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY arr_delay DESC NULLS FIRST, bar)"
    ranked = metrics.selectExpr(
        "*",
        f"IF(sheet = 'histogram', 100 * flights / sum(flights) OVER ({partition_clause}), arr_delay) AS height",
        f"IF(sheet = 'airline', {rank_expr}, NULL) AS delay_rank",
    )
    cause_map = build_map_expr(
        [(f"concat(bar, ' {cause}')", cause) for cause in CHARTED_CAUSES]
    )
    items = ranked.selectExpr(
        "*",
        f"explode(IF(sheet = 'causes', {cause_map}, map(bar, height))) AS (item, value)",
    )
    return items.select("filter_id", "sheet", "item", "flights", "value", "delay_rank")
