"""Streaming queries that maintain KPIs, airline names and alerts. None uses a watermark, so late rows always count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skymart.analytics.airports import IS_DISRUPTED
from skymart.analytics.dashboard import KPIS
from skymart.functions.dates import is_in_dates, month_of
from skymart.model import AIRLINE_CODE, AIRLINE_NAME, FLIGHT_NUMBER, MONTH_COLUMN
from skymart.operators.cleaning import filter_valid_dates
from skymart.operators.months import (
    cluster_by_month,
    find_skewed_months,
    filter_by_months,
    collect_months,
    with_month,
)
from skymart.operators.relational import filter_by_values, broadcast_if_small, summarise
from skymart.plans.compaction import merge_small_appends
from skymart.session import run_concurrently
from skymart.sources.scratch import ScratchFolder
from skymart.sources.store import TableStore
from skymart.streaming.sink import STATE_PARTITIONS, start_upsert_stream, write_stream

MONTHLY_KPIS = "monthly_kpis"
CURRENT_AIRLINES = "current_airlines"
SEEN_FLIGHTS = "flight_sightings"
CANCELLED_FLIGHTS = "cancelled_flights"
AIRPORT_DAYS = "airport_days"
ALERTS = "cancellation_alerts"
MIN_CANCELLATIONS = 2

_FLIGHT_KEY_COLUMNS = ("flight_date", "origin", AIRLINE_CODE, FLIGHT_NUMBER)


def track_monthly_kpis(
    facts_df: DataFrame,
    root: str,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain running KPIs by month and airline."""
    key_columns = [MONTH_COLUMN, "aerolinea_sk"]
    return start_upsert_stream(
        summarise(with_month(facts_df), key_columns, *KPIS),
        root,
        MONTHLY_KPIS,
        key_columns,
        interval,
        state_partitions,
    )


def track_airlines(
    raw_df: DataFrame,
    root: str,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain each airline's latest name and first occurrence, based on ``row_seq`` rather than arrival order."""
    airlines_df = summarise(
        filter_valid_dates(raw_df).filter(f"{AIRLINE_CODE} IS NOT NULL"),
        [f"{AIRLINE_CODE} AS iata_code"],
        f"max_by({AIRLINE_NAME}, row_seq) AS nombre_aerolinea",
        "min(row_seq) AS first_row_seq",
        "max(row_seq) AS last_row_seq",
        "count(*) AS flights",
    )
    return start_upsert_stream(
        airlines_df, root, CURRENT_AIRLINES, ["iata_code"], interval, state_partitions
    )


def track_cancellation_alerts(
    raw_df: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain mass-cancellation alerts by airport and day, deduplicating redelivered flights.

    A flight can be redelivered at any time, so deduplication needs the full key history. That is too large for a state
    store, so keys are stored in a table partitioned by month and clustered by date, and in a second table when first
    seen cancelled. Each batch looks up only its own keys and adds the new ones to the daily airport counts.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        with ScratchFolder(store.spark) as scratch:
            flights_df = scratch.spill(
                summarise(
                    batch_df, _FLIGHT_KEY_COLUMNS, "bool_or(cancelled) AS cancelled"
                ),
                "flights",
            )
            months = collect_months(flights_df)
            new_flights_df, new_cancellations_df = run_concurrently(
                store.spark,
                lambda: _insert_new_flights(
                    flights_df, months, store, SEEN_FLIGHTS, scratch
                ),
                lambda: _insert_new_flights(
                    flights_df.filter("cancelled"),
                    months,
                    store,
                    CANCELLED_FLIGHTS,
                    scratch,
                ),
            )
            deltas_df = new_flights_df.selectExpr(
                "origin", "flight_date", "1L AS flights", "0L AS cancellations"
            )
            _update_counts_and_alerts(
                deltas_df.union(
                    new_cancellations_df.selectExpr("origin", "flight_date", "0L", "1L")
                ),
                months,
                store,
            )

    valid_df = (
        filter_valid_dates(raw_df)
        .dropna(subset=list(_FLIGHT_KEY_COLUMNS))
        .selectExpr(*_FLIGHT_KEY_COLUMNS, "cancelled <=> 1 AS cancelled")
    )
    return write_stream(valid_df, root, process_batch, interval)


def _insert_new_flights(
    flights_df: DataFrame,
    months: list[date],
    store: TableStore,
    table: str,
    scratch: ScratchFolder,
) -> DataFrame:
    """Insert and return the flights not already in the table. Only files for the matching dates are read."""
    new_df = flights_df = flights_df.select(*_FLIGHT_KEY_COLUMNS)
    if folders := store.folders(table, months):
        stored_df = filter_by_values(
            store.read(table, folders), flights_df.select("flight_date").distinct()
        )
        matched_df = scratch.spill(
            stored_df.join(
                broadcast_if_small(flights_df), list(_FLIGHT_KEY_COLUMNS), "left_semi"
            ),
            f"known_{table}",
        )
        new_df = scratch.spill(
            flights_df.join(
                broadcast_if_small(matched_df), list(_FLIGHT_KEY_COLUMNS), "left_anti"
            ),
            f"new_{table}",
        )
    store.append(
        table,
        cluster_by_month(new_df, "flight_date", hot=find_skewed_months(new_df)),
        monthly=True,
    )
    merge_small_appends(store, table, _FLIGHT_KEY_COLUMNS)
    return new_df


def _update_counts_and_alerts(
    deltas_df: DataFrame, months: list[date], store: TableStore
) -> None:
    """Increment the daily airport counts for the given months and recompute those months' alerts."""
    if store.has(AIRPORT_DAYS):
        deltas_df = deltas_df.union(
            filter_by_months(store.read(AIRPORT_DAYS), months).drop(MONTH_COLUMN)
        )
    agg_exprs = ("sum(flights) AS flights", "sum(cancellations) AS cancellations")
    store.replace_months(
        AIRPORT_DAYS,
        cluster_by_month(summarise(deltas_df, ["origin", "flight_date"], *agg_exprs)),
        months,
    )
    counts_df = filter_by_months(store.read(AIRPORT_DAYS), months).drop(MONTH_COLUMN)
    alerts_df = counts_df.filter(
        f"cancellations >= {MIN_CANCELLATIONS} AND {IS_DISRUPTED}"
    )
    if store.has(ALERTS):
        alerts_df = alerts_df.union(
            store.read(ALERTS).filter(
                f"NOT {is_in_dates(month_of('flight_date'), months)}"
            )
        )
    store.replace(ALERTS, alerts_df.hint("rebalance"))
