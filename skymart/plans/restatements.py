"""Maintain the current flights table by upsert: a redelivered flight replaces its previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.model import FLIGHT_KEY, MONTH_COLUMN
from skymart.operators.cleaning import filter_valid_dates
from skymart.operators.months import (
    cluster_by_month,
    find_skewed_months,
    filter_by_months,
    collect_months,
)
from skymart.operators.relational import lookup_join, summarise
from skymart.operators.restatements import (
    VERSION_COLUMNS,
    to_flight_versions,
    get_latest_versions,
    find_rows_missing_key,
)
from skymart.plans.compaction import merge_small_writes
from skymart.session import run_concurrently
from skymart.sources.scratch import ScratchFolder
from skymart.sources.store import TableStore

CURRENT_FLIGHTS = "current_flights"
UNIDENTIFIED = "unidentified_flights"
# Tracks the merged rows of each source file. Row numbers are nearly consecutive, so they are stored in 64-bit bitmaps.
MERGED_ROWS = "merged_rows"

_WORD = "shiftright(row_seq, 6) AS word"
_BIT = "shiftleft(1L, int(row_seq & 63))"


def merge_delivery(raw: DataFrame, store: TableStore) -> None:
    """Upsert raw rows into the current flights table, rewriting only the affected month partitions.

    Deliveries may arrive out of order and may overlap. Rows whose source file and ``row_seq`` were already merged are
    skipped, so rerunning the job after new data is added to a folder does not double-count versions.
    """
    raw = raw.select("source_file", *FLIGHT_KEY, *VERSION_COLUMNS)
    with ScratchFolder(store.spark) as scratch:
        if store.has(MERGED_ROWS):
            merged_bitmaps = summarise(
                store.read(MERGED_ROWS), ["source_file", "word"], "bit_or(bits) AS bits"
            )
            joined = lookup_join(
                raw.selectExpr("*", _WORD),
                merged_bitmaps,
                ["source_file", "word"],
                "left",
            )
            raw = scratch.spill(
                joined.filter(f"(coalesce(bits, 0) & {_BIT}) = 0").select(*raw.columns),
                "new",
            )
        new_bitmaps = summarise(raw, ["source_file", _WORD], f"bit_or({_BIT}) AS bits")
        run_concurrently(
            store.spark,
            lambda: _merge_versions(raw, store),
            lambda: store.append(
                UNIDENTIFIED, find_rows_missing_key(raw).hint("rebalance")
            ),
            lambda: store.append(MERGED_ROWS, new_bitmaps),
        )
    for table in (UNIDENTIFIED, MERGED_ROWS):
        merge_small_writes(store, table)
    store.publish()


def _merge_versions(raw: DataFrame, store: TableStore) -> None:
    versions, months = to_flight_versions(raw), []
    if store.has(CURRENT_FLIGHTS):
        months = collect_months(filter_valid_dates(raw.select("flightdate").distinct()))
        versions = versions.unionByName(
            filter_by_months(store.read(CURRENT_FLIGHTS), months).drop(MONTH_COLUMN)
        )
    current = cluster_by_month(
        get_latest_versions(versions), hot=find_skewed_months(filter_valid_dates(raw))
    )
    store.replace_months(CURRENT_FLIGHTS, current, months)
