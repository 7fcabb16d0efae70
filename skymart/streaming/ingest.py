"""Streaming ingestion of archives and raw flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skymart.model import AIRLINE_CODE, LOAD_WINDOW, Dimensions, Period
from skymart.operators.cleaning import CLEANING_EXPRS, DROP_REASON
from skymart.operators.facts import to_facts, with_dimension_keys
from skymart.operators.months import (
    LOOKUP_SORT_COLUMNS,
    cluster_by_month,
    find_skewed_months,
)
from skymart.operators.relational import broadcast_if_small
from skymart.plans.compaction import merge_small_appends, merge_small_writes
from skymart.session import run_concurrently
from skymart.sources.archives import extract_to_archive_folders
from skymart.sources.scratch import ScratchFolder
from skymart.sources.store import TableStore
from skymart.streaming.sink import write_stream

ARCHIVE_MANIFEST = "archive_manifest"
STREAMED_FACTS = "streamed_facts"
REJECTED_FLIGHTS = "rejected_flights"


def start_archive_extraction(
    archives_df: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Extract each incoming archive to ``root/csv/ARCHIVE`` and record it in the manifest, even if it is unreadable.

    Archives whose names are already in the manifest are skipped.
    """

    def extract_batch(batch_df: DataFrame, store: TableStore) -> None:
        if store.has(ARCHIVE_MANIFEST):
            processed_df = store.read(ARCHIVE_MANIFEST).select("archive_name")
            batch_df = batch_df.join(
                broadcast_if_small(processed_df), "archive_name", "left_anti"
            )
        manifest_df = extract_to_archive_folders(batch_df, f"{root}/csv").selectExpr(
            "archive_name",
            "IF(error IS NULL, 'ok', 'failed') AS status",
            "bigint(size(members)) AS csv_members",
            "aggregate(members.size_bytes, 0L, (total, size) -> total + size) AS csv_bytes",
            "aggregate(members.line_feeds, 0L, (total, lines) -> total + lines) AS line_feeds",
            "error",
        )
        store.append(ARCHIVE_MANIFEST, manifest_df.hint("rebalance"))
        merge_small_writes(store, ARCHIVE_MANIFEST)

    return write_stream(archives_df, root, extract_batch, interval)


def start_fact_ingestion(
    raw_df: DataFrame,
    dimensions: Dimensions,
    root: str,
    window: Period = LOAD_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming flights, look up dimension keys and append by month. Quarantine invalid rows with a reason."""
    reason_expr = f"""
        coalesce({DROP_REASON}, CASE
            WHEN NOT {window.contains('flight_date')} THEN 'out_of_range'
            WHEN tiempo_sk IS NULL THEN 'unknown_day'
            WHEN aerolinea_sk IS NULL THEN 'unknown_airline'
            WHEN origen_sk IS NULL OR destino_sk IS NULL THEN 'unknown_airport' END) AS reason
    """

    def append_batch(batch_df: DataFrame, store: TableStore) -> None:
        with ScratchFolder(store.spark) as scratch:
            flagged_df = scratch.spill(
                with_dimension_keys(batch_df, dimensions).selectExpr("*", reason_expr),
                "batch",
            )
            facts_df = to_facts(flagged_df.filter("reason IS NULL"), ["row_seq"])
            facts_df = cluster_by_month(
                facts_df, *LOOKUP_SORT_COLUMNS, hot=find_skewed_months(facts_df)
            )
            rejected_df = (
                flagged_df.filter("reason IS NOT NULL")
                .selectExpr(*batch_df.columns, "reason")
                .hint("rebalance")
            )
            run_concurrently(
                store.spark,
                lambda: store.append(STREAMED_FACTS, facts_df, monthly=True),
                lambda: store.append(REJECTED_FLIGHTS, rejected_df),
            )
        merge_small_appends(store, STREAMED_FACTS, (*LOOKUP_SORT_COLUMNS, "row_seq"))
        merge_small_writes(store, REJECTED_FLIGHTS)

    # A micro-batch includes every column of its stream, so prune unused columns up front.
    projected_df = raw_df.selectExpr(
        "row_seq",
        "source_file",
        "flightdate",
        AIRLINE_CODE,
        "origin",
        "dest",
        *CLEANING_EXPRS,
    )
    return write_stream(projected_df, root, append_batch, interval)
