"""Compact the small files left by repeated appends to a table partitioned by month."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from skymart.errors import VerificationError
from skymart.model import FACTS, MONTH_COLUMN
from skymart.operators.months import LOOKUP_SORT_COLUMNS
from skymart.plans.summaries import update_cancellation_counts
from skymart.session import run_concurrently
from skymart.sources import files
from skymart.sources.files import FileStats
from skymart.sources.store import TableStore, month_of_folder

TARGET_FILE_BYTES = 128 << 20
# Streaming jobs compact a month's small appends once their number exceeds this threshold.
MAX_SMALL_APPENDS = 8

log = logging.getLogger(__name__)


def get_partition_file_stats(
    store: TableStore, table: str, folders: Iterable[str] | None = None
) -> dict[date, FileStats]:
    """Return the data file count and total size of each monthly partition."""
    stats_by_month: dict[date, FileStats] = {}
    for folder in store.folders(table) if folders is None else folders:
        folder_stats = files.get_file_stats(store.spark, store.path(table, folder))
        month = month_of_folder(folder)
        stats_by_month[month] = FileStats(
            *map(sum, zip(folder_stats, stats_by_month.get(month, (0, 0))))
        )
    return stats_by_month


def compact_facts(
    warehouse: TableStore, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact months with more than twice the files their size requires, sorted in lookup order. Return those months.

    The new files are published atomically after their row counts are verified, so an interrupted job changes nothing.
    """
    compacted_months: set[date] = set()
    # Compacted files compress better, so a month may need even fewer files than first estimated.
    while months := [
        month
        for month, stats in get_partition_file_stats(warehouse, FACTS).items()
        if stats.files > math.ceil(2 * stats.size / target_bytes)
    ]:
        _compact_folders(
            warehouse,
            FACTS,
            warehouse.folders(FACTS, months),
            (*LOOKUP_SORT_COLUMNS, "flight_sk"),
            target_bytes,
        )
        compacted_months.update(months)
    if compacted_months:
        update_cancellation_counts(warehouse)
        warehouse.publish()
    log.info("Compacted %d months of %s", len(compacted_months), warehouse.root)
    return sorted(compacted_months)


def merge_small_appends(store: TableStore, table: str, order: Sequence[str]) -> None:
    """Compact appends below the target size in each month that has too many, as part of the next release.

    Larger appends are skipped, so the cost doesn't grow with the table.
    """
    folders = [
        name
        for month in store.months(table)
        for name in _find_appends_to_compact(store, table, [month])
    ]
    if folders:
        _compact_folders(store, table, folders, order, TARGET_FILE_BYTES)


def merge_small_writes(store: TableStore, table: str) -> None:
    """Compact small appends, like ``merge_small_appends``, in a table that isn't partitioned by month."""
    if folders := _find_appends_to_compact(store, table):
        store.replace_folders(
            table, store.read(table, folders).hint("rebalance"), folders, monthly=False
        )


def _find_appends_to_compact(
    store: TableStore, table: str, months: list[date] | None = None
) -> list[str]:
    folders = store.folders(table, months)
    if len(folders) > MAX_SMALL_APPENDS:
        sizes = {
            folder: files.get_file_stats(store.spark, store.path(table, folder)).size
            for folder in folders
        }
        folders = [folder for folder in folders if sizes[folder] < TARGET_FILE_BYTES]
    return folders if len(folders) > MAX_SMALL_APPENDS else []


def _compact_folders(
    store: TableStore,
    table: str,
    folders: list[str],
    order: Sequence[str],
    target_bytes: int,
) -> None:
    def read_months(months: Iterable[date]) -> DataFrame:
        return store.read(
            table, set(folders).intersection(store.folders(table, months))
        )

    target_file_counts = {
        month: math.ceil(stats.size / target_bytes)
        for month, stats in get_partition_file_stats(store, table, folders).items()
    }
    dfs = [
        read_months([month]).repartitionByRange(count, *order)
        for month, count in target_file_counts.items()
        if count > 1
    ]
    if single_file_months := [
        month for month, count in target_file_counts.items() if count == 1
    ]:
        partition_id = array_position(lit(single_file_months), col(MONTH_COLUMN)).cast(
            "int"
        )
        dfs.append(
            read_months(single_file_months).repartitionById(
                len(single_file_months), partition_id
            )
        )
    new_folders = store.replace_folders(
        table,
        reduce(DataFrame.union, dfs).sortWithinPartitions(MONTH_COLUMN, *order),
        folders,
    )
    count_actions = (
        store.read(table, folder_names).groupBy(MONTH_COLUMN).count().collect
        for folder_names in (folders, new_folders)
    )
    counts_before, counts_after = map(
        dict, run_concurrently(store.spark, *count_actions)
    )
    if counts_before != counts_after:
        raise VerificationError(
            f"The merged months of {table} hold {counts_after} rows instead of {counts_before}."
        )
