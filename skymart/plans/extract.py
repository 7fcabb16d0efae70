"""Stage 1: extract the monthly archives into one folder of CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skymart.model import LOAD_WINDOW, MONTH_COLUMN, Period
from skymart.operators.months import month_range
from skymart.operators.relational import (
    lookup_join,
    materialise,
    repartition_for_parallelism,
    summarise,
)
from skymart.session import run_concurrently
from skymart.sources.archives import inspect_archives, extract_to_shared_folder
from skymart.sources.csv_folder import list_csv_files
from skymart.sources.store import TableStore

MANIFEST = "manifest"
READABLE_ARCHIVES = "readable_archives"
UNREADABLE_ARCHIVES = "unreadable_archives"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    archives: int
    unreadable_archives: int
    files_written: int


def extract(
    archives: DataFrame, csv_folder: str, metadata_store: TableStore
) -> ExtractReport:
    """Extract CSV members unchanged to ``csv_folder``; record the manifest and unreadable archives in ``metadata_store``.

    Members with the same name are deduplicated, keeping the first by archive name and then by position. Archives that
    are unchanged since the last run and already extracted are not reopened. Any other existing file is compared with
    its member and overwritten only if it differs. Files no longer in any archive are removed from the manifest.
    """
    # An unpublished draft means that a previous run may have overwritten files before failing.
    is_manifest_valid = not metadata_store.resume_draft() and metadata_store.has(
        MANIFEST
    )
    inspected_df = materialise(_inspect_with_cache(archives, metadata_store))
    first_member_expr = (
        "min(struct(archive_name, position, file_name, size_bytes, sha256)) AS first"
    )
    members = inspected_df.selectExpr("archive_name", "inline(members)")
    deduplicated_df = pending_df = materialise(
        summarise(members, ["csv_name"], first_member_expr).selectExpr(
            "csv_name", "first.*"
        )
    )
    if is_manifest_valid:
        existing_files = metadata_store.read(MANIFEST).join(
            list_csv_files(metadata_store.spark, csv_folder),
            ["file_name", "size_bytes"],
        )
        pending_df = deduplicated_df.join(
            existing_files, ["file_name", "sha256"], "left_anti"
        )
    pending_by_archive = summarise(
        pending_df,
        ["archive_name"],
        "collect_list(struct(position, file_name)) AS members",
    )
    extracted_df = extract_to_shared_folder(
        lookup_join(
            repartition_for_parallelism(archives, "archive_name"),
            pending_by_archive,
            ["archive_name"],
        ),
        csv_folder,
    )

    metadata_store.save_draft()
    unreadable_df = inspected_df.filter("error IS NOT NULL").drop("version", "members")
    write_counts, archive_counts, *_ = run_concurrently(
        metadata_store.spark,
        summarise(extracted_df, [], "coalesce(sum(written), 0)").first,
        summarise(inspected_df, [], "count(*)", "count(error)").first,
        lambda: metadata_store.replace(
            MANIFEST, deduplicated_df.drop("position").orderBy("csv_name")
        ),
        lambda: metadata_store.replace(
            UNREADABLE_ARCHIVES, unreadable_df.hint("rebalance")
        ),
        lambda: metadata_store.replace(
            READABLE_ARCHIVES, inspected_df.filter("error IS NULL").hint("rebalance")
        ),
    )
    metadata_store.publish()
    report = ExtractReport(*archive_counts, *write_counts)
    log.log(
        logging.WARNING if report.unreadable_archives else logging.INFO,
        "Extracted to %s: %s",
        csv_folder,
        report,
    )
    return report


def _inspect_with_cache(archives: DataFrame, metadata_store: TableStore) -> DataFrame:
    """Inspect each archive, reusing the cached result if its bytes, or its file size and timestamp, are unchanged."""
    versioned_df = archives.selectExpr(
        "archive_name", "anio", "mes", "xxhash64(payload) AS version", "payload"
    )
    if not metadata_store.has(READABLE_ARCHIVES):
        return inspect_archives(versioned_df)
    cached_df = metadata_store.read(READABLE_ARCHIVES).drop("anio", "mes")
    join_keys = ["archive_name", "version"]
    changed_df = lookup_join(
        versioned_df, cached_df.select(*join_keys), join_keys, "left_anti"
    )
    return inspect_archives(changed_df).unionByName(
        versioned_df.drop("payload").join(cached_df, join_keys)
    )


def month_coverage(archives: DataFrame, window: Period = LOAD_WINDOW) -> DataFrame:
    """Return the archive, failure and CSV member counts for each expected month, along with its status."""
    expected_months = month_range(archives.sparkSession, window).selectExpr(
        f"year({MONTH_COLUMN}) AS anio", f"month({MONTH_COLUMN}) AS mes"
    )
    counts = summarise(
        inspect_archives(
            archives.filter(f"anio BETWEEN {window.first.year} AND {window.last.year}")
        ),
        ["anio", "mes"],
        "count(*) AS archives",
        "count(error) AS failed_archives",
        "sum(size(members)) AS csv_members",
    )
    status_expr = """
        CASE WHEN archives = 0 THEN 'missing'
             WHEN failed_archives = archives THEN 'failed'
             WHEN csv_members = 0 THEN 'empty'
             ELSE 'ok' END AS status
    """
    return (
        expected_months.join(counts, ["anio", "mes"], "left")
        .fillna(0)
        .selectExpr("*", status_expr)
    )
