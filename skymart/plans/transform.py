"""Stage 2: transform the monthly CSV files into a staged star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skymart.errors import MissingInputError, VerificationError
from skymart.model import AIRLINES, AIRPORTS, DAYS, STAGED
from skymart.operators.cleaning import DROP_REASON, with_flight_date
from skymart.operators.csv_records import (
    IS_REJECTED,
    LINE_KEY_COLUMNS,
    extract_headers,
    parse_flights,
)
from skymart.operators.dimensions import (
    build_airline_dim,
    build_airport_dim,
    build_date_dim,
)
from skymart.operators.facts import build_facts
from skymart.operators.months import cluster_by_month, find_skewed_months
from skymart.session import run_concurrently
from skymart.sources.csv_folder import read_csv_lines
from skymart.sources.scratch import ScratchFolder
from skymart.sources.store import TableStore
from skymart.sources.tables import read_dimensions

PARSED_LINES = "parsed_lines"
REJECTED_LINES = "rejected_lines"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Row counts: well-formed (``rows_read``), with a valid date (``rows_cleaned``) and staged (``facts_written``)."""

    rows_read: int
    rows_cleaned: int
    facts_written: int
    rejected: dict[str, int]


def _with_rejection_reason(parsed: DataFrame, row_reason_expr: str) -> DataFrame:
    """Add a rejection ``reason`` column, and keep ``line_text`` only for rejected lines."""
    validated = parsed.selectExpr(
        "*", f"IF({IS_REJECTED}, line_kind, {row_reason_expr}) AS reason"
    )
    return validated.selectExpr(
        "* EXCEPT (line_kind, line_text)",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def _select_rejected_lines(validated: DataFrame) -> DataFrame:
    return (
        validated.filter("reason IS NOT NULL")
        .selectExpr(*LINE_KEY_COLUMNS, "reason", "line_text")
        .hint("rebalance")
    )


def read_flights(lines: DataFrame, target: TableStore) -> DataFrame:
    """Parse all CSV files into typed source columns, without cleaning them.

    Malformed lines and lines with too many fields are quarantined in ``target``. Header matching is case-insensitive.
    """
    target.replace(
        PARSED_LINES,
        _with_rejection_reason(
            parse_flights(lines, extract_headers(lines), ignore_case=True), "NULL"
        ),
    )
    parsed = target.read(PARSED_LINES)
    target.replace(REJECTED_LINES, _select_rejected_lines(parsed))
    target.publish()
    return parsed.filter("reason IS NULL").drop("reason", "line_text")


def transform(
    lines: DataFrame, staging: TableStore, *, allow_empty: bool = False
) -> TransformReport:
    """Overwrite ``staging`` with three dimensions, the month-partitioned facts, and rejected lines with their reasons.

    The text is parsed once into a narrow table, from which the dimensions and then the facts are built.
    """
    spark = staging.spark
    headers = extract_headers(lines)
    if not allow_empty and headers.isEmpty():
        raise MissingInputError(
            "There is no CSV file to transform; run the extraction first."
        )

    staging.start_over()
    with ScratchFolder(spark) as scratch:
        rows = scratch.spill(
            _with_rejection_reason(
                with_flight_date(parse_flights(lines, headers)), DROP_REASON
            ),
            "rows",
        )
        reason_counts, skewed_months, *_ = run_concurrently(
            spark,
            lambda: dict(rows.groupBy("reason").count().collect()),
            lambda: find_skewed_months(rows),
            lambda: staging.replace(DAYS, build_date_dim(rows)),
            lambda: staging.replace(
                AIRLINES, build_airline_dim(rows, LINE_KEY_COLUMNS)
            ),
            lambda: staging.replace(
                AIRPORTS, build_airport_dim(rows, LINE_KEY_COLUMNS)
            ),
            lambda: staging.replace(REJECTED_LINES, _select_rejected_lines(rows)),
        )
        facts = build_facts(rows, read_dimensions(staging), LINE_KEY_COLUMNS)
        staging.replace(
            STAGED, cluster_by_month(facts, hot=skewed_months), monthly=True
        )

    accepted = reason_counts.pop(None, 0)
    written = staging.read(STAGED).count()
    if written != accepted:
        raise VerificationError(
            f"{accepted} rows passed the checks, but {written} facts were written."
        )
    staging.publish()
    rows_read = accepted + sum(
        count
        for reason, count in reason_counts.items()
        if reason not in ("broken", "wide")
    )
    report = TransformReport(
        rows_read, rows_read - reason_counts.get("bad_date", 0), written, reason_counts
    )
    log.info("Staged in %s: %s", staging.root, report)
    return report


def transform_folder(
    csv_folder: str,
    staging: TableStore,
    manifest: DataFrame | None = None,
    *,
    allow_empty: bool = False,
) -> TransformReport:
    """Run ``transform`` on a folder of CSV files, each with its own header, or on the files listed in ``manifest``."""
    with ScratchFolder(staging.spark) as scratch:
        return transform(
            read_csv_lines(staging.spark, csv_folder, scratch, manifest),
            staging,
            allow_empty=allow_empty,
        )
