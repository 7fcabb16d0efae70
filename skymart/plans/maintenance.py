"""Incremental jobs that update an existing warehouse, each in a single release."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skymart.errors import MissingInputError, VerificationError
from skymart.model import (
    AIRLINES,
    AIRPORTS,
    DAYS,
    DIMENSION_KEYS,
    FACTS,
    FOREIGN_KEYS,
    LOAD_WINDOW,
    SOURCE_COLUMNS,
    Dimensions,
    Period,
    partition_name,
)
from skymart.operators import dimensions, loading
from skymart.operators.cleaning import CLEANING_EXPRS, with_flight_date
from skymart.operators.constraints import Rule, check_staged, value_rules, with_reasons
from skymart.operators.facts import FACT_VALUE_EXPRS, with_dimension_keys
from skymart.operators.months import (
    LOOKUP_SORT_COLUMNS,
    cluster_by_month,
    find_skewed_months,
    filter_by_period,
)
from skymart.operators.relational import lookup_join, materialise, summarise
from skymart.plans.compaction import merge_small_writes
from skymart.plans.load import LAST_FLIGHT_KEY, LOADED_FILES, require_keys
from skymart.plans.summaries import update_cancellation_counts
from skymart.session import run_concurrently
from skymart.sources.scratch import ScratchFolder
from skymart.sources.store import TableStore
from skymart.sources.tables import Tables, read_dimensions

OUT_OF_RANGE_FACTS = "out_of_range_facts"
REJECTED_DELIVERIES = "rejected_deliveries"
# Lineage of each fact loaded from a delivery: source file, row and original rejection reason, if any.
FACT_SOURCES = "fact_sources"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeReport:
    added_rows: int
    rejected_rows: int


def bootstrap_warehouse(
    facts: DataFrame,
    dimension_tables: Dimensions,
    warehouse: TableStore,
    window: Period | None = None,
) -> None:
    """Initialise a warehouse from facts that already have keys, stored unchanged in monthly partitions in lookup order.

    If a ``window`` is given, facts outside it are quarantined. ``dimension_tables`` are stored alongside the facts.
    """
    warehouse.start_over()
    tables = {
        name: dimensions.with_calendar_attributes(df) if name == DAYS else df
        for name, df in dimension_tables.items()
    }
    if window:
        tables[OUT_OF_RANGE_FACTS] = facts.filter(
            f"{window.contains('flight_date')} IS NOT TRUE"
        ).hint("rebalance")
    clustered_df = cluster_by_month(
        filter_by_period(facts, window) if window else facts,
        *LOOKUP_SORT_COLUMNS,
        hot=find_skewed_months(facts),
    )
    max_key_row, *_ = run_concurrently(
        warehouse.spark,
        summarise(facts, [], "coalesce(max(flight_sk), 0)").first,
        lambda: warehouse.replace(FACTS, clustered_df, monthly=True),
        *(partial(warehouse.replace, name, df) for name, df in tables.items()),
    )
    warehouse.notes[LAST_FLIGHT_KEY] = max_key_row[0]
    update_cancellation_counts(warehouse)
    warehouse.publish()


def require_same_keys(staging: Tables, warehouse: TableStore) -> None:
    """Raise if a staged dimension maps a surrogate key to a different natural key than the warehouse does.

    Each transform run assigns dimension keys from 1, so its facts could pass foreign key checks and still be wrong.
    """
    for name, (surrogate_key, natural_key) in DIMENSION_KEYS.items():
        if staging.has(name):
            staged_df = staging.read(name).selectExpr(
                surrogate_key, f"{natural_key} AS staged"
            )
            if (
                not staged_df.join(warehouse.read(name), surrogate_key)
                .filter(f"staged <> {natural_key}")
                .isEmpty()
            ):
                raise VerificationError(
                    f"The keys of {name} in {staging.root} are not those of the warehouse."
                )


def reload_month(
    staged_df: DataFrame, warehouse: TableStore, month: date
) -> ChangeReport:
    """Overwrite one monthly partition with the staged facts. Other partitions are untouched and keys are never reused."""
    period = Period.month_of(month)
    validated_df = check_staged(
        filter_by_period(staged_df, period), read_dimensions(warehouse), period
    )
    with ScratchFolder(warehouse.spark) as scratch:
        clustered_df = scratch.spill(
            loading.arrange(validated_df, hot=[period.first]), "arranged"
        )
        rejected_df = loading.rejected(clustered_df)
        keyed_facts, rejected_count, _ = run_concurrently(
            warehouse.spark,
            lambda: loading.with_flight_keys(
                clustered_df, warehouse.notes[LAST_FLIGHT_KEY]
            ),
            rejected_df.count,
            lambda: warehouse.replace(f"rejected_{partition_name(month)}", rejected_df),
        )
        warehouse.replace_months(
            FACTS, loading.as_stored(keyed_facts.rows), [period.first]
        )
    return _publish(warehouse, ChangeReport(keyed_facts.total, rejected_count))


def append_delivery(
    raw_df: DataFrame,
    warehouse: TableStore,
    window: Period = LOAD_WINDOW,
    *,
    admit_unknown_codes: bool = True,
) -> ChangeReport:
    """Append raw flights from files that have not been loaded yet, partitioned by flight month.

    New dates get surrogate keys, as do new airlines and airports if ``admit_unknown_codes`` is set. Facts, dimensions
    and the list of loaded files are published atomically, so the load is idempotent under redelivery or a retry after
    a failure. A file with no accepted rows is not marked as loaded, and if it is redelivered its rows replace the
    quarantined ones.
    """
    if not warehouse.has(FACTS):
        raise MissingInputError(
            f"There is no warehouse in {warehouse.root} to add to; load one first."
        )
    if warehouse.has(LOADED_FILES):
        raw_df = lookup_join(
            raw_df,
            warehouse.read(LOADED_FILES).select("source_file"),
            ["source_file"],
            "left_anti",
        )
    if warehouse.has(REJECTED_DELIVERIES):
        quarantined_df = warehouse.read(REJECTED_DELIVERIES)
        delivered_files = materialise(raw_df.select("source_file").distinct())
        if not lookup_join(
            quarantined_df, delivered_files, ["source_file"], "left_semi"
        ).isEmpty():
            warehouse.replace(
                REJECTED_DELIVERIES,
                lookup_join(
                    quarantined_df, delivered_files, ["source_file"], "left_anti"
                ),
            )
    passthrough_columns = [
        name for name in map(str.lower, SOURCE_COLUMNS) if name not in CLEANING_EXPRS
    ]
    value_exprs = [f"{expr} AS {name}" for name, expr in FACT_VALUE_EXPRS.items()]
    flights = with_flight_date(raw_df).selectExpr(
        "row_seq",
        "source_file",
        *passthrough_columns,
        "flight_date",
        *value_exprs,
        "string(NULL) AS first_reason",
    )
    validated_df = _validate_flights(flights, warehouse, window, admit_unknown_codes)
    return _load_validated_flights(
        validated_df, find_skewed_months(flights), warehouse, warehouse.append
    )


def retry_quarantined(
    warehouse: TableStore,
    window: Period = LOAD_WINDOW,
    *,
    admit_unknown_codes: bool = True,
) -> ChangeReport:
    """Revalidate quarantined rows from earlier deliveries, e.g. against a wider window, and load those that now pass.

    Rows are removed from quarantine in the same release that loads them, so none is loaded twice. Rows that still fail
    remain quarantined with an updated rejection reason.
    """
    flights = warehouse.read(REJECTED_DELIVERIES).drop("reasons", "reason")
    validated_df = _validate_flights(flights, warehouse, window, admit_unknown_codes)
    return _load_validated_flights(
        validated_df, find_skewed_months(flights), warehouse, warehouse.replace
    )


def _validate_flights(
    flights: DataFrame, warehouse: TableStore, window: Period, admit_unknown_codes: bool
) -> DataFrame:
    """Add all constraint violations as ``reasons``, and the first failing rule category as ``reason``.

    Natural keys are validated in place of surrogate keys, which have not been resolved yet.
    """
    foreign_keys_by_code = {
        key.found_by: key.column for key in FOREIGN_KEYS if key.dimension != DAYS
    }
    fact_rules = value_rules(window)
    rules_by_reason = {
        "bad_date": [
            rule for rule in fact_rules if rule[:2] == ("not_null", "flight_date")
        ],
        "date_range": [rule for rule in fact_rules if rule.name == "date_range"],
        "bad_code": [
            *(
                Rule("not_null", code, f"{code} IS NULL")
                for code in foreign_keys_by_code
            ),
            *(
                Rule("length", code, f"NOT {dimensions.is_usable(code, 'iata_code')}")
                for code in foreign_keys_by_code
            ),
        ],
        "unknown_code": [
            Rule("foreign_key", code, f"{key} IS NULL")
            for code, key in foreign_keys_by_code.items()
        ],
        "bad_value": [rule for rule in fact_rules if rule.column != "flight_date"],
    }
    if admit_unknown_codes:
        del rules_by_reason["unknown_code"]
    input_df = (
        flights
        if admit_unknown_codes
        else with_dimension_keys(flights, read_dimensions(warehouse))
    )
    validated_df = with_reasons(
        input_df, [rule for rules in rules_by_reason.values() for rule in rules]
    )
    conditions = {
        reason: " OR ".join(rule.broken for rule in rules)
        for reason, rules in rules_by_reason.items()
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    classified_df = validated_df.selectExpr(
        *flights.columns,
        "reasons",
        f"CASE WHEN reasons = '' THEN NULL {when_clauses} END AS reason",
    )
    return classified_df.withColumn("first_reason", coalesce("first_reason", "reason"))


def _load_validated_flights(
    validated_df: DataFrame,
    skewed_months: list[date],
    warehouse: TableStore,
    write_rejected: Callable[[str, DataFrame], None],
) -> ChangeReport:
    """Publish valid flights as new facts and quarantine the rest using ``write_rejected``."""
    last_key = warehouse.notes[LAST_FLIGHT_KEY]
    with ScratchFolder(warehouse.spark) as scratch:
        clustered_df = scratch.spill(
            loading.arrange(validated_df, skewed_months), "arranged"
        )
        rejected_df = loading.rejected(clustered_df)
        keyed_facts, rejected_count, *_ = run_concurrently(
            warehouse.spark,
            lambda: loading.with_flight_keys(clustered_df, last_key),
            rejected_df.count,
            lambda: _extend_dimensions(loading.accepted(clustered_df), warehouse),
            lambda: write_rejected(REJECTED_DELIVERIES, rejected_df),
            lambda: warehouse.append(
                LOADED_FILES, loading.file_ledger(clustered_df, "source_file")
            ),
        )
        updated_dimensions = read_dimensions(warehouse)
        lineage_df = keyed_facts.rows.select(
            "flight_sk", "source_file", "row_seq", "first_reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                FACTS,
                loading.as_stored(
                    with_dimension_keys(keyed_facts.rows, updated_dimensions)
                ),
                monthly=True,
            ),
            lambda: warehouse.append(FACT_SOURCES, lineage_df),
        )
    for table in (REJECTED_DELIVERIES, LOADED_FILES, FACT_SOURCES):
        merge_small_writes(warehouse, table)
    # Skip the uniqueness check: only new codes were inserted, so any duplicates predate this load and shouldn't fail it.
    require_keys(
        warehouse.read(FACTS).filter(f"flight_sk > {last_key}"),
        updated_dimensions,
        unique=False,
    )
    return _publish(warehouse, ChangeReport(keyed_facts.total, rejected_count))


def _extend_dimensions(flights: DataFrame, warehouse: TableStore) -> None:
    days, airlines, airports = map(warehouse.read, (DAYS, AIRLINES, AIRPORTS))
    incoming_airlines = dimensions.extract_airlines(flights)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(DAYS, dimensions.merge_dates(days, flights)),
        lambda: warehouse.replace(
            AIRLINES,
            airlines.unionByName(
                dimensions.build_new_airlines(airlines, incoming_airlines)
            ),
        ),
        lambda: warehouse.replace(
            AIRPORTS, dimensions.merge_airports(airports, flights).drop("action")
        ),
    )


def _publish(warehouse: TableStore, report: ChangeReport) -> ChangeReport:
    warehouse.notes[LAST_FLIGHT_KEY] += report.added_rows
    update_cancellation_counts(warehouse)
    warehouse.publish()
    log.info("Changed %s: %s", warehouse.root, report)
    return report


def upsert_airlines(raw_df: DataFrame, warehouse: TableStore) -> DataFrame:
    """Upsert a delivery's airlines into the dimension table. Return its rows with the ``action`` taken on each."""
    return _replace_dimension(
        warehouse, AIRLINES, dimensions.merge_airlines(warehouse.read(AIRLINES), raw_df)
    )


def upsert_airports(raw_df: DataFrame, warehouse: TableStore) -> DataFrame:
    """Upsert a delivery's airports into the dimension table. Return its rows with the ``action`` taken on each."""
    return _replace_dimension(
        warehouse, AIRPORTS, dimensions.merge_airports(warehouse.read(AIRPORTS), raw_df)
    )


def _replace_dimension(
    warehouse: TableStore, table: str, merged_df: DataFrame
) -> DataFrame:
    merged_df = materialise(merged_df.hint("rebalance"))
    warehouse.replace(table, merged_df.drop("action"))
    warehouse.publish()
    return merged_df
