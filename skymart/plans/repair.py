"""Repair key constraint violations in a warehouse without needing its source files."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame

from skymart.errors import VerificationError
from skymart.model import DAYS, FACTS, Dimensions
from skymart.operators import key_repair
from skymart.operators.constraints import KEPT_KEY
from skymart.operators.dimensions import with_calendar_attributes
from skymart.operators.months import (
    LOOKUP_SORT_COLUMNS,
    cluster_by_month,
    find_skewed_months,
)
from skymart.operators.relational import summarise
from skymart.plans.load import LAST_FLIGHT_KEY, MERGED_KEYS, require_keys
from skymart.plans.summaries import update_cancellation_counts
from skymart.session import run_concurrently
from skymart.sources.scratch import ScratchFolder
from skymart.sources.store import TableStore
from skymart.sources.tables import read_dimensions

MERGED_COPIES = "merged_copies"

log = logging.getLogger(__name__)


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows a repair quarantined from ``table``, with their reasons."""
    return f"set_aside_{table}"


def repair_keys(
    facts: DataFrame, dimensions: Dimensions, warehouse: TableStore
) -> None:
    """Replace ``warehouse`` with tables that satisfy all primary key, unique and foreign key constraints.

    Dimension members with the same natural key are merged and their facts remapped. Facts are deduplicated, and
    unresolvable rows are quarantined. ``merged_keys`` and ``merged_copies`` record the changes. Valid tables are unchanged.
    """
    warehouse.start_over()
    validated_dimensions = {
        name: key_repair.judge_members(df, name) for name, df in dimensions.items()
    }
    tables = {
        name: key_repair.kept_members(df, name)
        for name, df in validated_dimensions.items()
    }
    tables |= {
        quarantine_table_name(name): df.filter("reason IS NOT NULL").drop(KEPT_KEY)
        for name, df in validated_dimensions.items()
    }
    tables[DAYS] = with_calendar_attributes(tables[DAYS])
    tables[MERGED_KEYS] = reduce(
        DataFrame.union,
        (key_repair.merged_keys(df, name) for name, df in validated_dimensions.items()),
    )
    with ScratchFolder(warehouse.spark) as scratch:
        validated_facts = scratch.spill(
            key_repair.judge_facts(facts, validated_dimensions), "facts"
        )
        accepted_df = validated_facts.filter("reason IS NULL")
        tables[quarantine_table_name(FACTS)] = validated_facts.filter(
            "reason IS NOT NULL"
        ).hint("rebalance")
        tables[MERGED_COPIES] = (
            accepted_df.filter("copies > 1")
            .select(*key_repair.FACT_KEY, "copies")
            .hint("rebalance")
        )
        clustered_df = cluster_by_month(
            accepted_df.select(*facts.columns),
            *LOOKUP_SORT_COLUMNS,
            hot=find_skewed_months(accepted_df),
        )
        input_count, (processed_count, last_key), *_ = run_concurrently(
            warehouse.spark,
            facts.count,
            summarise(
                validated_facts,
                [],
                "coalesce(sum(copies), 0)",
                "coalesce(max(flight_sk), 0)",
            ).first,
            lambda: warehouse.replace(FACTS, clustered_df, monthly=True),
            *(partial(warehouse.replace, name, df) for name, df in tables.items()),
        )
    if processed_count != input_count:
        raise VerificationError(
            f"{input_count} facts were given, but the repair accounts for {processed_count}."
        )
    run_concurrently(
        warehouse.spark,
        lambda: require_keys(
            warehouse.read(FACTS), read_dimensions(warehouse), per_day=True
        ),
        lambda: update_cancellation_counts(warehouse),
    )
    warehouse.notes[LAST_FLIGHT_KEY] = last_key
    warehouse.publish()
    log.info("Repaired the keys of %d facts into %s", input_count, warehouse.root)
