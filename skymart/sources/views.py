"""Expose the warehouse as SQL views for ad-hoc queries and BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit

from skymart.model import DIMENSION_TABLES, FACTS, MONTH_COLUMN
from skymart.sources.store import TableStore


def register_views(warehouse: TableStore) -> None:
    """Register the current release's fact and dimension tables as temporary views for ``spark.sql``.

    Views are available by table name, and also as ``dw.NAME`` in a session created by ``build_session``.
    """
    tables = {name: warehouse.read(name) for name in DIMENSION_TABLES} | {
        FACTS: _read_facts_with_date_pruning(warehouse)
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceGlobalTempView(name)


def _read_facts_with_date_pruning(warehouse: TableStore) -> DataFrame:
    """Read the fact table so that filters on ``flight_date`` scan only the matching month partitions.

    Spark prunes only on the partition column. Joining to a calendar of the stored months pushes the filter down to the
    calendar, and dynamic partition pruning then selects the matching months. The calendar has at most 31 rows per month.
    """
    facts_df = warehouse.read(FACTS)
    months = warehouse.months(FACTS)
    if not months:
        return facts_df
    months_df = warehouse.spark.range(0, 1, 1, 1).select(
        explode(lit(months)).alias(MONTH_COLUMN)
    )
    calendar_df = months_df.selectExpr(
        MONTH_COLUMN,
        f"explode(sequence({MONTH_COLUMN}, last_day({MONTH_COLUMN}))) AS flight_date",
    )
    return facts_df.join(
        broadcast(calendar_df), [MONTH_COLUMN, "flight_date"]
    ).selectExpr(*facts_df.columns)
