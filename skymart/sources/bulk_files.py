"""Serialise tables as headerless CSV records for database bulk loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skymart.model import FACT_TYPES, MONTH_COLUMN
from skymart.operators.months import cluster_by_month, find_skewed_months

NULL_MARKER = r"\N"
# Strings a loader would misparse unless quoted: empty, equal to the null marker, or containing a delimiter or quote.
_NEEDS_QUOTES = r'\A(\\N)?\z|[,"\r\n]'


def _csv_field_expr(name: str, data_type: str) -> str:
    exprs_by_type = {
        "string": f"""IF({name} RLIKE r'{_NEEDS_QUOTES}', concat('"', replace({name}, '"', '""'), '"'), {name})""",
        "boolean": f"initcap(string({name}))",
    }
    return (
        f"coalesce({exprs_by_type.get(data_type, f'string({name})')}, r'{NULL_MARKER}')"
    )


def csv_record_expr(column_types: Mapping[str, str]) -> str:
    """Build the SQL expression for a CSV record. Spark's CSV writer wouldn't quote strings equal to the null marker."""
    return f"concat_ws(',', {', '.join(_csv_field_expr(*column) for column in column_types.items())}) AS csv_record"


def to_bulk_records(facts: DataFrame) -> DataFrame:
    """Return each fact's ``flight_sk`` and ``csv_record``. The record omits the key, as the target assigns its own."""
    return facts.selectExpr("flight_sk", csv_record_expr(FACT_TYPES))


def partition_by_month(facts: DataFrame) -> DataFrame:
    """Cluster the facts by month for writing, skipping the shuffle if they are already partitioned by month."""
    return (
        facts
        if MONTH_COLUMN in facts.columns
        else cluster_by_month(facts, hot=find_skewed_months(facts))
    )


def write_bulk_files(facts: DataFrame, folder: str) -> None:
    """Write the facts as UTF-8 CSV records to a new folder, partitioned by month."""
    partition_by_month(facts).selectExpr(
        MONTH_COLUMN, csv_record_expr(FACT_TYPES)
    ).write.partitionBy(MONTH_COLUMN).text(folder)
