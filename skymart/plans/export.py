"""Export the warehouse as files for building a PostgreSQL database, without needing a database connection.

A package is a folder containing ``data/TABLE/...``, three scripts and the expected row counts. From that folder, run::

    psql -v ON_ERROR_STOP=1 --single-transaction -f 1_tables.sql -f 2_load.sql -f 3_keys.sql
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from skymart.errors import VerificationError
from skymart.model import (
    DAYS,
    DIMENSION_KEYS,
    FACT_TYPES,
    FACTS,
    KEY_COLUMNS,
    LOAD_WINDOW,
    MAX_LENGTH,
    MONTH_COLUMN,
    Dimensions,
    Period,
    partition_name,
)
from skymart.operators.constraints import match_keys
from skymart.operators.dimensions import is_too_long, with_calendar_attributes
from skymart.operators.key_repair import judge_members
from skymart.operators.relational import summarise
from skymart.session import run_concurrently
from skymart.sources import files
from skymart.sources.bulk_files import (
    NULL_MARKER,
    partition_by_month,
    csv_record_expr,
    write_bulk_files,
)
from skymart.sources.database import COLUMN_TYPES, NULLABLE, Database
from skymart.sources.scratch import spill
from skymart.sources.store import TableStore

BULK_FILES = "bulk_files"
PACKAGE = "package"
REJECTED_ROWS = "refused_rows"
# Facts are exported without their surrogate key, which the database assigns.
EXPORTED_COLUMNS = COLUMN_TYPES | {FACTS: FACT_TYPES}

log = logging.getLogger(__name__)


def export_facts(facts: DataFrame, store: TableStore) -> str:
    """Publish the facts as bulk-load files, replacing any previous export, and return the output folder."""
    with store.replacing_files(BULK_FILES) as folder:
        write_bulk_files(facts, folder)
    store.publish()
    log.info("Exported the facts to %s", folder)
    return folder


def export_package(
    facts: DataFrame,
    dimensions: Dimensions,
    store: TableStore,
    window: Period = LOAD_WINDOW,
    schema: str = "dw",
) -> DataFrame:
    """Publish a package, replacing any previous one. Return each record with its ``table_name`` and ``row_key``.

    Rows that would violate a database constraint are written to ``refused_rows`` with the rejection reason. Before
    publishing, the files are read back and verified against the records.
    """
    validated_tables = {
        name: _validate_dimension(df, name) for name, df in dimensions.items()
    }
    accepted_tables = {
        name: df.filter("reason IS NULL") for name, df in validated_tables.items()
    }
    validated_tables[FACTS] = _validate_facts(facts, accepted_tables, window)
    accepted_tables |= {
        DAYS: with_calendar_attributes(accepted_tables[DAYS]),
        FACTS: partition_by_month(validated_tables[FACTS].filter("reason IS NULL")),
    }

    def select_with_row_key(table: str, df: DataFrame, *exprs: str) -> DataFrame:
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"{next(iter(COLUMN_TYPES[table]))} AS row_key",
            *exprs,
        )

    def write_table(folder: str, table: str) -> DataFrame:
        partition_columns = [MONTH_COLUMN] if table == FACTS else []
        records = spill(
            select_with_row_key(
                table,
                accepted_tables[table],
                csv_record_expr(EXPORTED_COLUMNS[table]),
                *partition_columns,
            )
        )
        records.select("csv_record", *partition_columns).write.partitionBy(
            *partition_columns
        ).text(f"{folder}/data/{table}")
        _verify_files(records, f"{folder}/data/{table}")
        return records

    rejected_dfs = (
        select_with_row_key(table, df.filter("reason IS NOT NULL"), "reason")
        for table, df in validated_tables.items()
    )
    with store.replacing_files(PACKAGE) as folder:
        _, (max_code_length,), *exported_dfs = run_concurrently(
            store.spark,
            lambda: store.replace(
                REJECTED_ROWS, reduce(DataFrame.union, rejected_dfs).hint("rebalance")
            ),
            summarise(facts, [], "coalesce(max(length(cancellation_code)), 0)").first,
            *(partial(write_table, folder, table) for table in EXPORTED_COLUMNS),
        )
        database = Database("jdbc:postgresql:", schema=schema)
        # Facts from an unvalidated load may have longer codes than the schema allows, so widen the column to fit.
        lengths = MAX_LENGTH | {
            "cancellation_code": max(MAX_LENGTH["cancellation_code"], max_code_length)
        }
        table_ddl = database.table_statements(
            window.months(), assigns_keys=True, lengths=lengths
        )
        file_contents = {
            "1_tables.sql": _format_sql_script(
                [f"CREATE SCHEMA IF NOT EXISTS {schema}", *table_ddl]
            ),
            "2_load.sql": "\n".join(
                [
                    r"\encoding UTF8",
                    *_generate_load_commands(store.spark, folder, schema),
                    "",
                ]
            ),
            "3_keys.sql": _format_sql_script(database.key_statements()),
            "expected_counts.csv": _format_expected_counts(
                dict(zip(EXPORTED_COLUMNS, exported_dfs)), window
            ),
        }
        for name, text in file_contents.items():
            files.create_text(store.spark, f"{folder}/{name}", text)
    store.publish()
    log.info("Exported the warehouse to %s", folder)
    return reduce(DataFrame.union, (df.drop(MONTH_COLUMN) for df in exported_dfs))


def _validate_dimension(df: DataFrame, table: str) -> DataFrame:
    """Add a ``reason`` to rows the database would reject. Among duplicates, the smallest surrogate key is accepted."""
    _, natural_key = DIMENSION_KEYS[table]
    exceeds_max_length = (
        " OR ".join(is_too_long(name) for name in df.columns if name in MAX_LENGTH)
        or "false"
    )
    violates_not_null = " OR ".join(
        f"{name} IS NULL" for name in df.columns if name not in NULLABLE
    )
    validated_df = judge_members(df, table, exceeds_max_length).selectExpr(
        *df.columns,
        f"coalesce(reason, IF({violates_not_null}, 'not_null', NULL)) AS flaw",
    )
    is_duplicate = f"row_number() OVER (PARTITION BY {natural_key}, flaw ORDER BY {', '.join(df.columns)}) > 1"
    return validated_df.selectExpr(
        *df.columns, f"coalesce(flaw, IF({is_duplicate}, 'unique', NULL)) AS reason"
    )


def _validate_facts(
    facts: DataFrame, dimensions: Dimensions, window: Period
) -> DataFrame:
    reason_expr = f"""
        CASE WHEN {window.contains('flight_date')} IS NOT TRUE THEN 'date_range'
             WHEN {' OR '.join(f'{key}_known IS NULL' for key in KEY_COLUMNS)} THEN 'foreign_key' END AS reason
    """
    return match_keys(facts, dimensions).selectExpr(*facts.columns, reason_expr)


def _verify_files(records: DataFrame, folder: str) -> None:
    """Verify the files against the records by line count and checksum. Records with quoted newlines span several lines."""
    spark = records.sparkSession
    aggregates = ("count(*)", "sum(CAST(xxhash64(value) AS decimal(28, 0)))")
    expected_df = summarise(
        records.selectExpr(r"explode(split(csv_record, '\n')) AS value"),
        [],
        *aggregates,
    )
    actual_df = summarise(spark.read.text(folder, lineSep="\n"), [], *aggregates)
    if len(set(run_concurrently(spark, expected_df.first, actual_df.first))) > 1:
        raise VerificationError(
            f"The files in {folder} don't hold the records that were written."
        )


def _format_sql_script(statements: Iterable[str]) -> str:
    return "".join(f"{statement};\n" for statement in statements)


def _generate_load_commands(
    spark: SparkSession, folder: str, schema: str
) -> Iterable[str]:
    for table, columns in EXPORTED_COLUMNS.items():
        for path in sorted(spark.read.text(f"{folder}/data/{table}").inputFiles()):
            source = f"data/{table}/{path.rpartition(f'/data/{table}/')[2]}"
            target = f"{schema}.{table} ({', '.join(columns)})"
            yield rf"\copy {target} FROM '{source}' WITH (FORMAT csv, NULL '{NULL_MARKER}')"


def _format_expected_counts(
    records_by_table: Mapping[str, DataFrame], window: Period
) -> str:
    counts_by_month = dict(
        records_by_table[FACTS].groupBy(MONTH_COLUMN).count().collect()
    )
    lines = [f"{table},table,{df.count()}" for table, df in records_by_table.items()]
    lines += [
        f"{partition_name(month)},partition,{counts_by_month.get(month, 0)}"
        for month in window.months()
    ]
    return "\n".join(["object_name,kind,row_count", *lines, ""])
