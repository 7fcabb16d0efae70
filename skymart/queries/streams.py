"""Streaming jobs that process all available files in their source table and then stop.

Rerunning a job with the same ``output_dir`` resumes it and processes only new files. The input is a directory of
tables, a published append-only store or, for archives, a directory of ZIP files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skymart.errors import VerificationError
from skymart.model import ARCHIVES, FACTS, FLAG_COLUMNS, KEY_COLUMNS, RAW
from skymart.queries.raw_flights import FACT_KEY_LOOKUP_SQL
from skymart.queries.shared import VALID_DATE_RAW_SQL, month_sql
from skymart.sources.archives import stream_archive_folder
from skymart.sources.scratch import new_scratch_path
from skymart.sources.store import TableStore
from skymart.sources.tables import Tables, open_tables, read_dimensions
from skymart.streaming import ingest, monitors


def _read_table_stream(
    tables: Tables, table: str, files_per_batch: int | None, root: str
) -> DataFrame:
    """Read a table as a stream. Raise if a store's files were replaced since the last run, to avoid double counting."""
    if isinstance(tables, TableStore):
        tracking_store = TableStore(tables.spark, f"{root}/_followed")
        if not set(tracking_store.notes.get(table, ())) <= set(tables.folders(table)):
            raise VerificationError(
                f"{table} was reloaded or compacted; start the stream afresh in another folder."
            )
        tracking_store.notes[table] = tables.folders(table)
        tracking_store.publish()
    return tables.stream(table, files_per_batch)


def _await_and_read_table(
    spark: SparkSession, query: StreamingQuery, root: str, table: str
) -> DataFrame:
    query.awaitTermination()
    return TableStore(spark, root).read(table)


def stream_new_archives(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract each incoming archive once and return the cumulative manifest."""
    tables = open_tables(spark, data_dir)
    root = output_dir or new_scratch_path(spark, "archive-stream")
    if tables.has(ARCHIVES):
        archives = _read_table_stream(tables, ARCHIVES, files_per_batch, root)
    else:
        archives = stream_archive_folder(spark, data_dir, files_per_batch)
    query = ingest.start_archive_extraction(archives, root)
    return _await_and_read_table(spark, query, root, ingest.ARCHIVE_MANIFEST).drop(
        "error"
    )


def stream_raw_to_fact(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream raw flights into the fact table and return the stored facts.

    Each flight is cleaned, assigned its dimension keys and appended once to its monthly partition.
    """
    tables = open_tables(spark, data_dir)
    root = output_dir or new_scratch_path(spark, "fact-stream")
    query = ingest.start_fact_ingestion(
        _read_table_stream(tables, RAW, files_per_batch, root),
        read_dimensions(tables),
        root,
    )
    facts = _await_and_read_table(spark, query, root, ingest.STREAMED_FACTS)
    return facts.selectExpr(
        "row_seq", *KEY_COLUMNS, "flight_date", *FLAG_COLUMNS, "dep_delay", "arr_delay"
    )


STREAM_RAW_TO_FACT_SQL = f"""
SELECT row_seq, tiempo_sk, aerolinea_sk, origen_sk, destino_sk, flight_date, cancelled, diverted, dep_delay, arr_delay
FROM ({FACT_KEY_LOOKUP_SQL}) WHERE year(flight_date) IN (2023, 2024)
"""


def stream_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update and return the KPIs per month and airline from the fact stream."""
    root = output_dir or new_scratch_path(spark, "kpi-stream")
    query = monitors.track_monthly_kpis(
        _read_table_stream(open_tables(spark, data_dir), FACTS, files_per_batch, root),
        root,
    )
    return _await_and_read_table(spark, query, root, monitors.MONTHLY_KPIS)


STREAM_MONTHLY_KPIS_SQL = f"""
SELECT {month_sql()} AS flight_month, aerolinea_sk, count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay,
       100 * avg(cancelled) AS pct_cancelled
FROM fact_vuelo GROUP BY ALL
"""


def stream_airline_dimension(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update and return each airline's latest name and first occurrence from the raw flight stream."""
    root = output_dir or new_scratch_path(spark, "airline-stream")
    query = monitors.track_airlines(
        _read_table_stream(open_tables(spark, data_dir), RAW, files_per_batch, root),
        root,
    )
    return _await_and_read_table(spark, query, root, monitors.CURRENT_AIRLINES)


STREAM_AIRLINE_DIMENSION_SQL = f"""
SELECT iata_code_marketing_airline AS iata_code, last(marketing_airline_network ORDER BY row_seq) AS nombre_aerolinea,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, count(*) AS flights
FROM {VALID_DATE_RAW_SQL} WHERE iata_code IS NOT NULL GROUP BY iata_code
"""


def stream_cancellation_alerts(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update and return mass-cancellation alerts per origin airport and date from the raw flight stream."""
    root = output_dir or new_scratch_path(spark, "alert-stream")
    raw_stream = _read_table_stream(
        open_tables(spark, data_dir), RAW, files_per_batch, root
    )
    query = monitors.track_cancellation_alerts(raw_stream, root)
    return _await_and_read_table(spark, query, root, monitors.ALERTS)


STREAM_CANCELLATION_ALERTS_SQL = f"""
WITH flights AS (
    SELECT origin, flight_date, [iata_code_marketing_airline, flight_number_marketing_airline] AS flight, cancelled
    FROM {VALID_DATE_RAW_SQL} WHERE origin IS NOT NULL AND list_count(flight) = 2
)
SELECT origin, flight_date, count(DISTINCT flight) AS flights,
       count(DISTINCT flight) FILTER (cancelled = 1) AS cancellations
FROM flights GROUP BY origin, flight_date HAVING cancellations >= 2 AND cancellations * 10 >= count(DISTINCT flight)
"""
