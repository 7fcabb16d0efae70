"""Streaming sinks that write micro-batches to a table store with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skymart.operators.relational import summarise
from skymart.session import setting
from skymart.sources.store import TableStore

LAST_BATCH = "last_batch"
# These aggregates have few rows per airline and are partially aggregated before the shuffle, so few partitions suffice.
STATE_PARTITIONS = 4
# Prevents threads that start queries concurrently from restoring each other's temporary config value.
_QUERY_START_LOCK = threading.Lock()

BatchWriter = Callable[[DataFrame, TableStore], None]


def write_stream(
    stream_df: DataFrame,
    root: str,
    write_batch: BatchWriter,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and publishes the result.

    The batch ID is committed with the tables, so a batch that Spark replays after a failure is detected and skipped.
    The checkpoint is kept in the store, so restarting with the same ``root`` resumes the query. With a trigger
    ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops after processing all available data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        if batch_id <= store.notes.get(LAST_BATCH, -1):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(batch_df, store)
        store.notes[LAST_BATCH] = batch_id
        store.publish()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{root}/_stream")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def start_upsert_stream(
    agg_df: DataFrame,
    root: str,
    table: str,
    key_columns: Sequence[str],
    interval: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a small streaming aggregate into a stored table."""
    value_columns_sql = ", ".join(
        name for name in agg_df.columns if name not in key_columns
    )

    def upsert_batch(updates_df: DataFrame, store: TableStore) -> None:
        if store.has(table):
            combined_df = (
                store.read(table)
                .selectExpr("*", "0 AS age")
                .union(updates_df.selectExpr("*", "1 AS age"))
            )
            updates_df = summarise(
                combined_df,
                key_columns,
                f"max_by(struct({value_columns_sql}), age) AS newest",
            ).selectExpr(*key_columns, "newest.*")
        store.replace(table, updates_df)

    # A streaming query keeps the configuration it was first started with.
    with _QUERY_START_LOCK, setting(
        agg_df.sparkSession, "spark.sql.shuffle.partitions", str(state_partitions)
    ):
        return write_stream(agg_df, root, upsert_batch, interval, "update")
