"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from skymart import model
from skymart.errors import VerificationError
from skymart.operators.months import with_month
from skymart.plans import compaction
from skymart.queries import streams
from skymart.queries.catalog import get_reference_sql
from skymart.sources.store import TableStore
from skymart.streaming.ingest import REJECTED_FLIGHTS
from skymart.streaming.monitors import SEEN_FLIGHTS
from tests.builders import (
    DIMENSIONS,
    make_archive_row,
    make_fact_row,
    make_dataframe,
    make_raw_row,
    read_rows,
    write_tables,
    make_zip_archive,
)
from tests.compare import assert_matches_sql, assert_same_rows


def crash_after(monkeypatch, method_name: str):
    """Patch a TableStore method to raise after it completes, simulating a job crash at that point."""
    original = getattr(TableStore, method_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(TableStore, method_name, call_then_raise)


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (streams.stream_raw_to_fact, model.RAW),
        (streams.stream_airline_dimension, model.RAW),
        (streams.stream_cancellation_alerts, model.RAW),
        (streams.stream_monthly_kpis, model.FACTS),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, stream, table
):
    rows = read_rows(awkward_dir, table)
    output_dir = str(tmp_path / "out")
    landing_dir = write_tables(tmp_path / "in", **DIMENSIONS, **{table: rows[::2]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after(patch, "publish")
        stream(spark, landing_dir, 1, output_dir)
    write_tables(tmp_path / "in", **{table: rows[1::2]})
    assert_matches_sql(
        stream(spark, landing_dir, 1, output_dir),
        get_reference_sql(stream),
        landing_dir,
    )


def test_written_but_unpublished_batch_is_recovered_on_restart(
    spark, tmp_path, monkeypatch
):
    landing_dir = write_tables(
        tmp_path / "in", fact_vuelo=[make_fact_row(1), make_fact_row(2)]
    )
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after(patch, "replace")
        streams.stream_monthly_kpis(spark, landing_dir, output_dir=output_dir)
    (kpis,) = streams.stream_monthly_kpis(
        spark, landing_dir, output_dir=output_dir
    ).collect()
    assert kpis.total_flights == 2


def test_archive_is_ingested_once_across_restarts(spark, tmp_path):
    for name in ("a.zip", "b.zip", "a.zip"):
        landing_dir = write_tables(
            tmp_path / "in",
            monthly_archives=[
                make_archive_row(name, make_zip_archive(("f.csv", "x\n")))
            ],
        )
        manifest_df = streams.stream_new_archives(
            spark, landing_dir, output_dir=str(tmp_path / "out")
        )
    assert_same_rows(
        manifest_df.collect(), [("a.zip", "ok", 1, 2, 1), ("b.zip", "ok", 1, 2, 1)]
    )


def test_alert_is_retracted_when_cancellation_rate_drops_below_threshold(
    spark, tmp_path
):
    def ingest_and_get_alerts(rows):
        landing_dir = write_tables(tmp_path / "in", raw_flights=rows)
        alerts_df = streams.stream_cancellation_alerts(
            spark, landing_dir, output_dir=str(tmp_path / "out")
        )
        return [(row.flights, row.cancellations) for row in alerts_df.collect()]

    assert ingest_and_get_alerts(
        [make_raw_row(1, cancelled=1.0), make_raw_row(2, cancelled=1.0)]
    ) == [(2, 2)]
    assert ingest_and_get_alerts(
        [make_raw_row(row_seq) for row_seq in range(1, 21)]
    ) == [(20, 2)]
    assert ingest_and_get_alerts([make_raw_row(21)]) == []


def test_rejected_rows_are_quarantined_with_reason(spark, tmp_path):
    rows_by_reason = {
        "bad_date": make_raw_row(1, flightdate="soon"),
        "out_of_range": make_raw_row(2, flightdate="2022-12-31"),
        "unknown_airline": make_raw_row(3, **{model.AIRLINE_CODE: "q1"}),
        "unknown_airport": make_raw_row(4, dest="NEW"),
        "bad_flag": make_raw_row(5, diverted=None),
    }
    landing_dir = write_tables(
        tmp_path / "in",
        **DIMENSIONS,
        raw_flights=[*rows_by_reason.values(), make_raw_row(6)]
    )
    assert (
        streams.stream_raw_to_fact(
            spark, landing_dir, output_dir=str(tmp_path / "out")
        ).count()
        == 1
    )
    rejected_df = (
        TableStore(spark, str(tmp_path / "out"))
        .read(REJECTED_FLIGHTS)
        .select("reason", "row_seq")
    )
    assert_same_rows(
        rejected_df.collect(),
        [(reason, row["row_seq"]) for reason, row in rows_by_reason.items()],
    )


def test_seen_flights_are_deduplicated_and_compacted_across_batches(spark, tmp_path):
    for batch in range(10):
        rows = [make_raw_row(key, cancelled=key % 2) for key in range(batch + 1)]
        landing_dir = write_tables(tmp_path / "in", raw_flights=rows)
    (alert,) = streams.stream_cancellation_alerts(
        spark, landing_dir, 1, str(tmp_path / "out")
    ).collect()
    store = TableStore(spark, str(tmp_path / "out"))
    assert (
        store.release,
        alert.flights,
        alert.cancellations,
        store.read(SEEN_FLIGHTS).count(),
    ) == (10, 10, 5, 10)
    assert len(store.folders(SEEN_FLIGHTS)) <= compaction.MAX_SMALL_APPENDS


def test_archive_stream_ingests_zip_files_from_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_SMALL_APPENDS", 1)
    (tmp_path / "in").mkdir()
    for name, content in [
        ("a.zip", make_zip_archive(("f.csv", "x\n"))),
        ("b.zip", b"a made-up error page"),
    ]:
        (tmp_path / "in" / name).write_bytes(content)
        manifest_df = streams.stream_new_archives(
            spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out")
        )
    assert_same_rows(
        manifest_df.collect(), [("a.zip", "ok", 1, 2, 1), ("b.zip", "failed", 0, 0, 0)]
    )
    assert len(manifest_df.inputFiles()) == 1


def test_streaming_from_warehouse_requires_append_only_writes(spark, tmp_path):
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))

    def write_and_count_flights(write_fn) -> int:
        write_fn(
            model.FACTS,
            with_month(make_dataframe(spark, model.FACTS, [make_fact_row(1)])),
            monthly=True,
        )
        warehouse.publish()
        kpis_df = streams.stream_monthly_kpis(
            spark, warehouse.root, output_dir=str(tmp_path / "out")
        )
        return kpis_df.first().total_flights

    assert [
        write_and_count_flights(warehouse.append),
        write_and_count_flights(warehouse.append),
    ] == [1, 2]
    with pytest.raises(VerificationError, match="afresh"):
        write_and_count_flights(warehouse.replace)
