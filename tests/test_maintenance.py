"""Tests for incremental warehouse updates: which data each job modifies and how reruns behave."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from skymart import model
from skymart.analytics.star import denormalise_flights
from skymart.model import Period
from skymart.plans import maintenance, restatements
from skymart.queries import airports
from skymart.queries import warehouse as queries
from skymart.sources.store import TableStore
from skymart.sources.tables import read_dimensions
from tests.builders import (
    DIMENSIONS,
    make_fact_row,
    make_dataframe,
    make_raw_row,
    read_rows,
    make_staged_row,
    write_tables,
)
from tests.compare import assert_same_rows

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def dimensions(spark):
    return {
        name: make_dataframe(spark, name, rows) for name, rows in DIMENSIONS.items()
    }


@pytest.fixture
def warehouse(spark, tmp_path, dimensions):
    facts_df = make_dataframe(
        spark, model.FACTS, [make_fact_row(3, FEBRUARY), make_fact_row(10, JANUARY)]
    )
    store = TableStore(spark, str(tmp_path))
    maintenance.bootstrap_warehouse(
        facts_df,
        dimensions | {model.DAYS: dimensions[model.DAYS].filter("tiempo_sk <= 40")},
        store,
    )
    return store


def collect_flight_keys_and_dates(store):
    return store.read(model.FACTS).select("flight_sk", "flight_date").collect()


def test_reload_month_overwrites_only_target_partition(spark, warehouse):
    february_folder = warehouse.folders(model.FACTS)[1]
    rows = [
        make_staged_row(JANUARY),
        make_staged_row(JANUARY),
        make_staged_row(JANUARY, diverted=None),
        make_staged_row(FEBRUARY),
    ]
    for first_key in (11, 13):
        report = maintenance.reload_month(
            make_dataframe(spark, model.STAGED, rows), warehouse, JANUARY
        )
        assert report == maintenance.ChangeReport(2, 1)
        assert_same_rows(
            collect_flight_keys_and_dates(warehouse),
            [(3, FEBRUARY), (first_key, JANUARY), (first_key + 1, JANUARY)],
        )
        assert warehouse.read("rejected_fact_vuelo_2023_01").count() == 1
    maintenance.reload_month(
        make_dataframe(spark, model.STAGED, []), warehouse, JANUARY
    )
    assert warehouse.folders(model.FACTS) == [february_folder]


def test_append_delivery_extends_dimensions_and_skips_loaded_files(spark, warehouse):
    new_dimension_values = {
        model.AIRLINE_CODE: "N1",
        model.AIRLINE_NAME: None,
        "dest": "NEW",
        "flightdate": "2024-06-01",
    }
    delivery = [
        make_raw_row(1),
        make_raw_row(2, **new_dimension_values),
        make_raw_row(3, origin=""),
    ]
    assert maintenance.append_delivery(
        make_dataframe(spark, model.RAW, delivery), warehouse
    ) == maintenance.ChangeReport(2, 1)
    delivery.append(make_raw_row(4, source_file="later_2023_2.csv"))
    assert maintenance.append_delivery(
        make_dataframe(spark, model.RAW, delivery), warehouse
    ) == maintenance.ChangeReport(1, 0)

    flights_df = denormalise_flights(
        warehouse.read(model.FACTS), read_dimensions(warehouse)
    )
    assert_same_rows(
        flights_df.select("flight_sk", "nombre_aerolinea", "destino").collect(),
        [*((key, "Quill Air", "ZBB") for key in (3, 10, 11, 13)), (12, "N1", "NEW")],
    )
    new_keys = (
        warehouse.read(model.FACTS)
        .filter("flight_sk = 12")
        .select(*model.KEY_COLUMNS)
        .first()
    )
    assert tuple(new_keys) == (41, 8, 1, 10)
    rejected_df = warehouse.read(maintenance.REJECTED_DELIVERIES).select(
        "row_seq", "reasons"
    )
    assert_same_rows(rejected_df.collect(), [(3, ["length"])])


@pytest.mark.parametrize(
    ("upsert", "settled"),
    [
        (queries.upsert_airline_dimension, "unchanged"),
        (queries.upsert_airport_dimension, "kept"),
    ],
)
def test_dimension_upsert_is_idempotent(spark, awkward_dir, tmp_path, upsert, settled):
    first_run_rows = upsert(spark, awkward_dir, str(tmp_path)).collect()
    assert "inserted" in {row.action for row in first_run_rows}
    assert_same_rows(
        upsert(spark, awkward_dir, str(tmp_path)).collect(),
        [(*row[:-1], settled) for row in first_run_rows],
    )


def test_restated_flights_are_independent_of_delivery_order(spark, tmp_path):
    same_flight = {model.FLIGHT_NUMBER: "7"}
    deliveries = {
        "correction": [
            make_raw_row(
                1, **same_flight, delivered_at=datetime(2023, 9, 1), arrdelay=None
            )
        ],
        "original": [make_raw_row(2, **same_flight), make_raw_row(3, origin=None)],
        "other month": [make_raw_row(4, flightdate="2023-02-01")],
    }
    store = TableStore(spark, str(tmp_path))
    for name in ("other month", "correction", "original", "correction"):
        restatements.merge_delivery(
            make_dataframe(spark, model.RAW, deliveries[name]), store
        )
        if name == "other month":
            february_folder = store.folders(restatements.CURRENT_FLIGHTS)[0]
    current_df = store.read(restatements.CURRENT_FLIGHTS).select(
        "row_seq", "arrdelay", "versions"
    )
    assert_same_rows(current_df.collect(), [(1, None, 2), (4, 1.0, 1)])
    assert february_folder in store.folders(restatements.CURRENT_FLIGHTS)
    assert_same_rows(
        store.read(restatements.UNIDENTIFIED).select("row_seq", "reason").collect(),
        [(3, "null_in_key")],
    )


def test_partitioning_preserves_rows_and_sorts_each_file(spark, awkward_dir, tmp_path):
    queries.partition_fact_by_month(spark, awkward_dir, output_dir=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    out_of_range_rows = store.read(maintenance.OUT_OF_RANGE_FACTS).collect()
    assert out_of_range_rows and all(
        row.flight_date.year not in (2023, 2024) for row in out_of_range_rows
    )
    stored_rows = store.read(model.FACTS).drop(model.MONTH_COLUMN).collect()
    assert_same_rows(
        stored_rows + out_of_range_rows,
        (row.values() for row in read_rows(awkward_dir, model.FACTS)),
    )
    for path in (tmp_path / model.FACTS).rglob("*.parquet"):
        sort_keys = [
            (row["flight_date"], row["aerolinea_sk"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_incremental_upsert_counts_only_new_source_rows(spark, tmp_path):
    for rows in (
        [make_raw_row(1), make_raw_row(-2)],
        [make_raw_row(3), make_raw_row(65, **{model.FLIGHT_NUMBER: "1"})],
    ):
        landing_dir = write_tables(tmp_path / "in", raw_flights=rows)
        current_df = queries.upsert_restated_flights(
            spark, landing_dir, output_dir=str(tmp_path / "out")
        )
    assert dict(current_df.select("row_seq", "versions").collect()) == {
        65: 2,
        -2: 1,
        3: 1,
    }


def test_fully_rejected_file_can_be_reprocessed(spark, warehouse):
    delivery_df = make_dataframe(
        spark, model.RAW, [make_raw_row(1, flightdate="2025-03-01")]
    )
    for _ in range(2):
        assert maintenance.append_delivery(
            delivery_df, warehouse
        ) == maintenance.ChangeReport(0, 1)
    assert warehouse.read(maintenance.REJECTED_DELIVERIES).count() == 1
    assert maintenance.append_delivery(
        delivery_df, warehouse, queries.THROUGH_2025
    ) == maintenance.ChangeReport(1, 0)
    assert warehouse.read(maintenance.REJECTED_DELIVERIES).isEmpty()


def test_quarantine_retry_loads_each_recovered_row_once(spark, warehouse):
    delivery_df = make_dataframe(
        spark,
        model.RAW,
        [
            make_raw_row(1, dest="NEW"),
            make_raw_row(2, flightdate="2023-02-02", cancelled=2.0),
        ],
    )
    maintenance.append_delivery(
        delivery_df, warehouse, Period.month_of(JANUARY), admit_unknown_codes=False
    )
    assert maintenance.retry_quarantined(warehouse) == maintenance.ChangeReport(1, 1)
    assert maintenance.retry_quarantined(warehouse) == maintenance.ChangeReport(0, 1)
    assert maintenance.append_delivery(
        delivery_df, warehouse
    ) == maintenance.ChangeReport(0, 0)
    assert warehouse.read(maintenance.FACT_SOURCES).collect() == [
        (11, "flights_2023_1.csv", 1, "unknown_code")
    ]
    rejected_df = warehouse.read(maintenance.REJECTED_DELIVERIES).select(
        "row_seq", "first_reason", "reason"
    )
    assert rejected_df.collect() == [(2, "date_range", "bad_value")]


def test_cancellation_ranking_stays_current_without_scanning_facts(spark, warehouse):
    def get_verified_ranking() -> dict[str, int]:
        ranking_df = queries.top_cancellation_origins_from_summary(
            spark, warehouse.root
        )
        assert (
            ranking_df.collect()
            == airports.top_cancellation_origins(spark, warehouse.root).collect()
        )
        assert all(
            f"{warehouse.root[5:]}/" in path and model.FACTS not in path
            for path in ranking_df.inputFiles()
        )
        return {row.iata_code: row.cancellations for row in ranking_df.collect()}

    assert get_verified_ranking() == {}
    maintenance.reload_month(
        make_dataframe(spark, model.STAGED, [make_staged_row(cancelled=1)] * 3),
        warehouse,
        JANUARY,
    )
    assert get_verified_ranking() == {"ZAA": 3}
    delivery = [
        make_raw_row(1, cancelled=1.0),
        make_raw_row(2, cancelled=1.0, origin="ZCC", flightdate="2023-02-02"),
    ]
    maintenance.append_delivery(make_dataframe(spark, model.RAW, delivery), warehouse)
    assert get_verified_ranking() == {"ZAA": 4, "ZCC": 1}
    maintenance.reload_month(
        make_dataframe(spark, model.STAGED, []), warehouse, JANUARY
    )
    assert get_verified_ranking() == {"ZCC": 1}


def test_summary_for_plain_folder_is_recomputed_only_when_source_changes(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    landing_dir = write_tables(tmp_path / "in", **DIMENSIONS)
    for key in (1, 2):
        write_tables(tmp_path / "in", fact_vuelo=[make_fact_row(key, cancelled=1)])
        for _ in range(2):
            assert (
                queries.top_cancellation_origins_from_summary(
                    spark, landing_dir, 1, output_dir
                )
                .first()
                .cancellations
                == key
            )
    assert TableStore(spark, output_dir).release == 2
