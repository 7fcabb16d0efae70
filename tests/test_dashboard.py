"""Tests for dashboard queries with non-default trend chart selections."""

import re
from datetime import date

import pytest

from skymart.model import Period
from skymart.operators import relational
from skymart.queries import dashboard
from tests.builders import DIMENSIONS, make_fact_row, write_tables
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    facts = [
        make_fact_row(1, date(2023, 1, 5), arr_delay=20, nas_delay=20),
        make_fact_row(2, date(2024, 2, 5), arr_delay=40, nas_delay=10),
        make_fact_row(
            3, date(2024, 7, 5), arr_delay=0, nas_delay=0, cancelled=1, aerolinea_sk=2
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("dashboard"), fact_vuelo=facts, **DIMENSIONS
    )


def collect_sheets(spark, data_dir, selected_months) -> dict[str, dict]:
    sheets = {}
    for sheet, item, value in dashboard.dashboard_refresh(
        spark, data_dir, selected_months
    ).collect():
        sheets.setdefault(sheet, {})[item] = value
    return sheets


def test_no_selection_includes_all_flights_and_groups_causes_by_quarter(spark, folder):
    sheets = collect_sheets(spark, folder, None)
    assert sheets["kpi"] == pytest.approx(
        {"total_flights": 3, "avg_arr_delay": 20, "pct_cancelled": 100 / 3}
    )
    assert sheets["airline"] == {"Quill Air": 30, "Árbol Aéreo": 0}
    assert (sheets["causes"]["Q1 nas_delay"], sheets["causes"]["Q3 nas_delay"]) == (
        15,
        0,
    )


def test_selection_filters_every_sheet_except_trend(spark, folder):
    sheets = collect_sheets(spark, folder, [(2023, 1), (2024, 2), (2023, 1)])
    assert sheets["trend"] == {"2023-01": 20, "2024-02": 40, "2024-07": 0}
    assert (
        sheets["kpi"]["total_flights"],
        sheets["airline"],
        sheets["causes"]["nas_delay"],
    ) == (2, {"Quill Air": 30}, 15)


def test_selection_without_flights_still_returns_kpi_and_cause_items(spark, folder):
    sheets = collect_sheets(spark, folder, [(2023, 11)])
    assert sheets["kpi"] == {
        "total_flights": 0,
        "avg_arr_delay": None,
        "pct_cancelled": None,
    }
    assert list(sheets["causes"].values()) == [None] * 4 and "airline" not in sheets


def test_single_sheet_queries_apply_selection(spark, folder):
    averages_df = dashboard.delay_causes_avg_by_quarter(
        spark, folder, [(2024, 2)]
    ).filter("cause = 'nas_delay'")
    assert averages_df.collect() == [(1, "nas_delay", 3, 10)]
    shares_df = dashboard.delay_causes_share_by_quarter(spark, folder, [(2024, 7)])
    assert {
        (row.trimestre, row.total_minutes, row.share) for row in shares_df.collect()
    } == {(3, 0, None)}


def test_sheets_match_hand_computed_values_with_all_filters(spark, tmp_path):
    start_date = date(2023, 3, 31)
    end_date = date(2023, 4, 2)
    facts = [
        make_fact_row(1, start_date, arr_delay=8),
        make_fact_row(2, end_date, arr_delay=-0.01, nas_delay=3),
        make_fact_row(3, end_date, arr_delay=15.01, nas_delay=None, cancelled=1),
        make_fact_row(4, end_date, arr_delay=None, nas_delay=6),
        *(make_fact_row(5, date(2023, 3, 30)), make_fact_row(6, date(2023, 4, 3))),
        *(
            make_fact_row(7, end_date, aerolinea_sk=3),
            make_fact_row(8, end_date, origen_sk=2),
        ),
    ]
    request = {
        "date_from": start_date,
        "date_to": end_date,
        "airline_code": "Q1",
        "origin_code": "ZAA",
    }
    requests = [
        request | {"filter_id": 1, "selected_months": [{"anio": 2023, "mes": 4}] * 2}
    ]
    data_dir = write_tables(
        tmp_path, fact_vuelo=facts, dashboard_filters=requests, **DIMENSIONS
    )
    expected = [
        *(("trend", "2023-03", 1, 8.0, None), ("trend", "2023-04", 3, 7.5, None)),
        ("airline", "Quill Air", 3, 7.5, 1),
        ("causes", "Q2 nas_delay", 3, 4.5, None),
        *(
            ("causes", f"Q2 {cause}_delay", 3, None, None)
            for cause in ("carrier", "late_aircraft", "weather")
        ),
        *(("histogram", "-15", 1, 50.0, None), ("histogram", "15", 1, 50.0, None)),
    ]
    assert_same_rows(
        dashboard.dashboard_filtered_sheets(spark, data_dir)
        .drop("filter_id")
        .collect(),
        expected,
    )
    single_request_df = dashboard.dashboard_request_sheets(
        spark, data_dir, Period(start_date, end_date), "Q1", "ZAA", [(2023, 4)]
    )
    assert_same_rows(single_request_df.collect(), expected)
    assert dashboard.dashboard_request_sheets(
        spark, data_dir, Period(start_date, end_date), "q1"
    ).isEmpty()


def test_aggregates_are_shuffled_before_fan_out_and_not_broadcast(
    spark, sample_dir, stored_plans
):
    plan = (
        dashboard.dashboard_filtered_sheets(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffle_keys = " ".join(
        re.findall(r"Exchange hashpartitioning\(.*", "\n".join([*stored_plans, plan]))
    )
    assert not re.search(r"\b(label|sheet|bar)#", shuffle_keys)
    assert shuffle_keys.count("filter_id#") == 1
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize("crowded", [False, True], ids=["even", "crowded"])
def test_edge_case_and_duplicate_requests_match_sql_with_and_without_skew(
    spark, tmp_path, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(relational, "TINY_BYTES", 0)
    facts = [
        *[make_fact_row(1, date(2023, 1, 5), arr_delay=20, nas_delay=20)] * 2,
        make_fact_row(2, date(2023, 1, 31), arr_delay=None, aerolinea_sk=2),
        make_fact_row(
            3, date(2023, 2, 1), arr_delay=-7.5, aerolinea_sk=99, origen_sk=99
        ),
        make_fact_row(
            4, date(2024, 2, 29), arr_delay=99999.99, aerolinea_sk=3, origen_sk=2
        ),
    ]
    requests = [
        *[{"filter_id": 1, "airline_code": "Q1"}] * 2,
        {"filter_id": 1, "origin_code": "ZAA", "date_to": date(2023, 1, 30)},
        {
            "filter_id": 2,
            "selected_months": [
                {"anio": 2023, "mes": 2},
                {"anio": 2023, "mes": None},
                None,
            ],
        },
        {"filter_id": 3, "date_from": date(2023, 1, 31), "date_to": date(2023, 1, 5)},
        {"filter_id": 4, "airline_code": ""},
        {"filter_id": None, "date_from": date(2023, 1, 31), "selected_months": []},
        *(
            {"filter_id": filter_id, "airline_code": "Q2"}
            for filter_id in range(10, 210)
        ),
    ]
    data_dir = write_tables(
        tmp_path, fact_vuelo=facts, dashboard_filters=requests, **DIMENSIONS
    )
    result_df = dashboard.dashboard_filtered_sheets(spark, data_dir)
    assert (
        "BroadcastExchange" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == crowded
    assert_matches_sql(result_df, dashboard.DASHBOARD_FILTERED_SHEETS_SQL, data_dir)
