"""Test that every query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from skymart.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_and_edge_case_tables(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITH_SQL.keys() - {"transform_csv_to_star"})
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, empty_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        empty_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "assign_flight_keys",
        "dashboard_filtered_kpis",
        "dashboard_filtered_sheets",
        "duplicate_flight_keys",
        "imputation_bias",
        "load_warehouse",
        "repair_warehouse_keys",
        "transform_csv_to_star",
        "upsert_airport_dimension",
    ],
)
def test_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        awkward_dir,
    )
