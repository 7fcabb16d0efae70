"""Tests that sketches and samples are deterministic and stay within their error bounds."""

import math

import pytest

from skymart import model
from skymart.analytics.estimates import estimate_distinct_counts
from skymart.operators.sampling import first_rows_per_group, stratified_sample
from skymart.queries import estimates
from skymart.queries.catalog import all_queries, get_reference_sql
from skymart.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql

EXACT_DISTINCT_COUNTS_SQL = """
SELECT source_file, count(*) AS row_count, count(DISTINCT tail_number) AS aircraft,
       count(DISTINCT origin || chr(0) || dest) AS routes,
       count(DISTINCT flightdate || chr(0) || iata_code_marketing_airline || chr(0)
                      || flight_number_marketing_airline || chr(0) || origin) AS flights
FROM raw_flights GROUP BY ROLLUP (source_file)
"""


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    raw_df = read_table(spark, data_dir, model.RAW)
    estimates_by_file = {
        row.source_file: row for row in estimate_distinct_counts(raw_df).collect()
    }
    exact_rows = run_sql(EXACT_DISTINCT_COUNTS_SQL, data_dir).to_pylist()
    assert len(estimates_by_file) == len(exact_rows)
    for exact_row in exact_rows:
        source_file, row_count, *distinct_counts = exact_row.values()
        assert estimates_by_file[source_file].row_count == row_count
        assert list(estimates_by_file[source_file][2:]) == pytest.approx(
            distinct_counts, rel=0.05
        )
    recomputed_df = estimate_distinct_counts(raw_df.union(raw_df).repartition(5)).drop(
        "row_count"
    )
    assert_same_rows(
        recomputed_df.collect(),
        [(source_file, *row[2:]) for source_file, row in estimates_by_file.items()],
    )


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    exact_rows = run_sql(EXACT_DISTINCT_COUNTS_SQL, awkward_dir).to_pylist()
    assert_same_rows(
        estimates.approx_distinct_counts(spark, awkward_dir).collect(),
        (row.values() for row in exact_rows),
    )


def test_stratified_sample_is_independent_of_partitioning_and_margin(spark):
    df = spark.range(3000).selectExpr("id", "id % 30 AS stratum")
    sampled_rows = stratified_sample(df, "stratum", "id", 2, seed=1).collect()
    assert len(sampled_rows) == 60
    assert_same_rows(
        stratified_sample(
            df.repartition(3), "stratum", "id", 2, seed=1, margin=0
        ).collect(),
        sampled_rows,
    )


def test_first_rows_per_group_handles_dense_sparse_and_small_groups(spark):
    sequences = {
        "dense": range(-100, 400),
        "sparse": range(0, 10**9, 10**7),
        "short": range(2),
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in sequences.items() for value in values],
        "name string, at long",
    )
    expected = [
        (name, value, rank)
        for name, values in sequences.items()
        for rank, value in enumerate(values[:5], 1)
    ]
    assert_same_rows(
        first_rows_per_group(df, "name", "at", 5, "place").collect(), expected
    )


@pytest.mark.parametrize(
    "name",
    [name for name, query in all_queries().items() if not get_reference_sql(query)],
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"extract_month_coverage": 24, "profile_random_sample": 38}
    assert all_queries()[name](spark, empty_dir).count() == fixed_row_counts.get(
        name, 0
    )
