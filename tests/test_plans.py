"""Test query plan properties that matter at scale: pruning, predicate pushdown, shuffles and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skymart import model
from skymart.operators import relational
from skymart.operators.months import cluster_by_month, find_skewed_months
from skymart.operators.numbering import number_rows
from skymart.operators.relational import lookup_join, with_group_totals
from skymart.plans.maintenance import bootstrap_warehouse
from skymart.queries import airports, dashboard, delays, raw_flights, source_files
from skymart.queries.catalog import get_reference_sql
from skymart.session import setting
from skymart.sources.store import TableStore
from skymart.sources.tables import TableFolder, read_dimensions
from skymart.sources.views import register_views
from tests.builders import DIMENSIONS, make_fact_row, make_dataframe
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def warehouse_dir(spark, sample_dir, tmp_path_factory):
    tables = TableFolder(spark, sample_dir)
    warehouse_path = str(tmp_path_factory.mktemp("warehouse"))
    bootstrap_warehouse(
        tables.read(model.FACTS),
        read_dimensions(tables),
        TableStore(spark, warehouse_path),
    )
    return warehouse_path


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_fact_scan(df):
    """Return the plan's fact table scan, failing unless there is exactly one."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    (scan,) = [
        scan for scan in scans if model.MONTH_COLUMN in scan.schema().fieldNames()
    ]
    return scan


def get_shuffled_columns(df) -> set[str]:
    """Return the names of all columns that pass through a shuffle in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


def get_partition_sizes(df) -> list[int]:
    return [
        row[1]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.mark.parametrize(
    ("query", "months"),
    [
        (delays.avg_delay_by_airline_key, 24),
        (delays.avg_delay_by_airline_key_in_quarter, 3),
        (delays.avg_delay_by_airline_in_quarter, 3),
        (delays.daily_airline_delay, 3),
        (delays.drilldown_day_airline, 1),
        (dashboard.dashboard_selected_kpis, 1),
        (dashboard.dashboard_request_sheets, 3),
        (dashboard.dashboard_refresh, 24),
        (airports.airport_role_summary, 24),
    ],
)
def test_fact_table_is_scanned_once_with_partition_pruning(
    spark, warehouse_dir, sample_dir, query, months
):
    result_df = query(spark, warehouse_dir)
    assert get_fact_scan(result_df).selectedPartitions().partitionCount() == months
    assert_matches_sql(result_df, get_reference_sql(query), sample_dir)


def test_view_queries_prune_partitions_outside_date_range(spark, tmp_path):
    days = [date(2023, 1, 31), date(2023, 2, 1), date(2023, 2, 28), date(2023, 3, 31)]
    facts_df = make_dataframe(
        spark, model.FACTS, [make_fact_row(key, day) for key, day in enumerate(days)]
    )
    warehouse = TableStore(spark, str(tmp_path))
    bootstrap_warehouse(
        facts_df,
        {name: make_dataframe(spark, name, rows) for name, rows in DIMENSIONS.items()},
        warehouse,
    )
    register_views(warehouse)
    assert spark.sql("SELECT * FROM fact_vuelo").count() == 4

    # Corrupt the partitions that should be pruned, so the query fails if it reads them.
    for path in tmp_path.glob("fact_vuelo/*/flight_month=2023-0[13]-01/*.parquet"):
        path.write_bytes(b"not Parquet")
    february_sql = """
        SELECT a.nombre_aerolinea, count(*) FROM dw.fact_vuelo f JOIN dw.dim_aerolinea a USING (aerolinea_sk)
        WHERE f.flight_date BETWEEN '2023-02-01' AND '2023-02-28' GROUP BY 1
    """
    assert spark.sql(february_sql).collect() == [("Quill Air", 2)]


def test_scans_prune_columns_and_push_down_filters(spark, warehouse_dir):
    ranking_scan = get_fact_scan(delays.top_airlines_by_delay(spark, warehouse_dir))
    assert list(ranking_scan.requiredSchema().fieldNames()) == [
        "aerolinea_sk",
        "arr_delay",
    ]
    drill_down_scan = get_fact_scan(
        delays.drilldown_day_airline(spark, warehouse_dir, date(2023, 5, 2), 3)
    )
    assert "EqualTo(aerolinea_sk,3)" in drill_down_scan.metadata().apply(
        "PushedFilters"
    )
    cancellations_scan = get_fact_scan(
        airports.top_cancellation_origins(spark, warehouse_dir)
    )
    assert "EqualTo(cancelled,1)" in cancellations_scan.metadata().apply(
        "PushedFilters"
    )


def test_key_lookup_broadcasts_small_dimensions_and_parses_each_date_once(
    spark, sample_dir
):
    plan = get_executed_plan(raw_flights.fact_key_lookup(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 4
    assert plan.count("try_cast") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_lookup_join_salts_skewed_key_when_lookup_is_too_large_to_broadcast(
    spark, nothing_is_small
):
    df = spark.range(0, 16_000, 1, 16).selectExpr("id", "id div 20000 AS key")
    joined_df = lookup_join(
        df, spark.range(3).selectExpr("id AS key", "'found' AS label"), ["key"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    partition_sizes = get_partition_sizes(joined_df)
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 16_000 / 3


def test_only_skewed_month_is_salted_across_files(spark):
    month = "IF(id % 3 = 0, 5, int(id % 23))"
    facts_df = spark.range(0, 600_000, 1, 16).selectExpr(
        f"add_months(DATE '2023-01-01', {month}) AS flight_date"
    )
    skewed_months = find_skewed_months(facts_df)
    assert skewed_months == [date(2023, 6, 1)]
    clustered_df = cluster_by_month(facts_df, hot=skewed_months)
    file_counts_df = (
        clustered_df.select(model.MONTH_COLUMN, spark_partition_id())
        .distinct()
        .groupBy(model.MONTH_COLUMN)
        .count()
    )
    assert [
        month for month, count in file_counts_df.collect() if count > 1
    ] == skewed_months
    assert max(get_partition_sizes(clustered_df)) < 600_000 / 3


def test_oversized_month_is_split_without_salting(spark, nothing_is_small):
    facts_df = spark.range(0, 16_000, 1, 16).selectExpr(
        "id", "date_add(DATE '2023-01-01', int(id % 28)) AS flight_date"
    )
    assert max(get_partition_sizes(cluster_by_month(facts_df, "id"))) <= 16_000 / 4


def test_row_numbering_is_distributed_across_tasks(spark, nothing_is_small):
    df = spark.range(10_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS group")
    numbered_df = number_rows(df, "number", ["group", "id"], after=100)
    expected = sorted((row.group, row.id) for row in df.collect())
    assert sorted(
        (row.number, (row.group, row.id)) for row in numbered_df.collect()
    ) == list(enumerate(expected, 101))
    assert len(numbered_df.inputFiles()) > 4


def test_request_filters_and_quarter_selection_are_pushed_down(spark, warehouse_dir):
    store = TableStore(spark, warehouse_dir)
    airline = store.read(model.AIRLINES).first()
    origin = store.read(model.AIRPORTS).first()
    sheets_df = dashboard.dashboard_request_sheets(
        spark,
        warehouse_dir,
        airline_code=airline.iata_code,
        origin_code=origin.iata_code,
    )
    causes_df = dashboard.delay_causes_avg_by_quarter(spark, warehouse_dir, [(2024, 2)])
    pushed_filters = get_fact_scan(sheets_df).metadata().apply("PushedFilters")
    assert (
        f"EqualTo(aerolinea_sk,{airline[0]})" in pushed_filters
        and f"EqualTo(origen_sk,{origin[0]})" in pushed_filters
    )
    assert "In(tiempo_sk" in get_fact_scan(causes_df).metadata().apply("PushedFilters")


def test_shuffles_exclude_full_raw_rows_and_split_fields(
    spark, awkward_dir, nothing_is_small
):
    duplicate_check_columns = get_shuffled_columns(
        raw_flights.duplicate_flight_keys(spark, awkward_dir)
    )
    assert "version" in duplicate_check_columns and not duplicate_check_columns & {
        "arrdelay",
        "origincityname",
        "tail_number",
    }
    profile_columns = get_shuffled_columns(
        source_files.profile_quality_issues(spark, awkward_dir)
    )
    assert "line_text" in profile_columns and not profile_columns & {"fields", "pieces"}


def test_salt_bucket_count_scales_with_input_size(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "20000"):
        bucket_counts = [
            relational.estimate_salt_buckets(spark.range(row_count))
            for row_count in (10, 2**34, 2**44)
        ]
    assert bucket_counts == [relational.MIN_SALTS, 1024, 20_000]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_group_totals_distribute_skewed_key_across_partitions(
    spark, nothing_is_small, hot_key
):
    df = spark.range(0, 16_000, 1, 16).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, -id) AS key"
    )
    totals_df = with_group_totals(df, ["key"], size=F.count("*"))
    assert dict(totals_df.groupBy("size").count().collect()) == {1: 8000, 8000: 8000}
    assert max(get_partition_sizes(totals_df)) < 2000


def test_lookup_join_salts_only_skewed_keys_when_both_sides_are_large(
    spark, nothing_is_small
):
    df = spark.range(0, 16_000, 1, 16).selectExpr("IF(id % 2 = 0, 7, id) AS key")
    joined_df = lookup_join(
        df,
        spark.range(15_000).selectExpr("id AS key", "xxhash64(id) AS label"),
        ["key"],
        "left",
    )
    assert joined_df.selectExpr(
        "count(*)", "count_if(label = xxhash64(key))"
    ).first() == (16_000, 15_500)
    assert (
        joined_df.columns == ["key", "label"]
        and max(get_partition_sizes(joined_df)) <= 16_000 / 3
    )


def test_outlier_date_does_not_inflate_view_calendar(spark, tmp_path):
    facts_df = make_dataframe(
        spark, model.FACTS, [make_fact_row(1), make_fact_row(2, date(9999, 12, 31))]
    )
    warehouse = TableStore(spark, str(tmp_path))
    bootstrap_warehouse(
        facts_df,
        {name: make_dataframe(spark, name, rows) for name, rows in DIMENSIONS.items()},
        warehouse,
    )
    register_views(warehouse)
    flights_df = spark.sql("SELECT flight_sk FROM fact_vuelo")
    assert sorted(flights_df.collect()) == [(1,), (2,)]
    assert "rowCount=62" in spark._jvm.PythonSQLUtils.explainString(
        flights_df._jdf.queryExecution(), "formatted"
    )
