"""Tests for publishing to a database. Derby runs embedded in the Spark process, so no server is needed."""

from datetime import date

import pytest

from skymart import model
from skymart.plans.maintenance import bootstrap_warehouse
from skymart.sources.database import Database
from skymart.sources.store import TableStore
from tests.builders import DIMENSIONS, make_fact_row, make_dataframe


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    facts_df = make_dataframe(
        spark,
        model.FACTS,
        [make_fact_row(1, arr_delay=-0.5), make_fact_row(2, cancellation_code="B")],
    )
    bootstrap_warehouse(
        facts_df,
        {name: make_dataframe(spark, name, rows) for name, rows in DIMENSIONS.items()},
        store,
    )
    return store


def test_postgres_ddl_has_monthly_partitions_and_partial_index():
    database = Database("jdbc:postgresql:made_up", schema="flights")
    statements = database.table_statements([date(2023, 11, 1), date(2023, 12, 1)])
    assert statements[3].endswith("PARTITION BY RANGE (flight_date)")
    assert statements[-1] == (
        "CREATE TABLE flights.fact_vuelo_2023_12 PARTITION OF flights.fact_vuelo"
        " FOR VALUES FROM ('2023-12-01') TO ('2024-01-01')"
    )
    assert database.key_statements()[-1].endswith("(origen_sk) WHERE cancelled = 1")
    assert "made_up" not in repr(database)
