"""Tests that small-file compaction preserves rows, rewrites only fragmented partitions and fails safely."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from skymart import model
from skymart.errors import VerificationError
from skymart.operators.months import with_month
from skymart.plans.compaction import compact_facts, get_partition_file_stats
from skymart.sources.store import TableStore
from tests.builders import make_fact_row, make_dataframe
from tests.compare import assert_same_rows

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def scattered(spark, tmp_path):
    """Return a store with twelve files in the January partition and one in February."""
    store = TableStore(spark, str(tmp_path))
    january_rows = [
        make_fact_row(key, date(2023, 1, 1 + key * 7 % 31), aerolinea_sk=key % 3)
        for key in range(240)
    ]
    for rows, num_files in [
        (january_rows[::2], 6),
        (january_rows[1::2], 6),
        ([make_fact_row(999, FEBRUARY)], 1),
    ]:
        store.append(
            model.FACTS,
            with_month(make_dataframe(spark, model.FACTS, rows)).repartition(num_files),
            monthly=True,
        )
    store.publish()
    return store


@pytest.mark.parametrize("target", [128 << 20, 11_000])
def test_compaction_rewrites_and_sorts_only_fragmented_partitions(
    spark, scattered, tmp_path, target
):
    expected_rows = scattered.read(model.FACTS).collect()
    february_folders = scattered.folders(model.FACTS, [FEBRUARY])
    before = get_partition_file_stats(scattered, model.FACTS)[JANUARY]
    target = max(target, before.size // 4)
    assert before.files == 12 and compact_facts(scattered, target) == [JANUARY]

    store = TableStore(spark, scattered.root)
    assert_same_rows(store.read(model.FACTS).collect(), expected_rows)
    after = get_partition_file_stats(store, model.FACTS)[JANUARY]
    assert (
        after.files <= math.ceil(2 * after.size / target)
        and store.folders(model.FACTS, [FEBRUARY]) == february_folders
    )
    paths = sorted(
        (tmp_path / model.FACTS / store.folders(model.FACTS, [JANUARY])[0]).glob(
            "*.parquet"
        )
    )
    written_rows = [
        row for path in paths for row in pq.ParquetFile(path).read().to_pylist()
    ]
    sort_keys = [(row["flight_date"], row["aerolinea_sk"]) for row in written_rows]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 240
    assert compact_facts(store, target) == [] and store.release == scattered.release


def test_compaction_is_not_published_when_rows_are_lost(spark, scattered, monkeypatch):
    folders = scattered.folders(model.FACTS)
    original_replace = scattered.replace_folders
    monkeypatch.setattr(
        scattered,
        "replace_folders",
        lambda table, df, old: original_replace(table, df.limit(239), old),
    )
    with pytest.raises(VerificationError):
        compact_facts(scattered)
    assert TableStore(spark, scattered.root).folders(model.FACTS) == folders
