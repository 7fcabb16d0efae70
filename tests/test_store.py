"""Test atomic table publishing and scratch storage for intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from skymart.errors import ConcurrentWriteError, MissingInputError
from skymart.sources import files
from skymart.sources.scratch import ScratchFolder, get_scratch_root
from skymart.sources.store import TableStore
from tests.compare import assert_same_rows

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def make_monthly_dataframe(spark, *rows):
    return spark.createDataFrame(list(rows), "flight_month date, value int").coalesce(1)


def test_writes_are_invisible_to_readers_until_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(3))
    store.notes["step"] = 1
    store.save_draft()
    with pytest.raises(MissingInputError):
        TableStore(spark, str(tmp_path)).read("numbers")

    restarted_store = TableStore(spark, str(tmp_path))
    assert restarted_store.resume_draft()
    restarted_store.publish()
    published_store = TableStore(spark, str(tmp_path))
    assert (
        published_store.read("numbers").count(),
        published_store.notes,
        published_store.resume_draft(),
    ) == (3, {"step": 1}, False)


def test_replace_months_preserves_other_partitions_and_superseded_files(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "values",
        make_monthly_dataframe(spark, (JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)),
        monthly=True,
    )
    store.publish()
    january_folder, *replaced_folders = store.folders("values")
    snapshot_df = store.read("values")

    store.replace_months(
        "values", make_monthly_dataframe(spark, (FEBRUARY, 20)), [FEBRUARY, MARCH]
    )
    store.append("values", make_monthly_dataframe(spark, (JANUARY, 10)), monthly=True)
    store.publish()
    assert_same_rows(
        store.read("values").collect(), [(JANUARY, 1), (JANUARY, 10), (FEBRUARY, 20)]
    )
    assert january_folder in store.folders("values")
    assert snapshot_df.count() == 3
    assert store.superseded_folders() == [
        f"{store.root}/values/{folder}" for folder in replaced_folders
    ]


def test_store_loads_latest_release(spark, tmp_path):
    for release_number in range(1, 25):
        store = TableStore(spark, str(tmp_path))
        assert store.release == store.notes.get("number", 0) == release_number - 1
        store.notes["number"] = release_number
        store.publish()


def test_conflicting_publish_raises_concurrent_write_error(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.notes["winner"] = "first"
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert TableStore(spark, str(tmp_path)).notes == {"winner": "first"}


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    file_names = [f"{index:02}.json" for index in range(20)]
    with ThreadPoolExecutor(8) as pool:
        for file_name in file_names:
            path = str(tmp_path / file_name)
            futures = {
                text: pool.submit(files.create_text, spark, path, text)
                for text in "abcdefgh"
            }
            rejected = {
                text
                for text, future in futures.items()
                if isinstance(future.exception(), FileExistsError)
            }
            assert futures.keys() - rejected == {files.read_text(spark, path)}
    assert files.list_names(spark, str(tmp_path)) == file_names


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "neighbour").write_text("stays")
    with ScratchFolder(spark) as scratch:
        assert scratch.spill(spark.range(2), "rows").count() == 2
        assert Path(scratch.folder).is_relative_to(checkpoint_dir)
    assert not Path(scratch.folder).exists() and (checkpoint_dir / "neighbour").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
