from __future__ import annotations

import os
from pathlib import Path

import pytest

from skymart.operators import relational
from skymart.session import build_session, setting
from skymart.sources.scratch import ScratchFolder
from skymart.sources.tables import SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Simulate large tables by making inputs exceed every size threshold and disabling partition coalescing."""
    monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(relational, "SPLIT_BYTES", -1)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        yield


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the intermediate tables written during the test."""
    plans, original_spill = [], ScratchFolder.spill

    def recording_spill(scratch, df, name=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_spill(scratch, df, name)

    monkeypatch.setattr(ScratchFolder, "spill", recording_spill)
    return plans
