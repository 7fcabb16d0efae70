"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``, where they outlive any executor."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from skymart.errors import MissingInputError
from skymart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. If none is set, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="skymart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/skymart/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


class ScratchFolder:
    """A temporary folder for one job's intermediate tables, removed when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def spill(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, so that later passes scan only the columns they need."""
        path = f"{self.folder}/{name or uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        filesystem, hadoop_path = files.resolve_path(self.spark, self.folder)
        filesystem.delete(hadoop_path, True)


def spill(df: DataFrame) -> DataFrame:
    """Like ``ScratchFolder.spill``, but keep the files until application exit, for DataFrames returned to callers."""
    scratch = ScratchFolder(df.sparkSession)
    spilled_df = scratch.spill(df, "rows")
    filesystem, hadoop_path = files.resolve_path(scratch.spark, scratch.folder)
    filesystem.deleteOnExit(hadoop_path)
    return spilled_df
