"""Readers for the corpus tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skymart.operators import relational


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is a single small file that Spark would process in one task."""
    texts = read_corpus_table(spark, data_dir, name)
    is_single_split = (
        relational.estimate_input_bytes(texts) < relational.SPLIT_BYTES
        and len(texts.inputFiles()) == 1
    )
    return relational.repartition_for_parallelism(texts) if is_single_split else texts


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``, using a CRC32 of ``doc_id`` so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
