"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the directory containing the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skymart.llm import (
    decontamination,
    jaccard_join,
    mixing,
    ordinal_quality,
    quality_rules,
)
from skymart.llm.parity_sketch import Similarity
from skymart.llm.queries import GOOD_QUALITY, plan_balanced_mix
from skymart.llm.tables import read_corpus_table, read_texts
from skymart.sources.scratch import ScratchFolder, spill


def keep_well_rated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and keep documents more likely than not to be rated good."""
    model = ordinal_quality.fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return ordinal_quality.select_by_quality(docs, model, GOOD_QUALITY)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that are too short, repetitive or lose too much text."""
    return quality_rules.apply_quality_rules(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(
        docs, Similarity(shingle_words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any text window from a benchmark item."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; ``epoch`` numbers the copies of a document."""
    return mixing.apply_mix(docs, plan_balanced_mix(mixing.measure_documents(docs)))


STAGES = [
    ("quality_classifier", keep_well_rated),
    ("quality_rules", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in the shared scratch directory."""
    docs = read_texts(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchFolder(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.spill(stage(spark, docs, sf_dir), name)
        return spill(final_stage(spark, docs, sf_dir))
