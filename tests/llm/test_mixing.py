"""Tests for source mixing: hash thresholds against a sort-based reference, and hand-computed targets."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from skymart.llm import mixing, queries
from tests.llm.corpus import (
    read_rows_by_doc_id,
    make_dataframe,
    add_conflicting_columns,
    words_of,
)


def test_excess_budget_is_redistributed_until_no_cap_is_exceeded():
    totals = {"b": 10, None: 1000, "a": 1000, "É": 100, "z": 0, "unweighted": 5}
    weights = mixing.assign_cyclic_weights(["b", None, "a", "É", "z"])
    assert weights == {"a": 1, "b": 2, "z": 3, "É": 1, None: 2}
    targets = {"b": 30, "z": 0, "É": 300, "a": 400, None: 800, "unweighted": 0}
    assert mixing.allocate_budget(totals, weights, 1530) == targets
    assert sum(mixing.allocate_budget(totals, weights, 10**6).values()) == 3 * 2110


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    documents = read_rows_by_doc_id(corpus_dir, "documents")
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(row["text"])) for doc_id, row in documents.items()
    }
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))
    for source_rows in rows_by_source.values():
        assert (
            source_rows[0].source_size
            == sum(row.size for row in source_rows)
            >= source_rows[0].target / 3
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_hash_thresholds_match_sorting_and_produce_nested_samples(spark):
    sizes_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, 'hot') AS source", "id % 17 AS size"
    )
    budgets = [0, 5000, 40_001, 100_000]
    mixes = mixing.plan_mixes(
        sizes_df,
        mixing.count_words_by_source(sizes_df),
        {"hot": 1, None: 2},
        budgets,
        seed=4,
    )
    sorted_rows = (
        sizes_df.orderBy(shiftrightunsigned(xxhash64("doc_id", lit(4)), 4))
        .filter("size > 0")
        .collect()
    )
    previous_copies = defaultdict(int)
    for mix in mixes:
        copies = dict(
            mixing.with_copies(sizes_df.repartition(3), mix)
            .select("doc_id", "copies")
            .collect()
        )
        for quota in mix.quotas:
            epochs, remainder = divmod(quota.target, quota.source_size)
            for row in (row for row in sorted_rows if row.source == quota.source):
                assert copies[row.doc_id] == epochs + (2 * remainder >= row.size)
                remainder -= row.size
        assert all(copies[doc_id] >= previous_copies[doc_id] for doc_id in copies)
        previous_copies = copies


def test_apply_mix_upsamples_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "small"),
        (2, "a " * 8, "large"),
        (None, None, "void"),
        (3, "x", "twice"),
        (3, "x", "twice"),
    ]
    documents = make_dataframe(spark, "doc_id bigint, text string, source string", rows)
    documents = add_conflicting_columns(documents, "copies", "size", "target")
    sizes_df = mixing.measure_documents(documents)
    (mix,) = mixing.plan_mixes(
        sizes_df,
        mixing.count_words_by_source(sizes_df),
        {"small": 3, "void": 5, "twice": 1},
        [8],
    )
    mixed_df = mixing.apply_mix(documents, mix)
    assert mixed_df.columns == [*documents.columns, "epoch"]
    actual = sorted((row.doc_id, row.epoch, row.copies) for row in mixed_df.collect())
    assert actual == [
        (1, 0, "mine"),
        (1, 1, "mine"),
        (1, 2, "mine"),
        (3, 0, "mine"),
        (3, 0, "mine"),
    ]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mixing.count_words_by_source(
            spark.range(3).selectExpr("string(id) AS source", "id AS size")
        )
