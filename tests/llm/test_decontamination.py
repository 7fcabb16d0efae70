"""Test that benchmark overlap is detected exactly and removed without altering other text. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm import queries
from skymart.llm.decontamination import NgramIndex, decontaminate, mark_contamination
from skymart.llm.tokens import ALPHANUMERIC, Words
from tests.llm.corpus import (
    SCHEMAS,
    assert_columns_match_sql,
    column,
    generate_text,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (2, "a b c d"),
    (10, "B, c; D e"),
    (10, "solo"),
    (10, "solo"),
    (None, "x y"),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    "z A-b c d e z solo.",
    "a b",
    "c d",
    "é x_y é",
    "solos",
    None,
    "",
    "z A-b c d e z solo.",
]


@pytest.fixture
def benchmark_items(spark):
    return add_conflicting_columns(
        make_dataframe(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS), "words", "width"
    )


def test_overlap_matches_sql(spark, corpus_dir):
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_columns_match_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, corpus_dir)
    assert not result_df.filter("contaminated").isEmpty()


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 120], ids=["one broadcast", "three shards"]
)
def test_contamination_matches_hand_computed_values(spark, benchmark_items, max_bytes):
    documents_df = add_conflicting_columns(
        make_documents(spark, TEXTS), "spans", "item_ids", "clean_text"
    )
    marked_df = mark_contamination(
        documents_df, benchmark_items, window_words=3, max_broadcast_bytes=max_bytes
    )
    rows = (
        marked_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "spans", "clean_text")
        .collect()
    )
    assert rows[0] == rows[7] == (8, 6, ["10", "2"], [(1, 6), (7, 8)], "z  z .")
    assert rows[3] == (4, 2, [""], [(1, 3)], "é  é")
    assert [rows[index][1:] for index in (1, 2, 4, 5, 6)] == [
        (0, [], [], TEXTS[index]) for index in (1, 2, 4, 5, 6)
    ]


def test_removes_contaminated_documents_or_spans(spark, benchmark_items):
    long_text = generate_text(0, 200_000)
    documents_df = add_conflicting_columns(
        make_documents(spark, [*TEXTS, f"{long_text} solo"]), "n_hit"
    )
    filtered_df = decontaminate(documents_df, benchmark_items, window_words=3)
    assert filtered_df.columns == documents_df.columns and set(
        column(filtered_df, "n_hit")
    ) == {"mine"}
    assert column(filtered_df, "doc_id") == [1, 2, 4, 5, 6]
    trimmed_df = decontaminate(
        documents_df, benchmark_items, max_hit_share=0.5, window_words=3
    )
    assert column(trimmed_df, "text") == [
        "a b",
        "c d",
        "é  é",
        "solos",
        None,
        "",
        f"{long_text} ",
    ]
    assert "Exchange" not in trimmed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        make_documents(spark, TEXTS), make_dataframe(spark, SCHEMAS["benchmark"], [])
    ).count() == len(TEXTS)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words.starts), np.uint64))
    )
    ngram_index = NgramIndex(
        2, pa.table({"width": [2, 2], "phrase": ["a b", "c d"], "item_id": ["1", "2"]})
    )
    match_starts, entry_indices = ngram_index.find(
        Words(pa.array(["a c d b"]), ALPHANUMERIC)
    )
    assert (
        match_starts.tolist(),
        ngram_index.items.take(entry_indices).to_pylist(),
    ) == ([1], [["2"]])
