"""Tests for all pipeline stages and corpus queries on sample, edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from skymart.llm import queries
from skymart.llm.tables import read_corpus_table
from skymart.sources.scratch import spill
from tests.llm.conftest import write_corpus
from tests.llm.corpus import read_rows_by_doc_id, generate_text, add_conflicting_columns

CLASSIFIER_QUERIES = [
    queries.document_languages,
    queries.toxicity_scores,
    queries.quality_grades,
]
NON_CLASSIFIER_QUERIES = [
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.line_quality,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # Synthetic data: clean texts with a footer, low-quality texts, and one case for each downstream stage.
    texts_by_id = {
        doc_id: f"{generate_text(doc_id, 120)}\nAll rights reserved"
        for doc_id in range(60)
    }
    texts_by_id |= {
        doc_id: generate_text(doc_id, 120).replace(" ", "### ")
        for doc_id in range(100, 120)
    }
    texts_by_id |= {
        200: generate_text(200, 20),
        201: None,
        300: texts_by_id[0],
        301: f"kalo {texts_by_id[1]}",
        400: generate_text("leak", 120),
    }
    corpus_path = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "aa", "ab"[doc_id % 2], len(text or ""))
            for doc_id, text in texts_by_id.items()
        ],
        labels=[
            (doc_id, int(doc_id < 100), 0) for doc_id in [*range(30), *range(100, 110)]
        ],
        benchmark=[(1, generate_text("leak", 15))],
    )
    documents = add_conflicting_columns(
        read_corpus_table(spark, corpus_path, "documents"),
        "kept",
        "n_words",
        "size",
        "label",
        "entry",
    )
    expected_dtypes = documents.dtypes
    removed_by_stage = []
    remaining_ids = set(texts_by_id)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = spill(stage(spark, documents, corpus_path))
        assert documents.dtypes == expected_dtypes
        removed_by_stage.append(
            remaining_ids - {row.doc_id for row in documents.collect()}
        )
        remaining_ids -= removed_by_stage[-1]
    assert [ids - {201} for ids in removed_by_stage] == [
        set(range(100, 120)),
        {200},
        {300, 301},
        {400},
    ]
    expected_texts = [generate_text(doc_id, 120) for doc_id in range(60)]
    assert {(row.text, row.n_chars) for row in documents.collect()} == {
        (text, len(text)) for text in expected_texts
    }
    mixed_df = corpus_pipeline.mix_sources(spark, documents, corpus_path)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 20, "b": 40}


def test_pipeline_output_has_no_duplicates_within_an_epoch(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert rows and len({(row.text, row.epoch) for row in rows}) == len(rows)
    assert all(row.epoch < 3 and row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("query", CLASSIFIER_QUERIES)
def test_classifiers_score_every_edge_case_document(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_rows_by_doc_id(odd_corpus, "documents")
    )
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("query", CLASSIFIER_QUERIES + NON_CLASSIFIER_QUERIES)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
