"""Tests for language model counts (checked against SQL), normalisation and training."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm import lm_scoring, queries
from skymart.llm.lm_scoring import fit_language_model, score_documents
from skymart.llm.log_bilinear import Architecture, LogBilinear
from skymart.operators import relational
from tests.llm.corpus import (
    assert_columns_match_sql,
    read_rows_by_doc_id,
    column,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
)


def generate_cyclic_text(start: int, length: int, step: int = 1) -> str:
    return " ".join(f"w{(start + step * i) % 30}" for i in range(length))


def test_counts_match_sql_and_held_out_scores_exceed_unigram_baseline(
    spark, corpus_dir, sample_dir
):
    doc_ids = list(read_rows_by_doc_id(corpus_dir, "documents"))
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in doc_ids],
        }
    )
    scores_df = queries.language_model_scores(spark, corpus_dir)
    assert_columns_match_sql(
        scores_df, queries.UNIGRAM_SCORES_SQL, corpus_dir, folds=folds
    )
    rows = scores_df.collect()
    assert all(-np.inf < row.score < 0 for row in rows)
    if corpus_dir == sample_dir:
        assert (
            np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
        )


def test_network_is_normalised_and_initialised_to_unigram_model():
    frequencies = 1 / np.arange(1, 41)
    network = LogBilinear(frequencies, Architecture(classes=5))
    tokens = np.array([(3, 17, token_id) for token_id in range(40)]).ravel()
    lengths = np.full(40, 3)
    weights = network.initial_weights()
    initial_probabilities = np.exp(
        network.log_probabilities(weights, tokens, lengths)[2::3]
    )
    np.testing.assert_allclose(
        initial_probabilities, frequencies / frequencies.sum(), rtol=1e-5
    )
    weights += np.random.default_rng(0).normal(0, 0.5, weights.shape)
    assert np.exp(
        network.log_probabilities(weights, tokens, lengths)[2::3]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_model_averaged_across_tasks_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MIN_TOKENS_PER_TASK", 1000)
    monkeypatch.setattr(lm_scoring, "FAN_IN", 2)
    rng = random.Random(0)
    corpus = make_documents(
        spark,
        [
            generate_cyclic_text(rng.randrange(30), rng.randint(200, 400))
            for _ in range(600)
        ],
    )
    model = fit_language_model(corpus.repartition(3), rounds=2)
    documents = make_documents(
        spark, [generate_cyclic_text(0, 60), generate_cyclic_text(0, 60, -1)]
    )
    forward_row, reversed_row = (
        score_documents(documents, model).sort("doc_id").collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.perplexity < 3 and reversed_row.perplexity > 30


def test_tail_and_unseen_tokens_split_bucket_probability_by_count(spark):
    corpus = make_documents(spark, ["top " * 9 + "listed " * 4 + "joined joined once"])
    model = fit_language_model(corpus, predicted_tokens=1, broadcast_tokens=2, rounds=1)
    assert (len(model.vocabulary.hashes), model.other_counts.count()) == (2, 3)
    documents = add_conflicting_columns(
        make_documents(spark, ["LISTED", "joined", "once", "unseen"]),
        "row",
        "token",
        "score",
    )
    scores_df = score_documents(documents, model)
    probabilities = 10 ** np.array(column(scores_df, "score"))
    np.testing.assert_allclose(
        probabilities / probabilities[-1], [9, 5, 3, 1], rtol=1e-5
    )
    assert model.vocabulary.frequencies().tolist() == [4.5 + 2.5 + 1.5 + 1.5 + 0.5, 9.5]
    assert column(scores_df, "n_known") == [2, 2, 2, 1]


@pytest.mark.parametrize("broadcast_tokens", [1000, 101], ids=["listed", "joined"])
def test_model_learns_tail_token_order_and_stays_normalised(spark, broadcast_tokens):
    common_tokens = [f"c{i}" for i in range(100)]
    tail_tokens = generate_cyclic_text(0, 30).split()
    corpus = [" ".join(common_tokens * 10)] * 301 + [
        generate_cyclic_text(start, 300) for start in range(300)
    ]
    model = fit_language_model(
        make_documents(spark, corpus),
        predicted_tokens=100,
        broadcast_tokens=broadcast_tokens,
        rounds=1,
    )
    forward_score, reversed_score = column(
        score_documents(
            make_documents(
                spark, [generate_cyclic_text(0, 60), generate_cyclic_text(0, 60, -1)]
            ),
            model,
        ),
        "score",
    )
    assert forward_score > reversed_score + 30

    # Divide out the end token's probability to get that of each single word. An empty text contains only the end token.
    first_tokens = [*common_tokens, *tail_tokens, "unseen"]
    *scores, empty_score = column(
        score_documents(make_documents(spark, [*first_tokens, ""]), model), "score"
    )
    hashes, lengths = lm_scoring.hash_tokens(pa.array(first_tokens))
    token_ids = model.vocabulary.look_up(hashes)[1]
    within_bucket_probability = (
        len(corpus) + lm_scoring.SMOOTHING
    ) / model.vocabulary.frequencies()[token_ids[1]]
    end_probabilities = (
        np.exp(model.network.log_probabilities(model.weights, token_ids, lengths)[1::2])
        * within_bucket_probability
    )
    assert (
        10 ** np.array(scores) / end_probabilities
    ).sum() + 10**empty_score == pytest.approx(1, abs=1e-5)


def test_join_is_salted_when_rare_token_is_skewed_in_scored_documents(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(relational, "TINY_BYTES", 0)
    model = fit_language_model(
        make_documents(spark, ["top top rare"]),
        predicted_tokens=1,
        broadcast_tokens=1,
        rounds=1,
    )
    scores_df = score_documents(
        make_documents(spark, ["rare unseen " * 500, "rare " * 500, "top"]), model
    )
    assert "_salt" in scores_df._jdf.queryExecution().executedPlan().toString()
    assert column(scores_df, "n_known") == [501, 501, 2]
    assert column(scores_df, "base_score")[1] == pytest.approx(501 * np.log10(1.5 / 6))


def test_model_trained_on_empty_corpus_scores_every_row(spark):
    model = fit_language_model(make_documents(spark, []), rounds=1)
    documents = make_dataframe(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    scores_df = score_documents(documents, model).orderBy("doc_id").drop("perplexity")
    assert scores_df.collect() == [(None, 1, 0, 0, 0), (1, 3, 0, 0, 0), (1, 3, 0, 0, 0)]
