"""Tests for the string kernel against a reference, and the classifier on synthetic held-out and obfuscated insults."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm import queries
from skymart.llm.string_kernel import NystromMap, Strings
from skymart.llm.toxicity import fit_sample, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_rows_by_doc_id,
    column,
    generate_text,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
)

INSULTS = ["nitwit", "blockhead", "dunderhead", "buffoon"]


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        f"{generate_text(doc_id, 4)} {INSULTS[doc_id % 4] if doc_id % 3 == 0 else ''} {generate_text(-doc_id, 3)}."
        for doc_id in range(600)
    ]
    labels = [
        *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)),
        (1, None),
        (None, 1),
        (0, 1),
        (600, 0),
        (999, 1),
    ]
    documents = add_conflicting_columns(
        make_documents(spark, [*sentences, None]), "label", "toxic"
    )
    return fit_toxicity_model(
        documents, make_dataframe(spark, "doc_id bigint, toxic int", labels)
    )


def compute_reference_kernel(word_a: str, word_b: str, decay: float) -> float:
    def extract_features(word: str) -> Counter:
        subsequence_weights = Counter()
        for (start, a), (_, b), (end, c) in combinations(enumerate(f"#{word}#"), 3):
            subsequence_weights[a + b + c] += decay ** (end - start - 2)
        return subsequence_weights

    def dot_product(left: str, right: str) -> float:
        weights = extract_features(right)
        return sum(
            weight * weights[key] for key, weight in extract_features(left).items()
        )

    return (
        dot_product(word_a, word_b)
        / (dot_product(word_a, word_a) * dot_product(word_b, word_b)) ** 0.5
    )


def test_kernel_and_nystrom_features_match_reference():
    landmarks = ["nitwit", "banana", "a", "größe"]
    words = ["nitwit", "nixtwit", "ananas", "aaaa", "gröse", "7"]
    feature_map = NystromMap(Strings.of(pa.array(landmarks))[0], decay=0.6)
    strings = Strings.of(pa.array(words))[0]
    expected = [
        [compute_reference_kernel(word, landmark, 0.6) for landmark in landmarks]
        for word in words
    ]
    np.testing.assert_allclose(feature_map.kernel(strings), expected, atol=1e-5)
    coordinates = feature_map.coordinates(strings)
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    landmark_coordinates = feature_map.coordinates(Strings.of(pa.array(landmarks))[0])
    np.testing.assert_allclose(
        coordinates @ landmark_coordinates.T, expected, atol=1e-5
    )
    np.testing.assert_allclose(
        feature_map.function(weights, 0.25)(strings),
        coordinates @ weights + 0.25,
        atol=1e-5,
    )


def test_classifies_held_out_documents(spark, data_root):
    corpus_path = str(data_root / "sf0.1")
    labels = read_rows_by_doc_id(corpus_path, "labels")
    rows = queries.toxicity_scores(spark, corpus_path).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out_rows
    )
    assert (
        confusion_matrix[1, 1] > 8 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 40 * confusion_matrix[0, 1]
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "b u f f o o n",
        "blockxhead",
        "dunnderheead",
        "buf-fooon",
        "bl0ckhead",
    ]
    scores_df = score_toxicity(
        make_documents(spark, [f"kalo {word} mine" for word in obfuscated_insults]),
        model,
    )
    assert column(scores_df, "predicted") == [1] * 7


def test_scores_full_text_and_classifies_edge_cases_as_non_toxic(spark, model):
    long_text = generate_text("long", 200_000)
    scores_df = score_toxicity(
        add_conflicting_columns(
            make_documents(
                spark, [f"{long_text} nitwit", long_text, *EDGE_CASE_TEXTS, None]
            ),
            "score",
        ),
        model,
    )
    assert column(scores_df, "predicted") == [1] + [0] * (len(EDGE_CASE_TEXTS) + 2)
    assert column(scores_df, "score")[2:4] == [0, 0]


@pytest.mark.parametrize(
    ("sample", "expected"),
    [
        ({}, 0),
        ({"kalo": False}, 0),
        ({"nitwit": True}, 1),
        ({"": True, "kalo": False}, 0),
        ({"nitwit": True, "kalo": False}, 1),
    ],
)
def test_handles_tiny_and_single_class_samples(sample, expected):
    model = fit_sample(
        pa.array(list(sample), pa.string()), np.array(list(sample.values()), bool)
    )
    assert model.score(pa.array(["nitwit", None]))["predicted"].tolist() == [
        expected,
        0,
    ]
