"""Tests for the ordinal classifier's held-out accuracy and training sample limits. The rated texts are synthetic."""

import random

import numpy as np
import pytest

from skymart.llm import queries
from skymart.llm.fitting import collect_labelled, sample_labels, minimise
from skymart.llm.ordinal_quality import (
    fit_quality_model,
    grade_documents,
    select_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_rows_by_doc_id,
    column,
    generate_text,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id bigint, quality int"


def generate_noisy_text(seed: object, grade: int, length: int = 200) -> str:
    """Generate text with words randomly replaced by noise. Lower grades get more noise."""
    rng = random.Random(str(seed))
    return " ".join(
        "$$$" if rng.random() < (5 - grade) ** 2 / 20 else word
        for word in generate_text(seed, length).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_documents(
        spark, [generate_noisy_text(doc_id, 1 + doc_id % 5) for doc_id in range(400)]
    )
    documents = add_conflicting_columns(train_df, "label", "quality", "draw")
    return fit_quality_model(
        documents,
        make_dataframe(
            spark,
            RATINGS_SCHEMA,
            [*((doc_id, 1 + doc_id % 5) for doc_id in range(400)), (1, None)],
        ),
    )


def test_predicts_all_five_grades_on_unseen_texts(spark, model):
    grades = [1 + doc_id % 5 for doc_id in range(50)]
    graded_df = grade_documents(
        make_documents(
            spark,
            [
                generate_noisy_text(f"new {doc_id}", grade)
                for doc_id, grade in enumerate(grades)
            ],
        ),
        model,
        4,
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    assert np.abs(np.array(column(graded_df, "expected_grade")) - grades).mean() < 0.25
    assert [
        probability >= 0.5 for probability in column(graded_df, "tail_probability")
    ] == [grade >= 4 for grade in grades]


def test_predictions_match_grade_distribution_without_features(spark):
    grades = [0, 2, 2, 2, 7, 7, 7, 7, 9, 9]
    blank_df = make_documents(spark, [" " * length for length in range(10)])
    model = fit_quality_model(
        blank_df, make_dataframe(spark, RATINGS_SCHEMA, enumerate(grades))
    )
    (row,) = grade_documents(make_documents(spark, [None]), model, 7).collect()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (5.2, 0.6), abs=0.01
    )


def test_predicts_held_out_ratings(spark, sample_dir):
    labels = read_rows_by_doc_id(sample_dir, "labels")
    rows = queries.quality_grades(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]["quality"]
                for row in rows
                if row.doc_id in labels
            ]
        )
        > 0.95
    )


def test_quality_filter_scores_full_text_and_preserves_columns(spark, model):
    clean_text = generate_noisy_text("good", 5)
    documents = add_conflicting_columns(
        make_documents(
            spark,
            [
                clean_text,
                f"{clean_text} {generate_noisy_text('bad', 1, 300_000)}",
                clean_text,
            ],
        ),
        "tail_probability",
    )
    selected_df = select_by_quality(documents, model, 4)
    assert selected_df.columns == documents.columns and column(
        selected_df, "doc_id"
    ) == [0, 2]
    edge_case_df = grade_documents(make_documents(spark, EDGE_CASE_TEXTS), model, 4)
    assert all(1 <= grade <= 5 for grade in column(edge_case_df, "expected_grade"))


@pytest.mark.parametrize(
    ("ratings", "expected", "kept"), [([], (None, None), 1), ([(0, 3)], (3, 0), 0)]
)
def test_handles_empty_or_single_grade_ratings(spark, ratings, expected, kept):
    documents = make_documents(spark, ["kalo"])
    model = fit_quality_model(documents, make_dataframe(spark, RATINGS_SCHEMA, ratings))
    assert grade_documents(documents, model, 4).first()[-2:] == expected
    assert select_by_quality(documents, model, 4).count() == kept


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    documents = make_documents(spark, [f"{doc_id:04}" * 250 for doc_id in range(100)])
    sampled_labels = sample_labels(
        make_dataframe(spark, RATINGS_SCHEMA, [(doc_id, 1) for doc_id in range(100)]),
        "quality",
        20,
    )
    sample, _ = collect_labelled(documents, sampled_labels, max_bytes=10_000)
    assert (
        sampled_labels.count() == 20
        and [len(text) for text in sample.to_pylist()] == [1000] * 7
    )
    assert (
        collect_labelled(documents.repartition(5), sampled_labels, max_bytes=10_000)[0]
        == sample
    )


def test_minimise_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 6)
    optimum = np.arange(6.0)
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(6),
        1e-12,
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-3)
