"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features produces a latent score, and ordered thresholds map the score to grades:
``P(grade > k) = sigmoid(weights . features - threshold[k])``. This gives each text an expected grade and the
probability of meeting or exceeding any grade. With two grades it reduces to logistic regression.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from skymart.llm.arrays import (
    lengths_to_offsets,
    mix_hash,
    find_run_offsets,
    sigmoid,
    sum_lists,
)
from skymart.llm.batches import (
    Columns,
    annotate,
    split_into_chunks,
    make_temp_column_name,
)
from skymart.llm.fitting import collect_labelled, sample_labels, minimise
from skymart.llm.tokens import LOWER_CASE, Words

FEATURE_BITS = 17
MAX_SAMPLE_DOCUMENTS = 8000
MAX_SAMPLE_BYTES = 24 << 20
# Word shapes map upper case to "A", lower case and non-ASCII bytes to "a", and digits to "0". Punctuation is preserved.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the observed ``grades`` and the ``thresholds`` between them, ascending, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        lengths, features, values = extract_hashed_features(texts)
        tail_probs = sigmoid(
            sum_lists(self.weights[features] * values, lengths_to_offsets(lengths))[
                :, None
            ]
            - self.thresholds
        )
        return -np.diff(tail_probs, prepend=1, append=0)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix as row lengths, feature indices and values, with one row per text.

    Each word contributes three features: the word itself, its shape and its repetition pattern. A value is the square
    root of the ratio of feature count to word count, so long and short texts are on the same scale.
    """
    words = Words(texts, LOWER_CASE)
    char_shapes = np.frombuffer(words.raw.translate(_WORD_SHAPE_TABLE), np.uint8)
    second_last = np.maximum(words.ends - 2, words.starts)
    word_shapes = (
        char_shapes[words.starts].astype(np.int64) << 8 | char_shapes[second_last]
    ) << 8 | char_shapes[words.ends - 1]
    equals_next = np.zeros(len(words.hashes), bool)
    equals_next[:-1] = (words.hashes[:-1] == words.hashes[1:]) & (
        words.remaining[:-1] > 1
    )
    repetition = 1 + 2 * equals_next + words.in_repeated_window(3)
    hashes = np.stack(
        [words.hashes, mix_hash(word_shapes), mix_hash(repetition)]
    ) >> np.uint64(64 - FEATURE_BITS)
    pairs = np.sort(words.text_of << FEATURE_BITS | hashes.view(np.int64), axis=None)
    offsets = find_run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    rows = pairs >> FEATURE_BITS
    values = np.sqrt(np.diff(offsets) / words.counts[rows]).astype(np.float32)
    return (
        np.bincount(rows, minlength=len(texts)),
        (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32),
        values,
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    l2_penalty: float = 0.05,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> OrdinalModel:
    """Fit the model on the full text of rated documents. ``ratings`` has ``doc_id`` and a numeric ``grade_col``.

    Training uses a uniform sample of at most ``max_documents`` ratings and ``max_bytes`` of text. Null grades are
    ignored, identical (text, grade) pairs are deduplicated, and a document with several grades counts once per grade.
    ``l2_penalty`` is the strength of the ridge penalty on the weights.
    """
    texts, labels = collect_labelled(
        documents, sample_labels(ratings, grade_col, max_documents), max_bytes
    )
    grades, grade_indices = np.unique(labels, return_inverse=True)
    num_features = 1 << FEATURE_BITS
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(num_features))
    lengths, features, values = map(
        np.concatenate,
        zip(
            *(
                extract_hashed_features(texts[chunk])
                for chunk in split_into_chunks(texts)
            )
        ),
    )
    offsets = lengths_to_offsets(lengths)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Build ordered thresholds from an unconstrained first value and positive (softplus) increments."""
        return np.cumsum(
            [params[num_features], *np.logaddexp(0, params[num_features + 1 :])]
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.array([-np.inf, *compute_thresholds(params), np.inf])
        scores = sum_lists(weights[features] * values, offsets)
        lower_margin = scores - cutpoints[grade_indices]
        upper_margin = cutpoints[grade_indices + 1] - scores
        # Split the grade probability, sigmoid(lower_margin) - sigmoid(-upper_margin), into three factors to avoid
        # catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(cutpoints).clip(1e-12))[grade_indices]
        nll = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        grad_lower = sigmoid(-lower_margin) + (1 / gap_factor - 1)
        grad_upper = -sigmoid(-upper_margin) - (1 / gap_factor - 1)
        grad_weights = np.bincount(
            features,
            np.repeat(-grad_lower - grad_upper, lengths) * values,
            num_features,
        )
        grad_thresholds = (
            np.bincount(grade_indices, grad_lower)[1:]
            + np.bincount(grade_indices, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *sigmoid(params[num_features + 1 :]),
        ]
        return nll + l2_penalty / 2 * (weights @ weights), np.concatenate(
            [grad_weights + l2_penalty * weights, grad_gaps]
        )

    best_params = minimise(
        compute_loss_and_gradient, np.zeros(num_features + len(grades) - 1)
    )
    return OrdinalModel(
        grades, compute_thresholds(best_params), best_params[:num_features]
    )


def grade_documents(
    documents: DataFrame, model: OrdinalModel, min_grade: float
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, ``P(grade >= min_grade)``, computed from the full text.

    Null and empty texts have no features and are graded by the thresholds alone. A model trained on a single grade
    always predicts it, and one trained on no ratings returns nulls. All rows are preserved, including duplicates, and
    there is no shuffle.
    """
    if not len(model.grades):
        return documents.withColumns(
            dict.fromkeys(
                ["expected_grade", "tail_probability"], lit(None).cast("double")
            )
        )

    def predict_grades(texts: pa.Array) -> Columns:
        probabilities = model.probabilities(texts)
        tail_probs = probabilities[:, model.grades >= min_grade].sum(axis=1)
        return {
            "expected_grade": probabilities @ model.grades,
            "tail_probability": tail_probs.clip(0, 1),
        }

    return annotate(
        documents,
        predict_grades,
        "expected_grade double, tail_probability double",
        "text",
    )


def select_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to documents where ``P(grade >= min_grade)`` is at least ``min_probability``, preserving the schema.

    A model trained on no ratings has no basis for filtering, so all documents are kept.
    """
    row_col = make_temp_column_name()
    graded_df = grade_documents(
        documents.select(struct("*").alias(row_col), "text"), model, min_grade
    )
    return graded_df.filter(
        coalesce(col("tail_probability") >= min_probability, lit(True))
    ).select(f"{row_col}.*")
