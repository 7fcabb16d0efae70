"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel and Nystrom approximation.

The SVM is trained on labelled sentences by multiple-instance learning. A sentence takes the score of its most toxic
word (its witness), so training alternates between selecting witnesses and fitting the SVM to them (Andrews,
Tsochantaridis and Hofmann, 2002).

A labelled text may be one sentence or a whole document. All sentences of a clean text are labelled clean. In a toxic
text, sentences containing a stem associated with toxic texts are labelled toxic; if there are none, the highest-scoring
sentence is used.

The kernel tolerates inserted characters, symbols inside a word are skipped, and spaced-out letters are read as one word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skymart.llm.arrays import (
    list_parent_indices,
    reduce_lists,
    find_run_offsets,
    sigmoid,
)
from skymart.llm.batches import Columns, annotate, split_into_chunks
from skymart.llm.fitting import collect_labelled, sample_labels
from skymart.llm.string_kernel import KernelFunction, NystromMap, Strings
from skymart.llm.tokens import LOWER_CASE, NEWLINE, Words, extract_spans, hash_spans

SENTENCE_ENDS = list(b".!?")
STEM_LETTERS = range(4, 9)
# Each distinct word of a chunk is scored once, so larger chunks save work.
CHUNK_BYTES = 8 << 20
# Log odds of toxicity assigned to a sentence that lies on the SVM margin.
MARGIN_LOG_ODDS = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample is capped at ``max_toxic`` and ``max_clean`` whole texts, and at ``max_bytes``."""

    max_toxic: int = 1500
    max_clean: int = 4500
    max_bytes: int = 20 << 20
    landmarks: int = 640
    decay: float = 0.6
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    ``margin`` is None if the training data had only one class; every text containing a word then scores ``prior``.
    """

    margin: KernelFunction | None
    prior: float = 0.0

    def score(self, texts: pa.Array) -> Columns:
        sentences = Sentences(texts)
        if self.margin is None:
            scores = self.prior * (np.diff(sentences.text_bounds) > 0)
        else:
            scores = sigmoid(
                MARGIN_LOG_ODDS
                * sentences.per_text(sentences.greatest(self.margin(sentences.strings)))
            )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


class Sentences:
    """Texts tokenised into sentences. ``words`` holds vocabulary ids, each of which maps to a range of ``strings``."""

    def __init__(self, texts: pa.Array):
        word_ids, chunk_vocabs, word_counts, sentence_counts = zip(
            *(_tokenise_sentences(texts[chunk]) for chunk in split_into_chunks(texts))
        )
        encoded = pa.concat_arrays(chunk_vocabs).dictionary_encode()
        id_maps = np.split(
            encoded.indices.to_numpy(),
            np.cumsum([len(vocab) for vocab in chunk_vocabs]),
        )
        self.words = np.concatenate(
            [id_map[local_ids] for id_map, local_ids in zip(id_maps, word_ids)]
        )
        self.strings, self.string_bounds = Strings.of(encoded.dictionary)
        self.bounds = np.cumsum(np.concatenate([[0], *word_counts]))
        self.text_bounds = np.cumsum(np.concatenate([[0], *sentence_counts]))
        self.text_of = list_parent_indices(np.diff(self.text_bounds))

    def greatest(
        self, string_values: np.ndarray, default: float = -np.inf
    ) -> np.ndarray:
        """Return the maximum of ``string_values`` for each sentence."""
        vocab_values = reduce_lists(
            np.maximum, string_values, self.string_bounds, default
        )
        return reduce_lists(np.maximum, vocab_values[self.words], self.bounds, default)

    def per_text(self, sentence_values: np.ndarray) -> np.ndarray:
        return reduce_lists(np.maximum, sentence_values, self.text_bounds, -np.inf)

    def witnesses(self, margins: np.ndarray, sentence_mask: np.ndarray) -> np.ndarray:
        """For each string, count the selected sentences in which it has the highest margin."""
        order = np.argsort(margins, kind="stable")
        max_ranks = self.greatest(np.argsort(order).astype(np.int32), -1)[sentence_mask]
        return np.bincount(order[max_ranks[max_ranks >= 0]], minlength=len(margins))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the SVM on a bounded sample of the documents in ``labels`` (``doc_id`` and a 0/1 ``label_column``).

    Null labels are ignored, and exact and near duplicates with the same label count once.
    """
    toxic_labels = sample_labels(
        labels.where(col(label_column).cast("int") == 1), label_column, config.max_toxic
    )
    clean_labels = sample_labels(
        labels.where(col(label_column).cast("int") == 0), label_column, config.max_clean
    )
    texts, targets = collect_labelled(
        documents, toxic_labels.union(clean_labels), config.max_bytes
    )
    return fit_sample(texts, targets == 1, config)


def fit_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the SVM on an in-memory sample, mining hard negatives until no new word causes a false positive."""
    unique_indices = _deduplicate_sample(texts, is_toxic)
    texts = texts.take(unique_indices)
    is_toxic = is_toxic[unique_indices]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(None, float(is_toxic.any()))
    sentences = Sentences(texts)
    rng = np.random.default_rng(config.seed)
    evidence = _compute_stem_evidence(sentences, is_toxic)
    in_toxic_text = is_toxic[sentences.text_of]
    has_toxic_stem = in_toxic_text & (sentences.greatest(evidence) > 0)
    is_unlabelled = (
        in_toxic_text
        & (sentences.per_text(has_toxic_stem.astype(float)) < 1)[sentences.text_of]
    )
    base_toxic_weights = sentences.witnesses(evidence, has_toxic_stem)
    margins = evidence
    # Start with a frequency-weighted sample of clean words. Each iteration adds hard negatives; none are removed.
    clean_counts = sentences.witnesses(rng.random(len(margins)), ~in_toxic_text)
    clean_weights = _keep_top_k(
        clean_counts, clean_counts * rng.random(len(margins)), 4 * config.landmarks
    )
    decision_function = None
    while True:
        candidate_weights = sentences.witnesses(margins, ~in_toxic_text) * (
            clean_weights == 0
        )
        if decision_function is not None and not candidate_weights[margins > 0].any():
            return ToxicityModel(decision_function)
        clean_weights += _keep_top_k(candidate_weights, margins, 2 * config.landmarks)
        sentence_margins = sentences.greatest(margins)
        is_most_toxic = is_unlabelled & (
            sentence_margins == sentences.per_text(sentence_margins)[sentences.text_of]
        )
        toxic_weights = base_toxic_weights + sentences.witnesses(margins, is_most_toxic)
        if not toxic_weights.any() or not clean_weights.any():
            return ToxicityModel(None, float(toxic_weights.any()))
        decision_function = _fit_kernel_svm(
            sentences.strings, toxic_weights, clean_weights, margins, config
        )
        margins = decision_function(sentences.strings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each whole ``text``, and ``predicted``: 1 if the score is at least 0.5, else 0.

    The score increases with the highest sentence margin anywhere in the text, and is 0.5 on the decision boundary. Null
    and empty texts score 0. All rows are kept, including duplicates, and there is no shuffle.
    """
    return annotate(
        documents,
        model.score,
        "score double, predicted int",
        "text",
        chunk_bytes=CHUNK_BYTES,
    )


def _tokenise_sentences(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return the word ids, the vocabulary, the word count per sentence and the sentence count per text."""
    words = Words(texts, LOWER_CASE)
    raw = np.frombuffer(words.raw, np.uint8)
    is_single_char = words.ends - words.starts == 1
    is_last = words.remaining == 1
    merge_with_next = is_single_char & np.roll(is_single_char, -1) & ~is_last
    starts = words.starts[~np.roll(merge_with_next, 1)]
    ends = words.ends[~merge_with_next]
    last_word_indices = np.flatnonzero(
        is_last[~merge_with_next]
        | np.isin(raw[ends - 1], SENTENCE_ENDS)
        | (raw[ends] == NEWLINE)
    )
    word_ids, unique_hashes = pd.factorize(hash_spans(words.data, starts, ends))
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    vocab = extract_spans(words.data, starts[representatives], ends[representatives])
    sentence_counts = np.diff(np.searchsorted(starts[last_word_indices], words.offsets))
    return (
        word_ids.astype(np.int32),
        vocab,
        np.diff(last_word_indices, prepend=-1),
        sentence_counts,
    )


def _deduplicate_sample(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return one text index per label and word 5-gram MinHash. Duplicates would make all their words look toxic."""
    keys = [np.zeros(0, np.uint64)]
    for chunk in split_into_chunks(texts):
        words = Words(texts[chunk], LOWER_CASE)
        window_starts, hashes = words.windows(5)
        min_hashes = reduce_lists(
            np.minimum, hashes, np.searchsorted(window_starts, words.bounds)
        )
        keys.append(
            np.where(words.counts >= 5, min_hashes, words.hash_runs(words.bounds))
        )
    return np.sort(np.unique(np.concatenate(keys) + is_toxic, return_index=True)[1])


def _compute_stem_evidence(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a score per string, positive if one of its stems occurs mostly in toxic texts, beyond chance."""
    prior = is_toxic.mean()
    evidence = np.full(len(sentences.strings), -1.0)
    word_text_ids = list_parent_indices(
        np.diff(sentences.bounds[sentences.text_bounds])
    ).astype(np.int32)
    has_strings = np.diff(sentences.string_bounds) > 0
    for stem_length in STEM_LETTERS:
        stems, string_stem_ids = np.unique(
            sentences.strings.beginnings(1 + stem_length), return_inverse=True
        )
        vocab_stem_ids = np.full(len(has_strings), len(stems))
        vocab_stem_ids[has_strings] = string_stem_ids[
            sentences.string_bounds[:-1][has_strings]
        ]
        pairs = np.sort(vocab_stem_ids[sentences.words] * len(is_toxic) + word_text_ids)
        stem_ids, text_ids = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], len(is_toxic)
        )
        doc_freq = np.bincount(stem_ids, minlength=len(stems))
        toxic_doc_freq = np.bincount(stem_ids, is_toxic[text_ids], len(stems))
        toxic_rate = (toxic_doc_freq / doc_freq.clip(1)).clip(prior, 1 - 1e-9)
        log_likelihood_ratio = doc_freq * (
            toxic_rate * np.log(toxic_rate / prior)
            + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - prior))
        )
        excess_rate = toxic_doc_freq / (doc_freq + 2) - (1 + prior) / 2
        significance = log_likelihood_ratio / np.log(len(stems) + 2) - 1
        evidence = np.maximum(
            evidence, np.minimum(excess_rate, significance)[string_stem_ids]
        )
    return evidence


def _keep_top_k(weights: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a copy of ``weights`` with all but the ``k`` highest-scoring nonzero entries set to 0."""
    nonzero_indices = np.flatnonzero(weights)
    top_indices = nonzero_indices[
        np.argsort(-scores[nonzero_indices], kind="stable")[:k]
    ]
    top_weights = np.zeros_like(weights)
    top_weights[top_indices] = weights[top_indices]
    return top_weights


def _fit_kernel_svm(
    strings: Strings,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
    margins: np.ndarray,
    config: ToxicityTrainingConfig,
) -> KernelFunction:
    """Fit a kernel SVM on weighted strings.

    The landmarks are the most frequent toxic strings, the most frequent clean strings and the hardest negatives.
    """
    landmark_weights = _keep_top_k(
        toxic_weights, toxic_weights, config.landmarks // 2
    ) + _keep_top_k(clean_weights, clean_weights, config.landmarks // 6)
    landmark_weights += _keep_top_k(
        clean_weights * (landmark_weights == 0),
        margins,
        config.landmarks - np.count_nonzero(landmark_weights),
    )
    feature_map = NystromMap(
        strings.take(np.flatnonzero(landmark_weights)), config.decay
    )
    positives = np.flatnonzero(toxic_weights)
    negatives = np.flatnonzero(clean_weights)
    features = feature_map.coordinates(strings.take(np.append(positives, negatives)))
    coefs = _fit_linear_svm(
        features,
        np.append(toxic_weights[positives], -clean_weights[negatives]),
        config.penalty,
    )
    return feature_map.function(coefs[:-1], coefs[-1])


def _fit_linear_svm(
    features: np.ndarray, signed_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Chapelle, 2007) and return the coefficients, bias last.

    ``signed_weights`` holds the sample weights, negated for clean examples.
    """
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    labels = np.sign(signed_weights)
    sample_weights = np.abs(signed_weights)
    ridge = np.append(np.full(features.shape[1] - 1, penalty), 1e-6)

    def evaluate_loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - labels * (features @ coefs.astype(features.dtype)), 0)
        return sample_weights @ slack**2 + ridge @ coefs**2, slack > 0

    coefs = np.zeros(len(ridge))
    loss, support_mask = evaluate_loss(coefs)
    while True:
        scaled = features[support_mask] * np.sqrt(sample_weights[support_mask, None])
        rhs = scaled.T @ (labels * np.sqrt(sample_weights))[support_mask]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), rhs) - coefs
        while (trial := evaluate_loss(coefs + step))[0] > loss:
            step /= 2
        coefs += step
        if loss - trial[0] <= 1e-4 * loss:
            return coefs
        loss, support_mask = trial
