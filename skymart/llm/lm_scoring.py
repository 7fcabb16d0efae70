"""Train a log-bilinear language model on a full corpus and score documents with it.

A text is tokenised into words, with A-Z lower-cased, followed by an end-of-text token. The most frequent tokens have
dedicated embeddings. All others are hashed into buckets, each with a context and a target embedding, and a bucket's
probability is split among its tokens in proportion to their smoothed counts. The first bucket reserves extra mass for
unseen tokens. Probabilities therefore sum to one over the full vocabulary, regardless of its size.

All token counts are stored in a Spark table. A bounded number of the highest are broadcast, and the rest are looked up
with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from skymart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    sum_lists,
)
from skymart.llm.batches import Columns, annotate, iter_chunks, map_batches, map_groups
from skymart.llm.log_bilinear import Architecture, LogBilinear
from skymart.llm.tokens import LOWER_CASE, Words, concatenate_texts
from skymart.operators.relational import broadcast_or_salted_join, summarise
from skymart.sources.scratch import ScratchFolder, spill

# Hash of the end-of-text token, and token ID of the bucket used for unseen tokens.
END, UNSEEN = GOLDEN_RATIO_64, 0
SMOOTHING = 0.5
# Number of chunks a task pre-aggregates before emitting partial token counts.
CHUNKS_PER_COUNT = 18
# Parameter averaging only helps if each task sees enough data, so small corpora are trained with few tasks.
MIN_TOKENS_PER_TASK = 1_000_000
# Tree aggregation of task weights: rows per block, and maximum number of blocks merged in one group.
BLOCK_ROWS, FAN_IN = 128, 1024


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the top tokens, most frequent first. The first ``predicted`` have dedicated embeddings.

    ``bucket_masses`` sums the smoothed counts of all other tokens, in ``hashes`` or not, by hash modulo bucket count.
    Token IDs are assigned in order to the first bucket, the predicted tokens, and the remaining non-empty buckets.
    """

    hashes: np.ndarray
    counts: np.ndarray
    predicted: int
    total_tokens: int
    distinct_tokens: int
    bucket_masses: np.ndarray

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def bucket_numbers(self) -> np.ndarray:
        non_empty = self.bucket_masses[1:] > 0
        return np.insert(
            np.where(non_empty, self.predicted + np.cumsum(non_empty), UNSEEN),
            0,
            UNSEEN,
        )

    @property
    def mass(self) -> float:
        """The total smoothed count of all tokens, including one unseen token."""
        return self.total_tokens + SMOOTHING * (self.distinct_tokens + 1)

    def frequencies(self) -> np.ndarray:
        """Return the smoothed count for each token ID."""
        first, rest = np.split(self.bucket_masses, [1])
        return np.concatenate(
            [first, self.counts[: self.predicted] + SMOOTHING, rest[rest > 0]]
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``self.hashes`` (-1 if absent) and its token ID."""
        indices = self.index.get_indexer(hashes)
        bucket_ids = self.bucket_numbers[hashes % len(self.bucket_masses)]
        return indices, np.where(
            (indices >= 0) & (indices < self.predicted), indices + 1, bucket_ids
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``other_counts`` has ``token`` and ``occurrences`` for training tokens not in ``vocabulary``."""

    vocabulary: Vocabulary
    other_counts: DataFrame
    network: LogBilinear
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    predicted_tokens: int = 16_000,
    broadcast_tokens: int = 250_000,
    rounds: int = 4,
    tail_buckets: int | None = None,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the network for one epoch.

    The corpus is hash-partitioned into ``rounds`` slices. In each round, every task trains a local copy of the weights
    on its part of the slice, and Spark averages the copies. Null texts are treated as empty, and duplicate rows are
    counted each time.

    Tokens outside the top ``predicted_tokens`` are hashed into ``tail_buckets`` buckets. This defaults to
    ``predicted_tokens``, capped to fit within the network's 65,536 token IDs.
    """
    if not predicted_tokens <= min(broadcast_tokens, np.iinfo(np.uint16).max):
        raise ValueError(
            "The network predicts at most 65,535 tokens, and no more than are broadcast."
        )
    max_buckets = np.iinfo(np.uint16).max + 1 - predicted_tokens
    num_buckets = (
        min(max(predicted_tokens, 1), max_buckets)
        if tail_buckets is None
        else tail_buckets
    )
    if not 1 <= num_buckets <= max_buckets:
        raise ValueError(
            "There is at least one bucket, and at most 65,536 buckets and predicted tokens together."
        )
    spark = documents.sparkSession
    texts_df = documents.select("text")
    partial_counts_df = map_batches(
        texts_df, _count_tokens, "token bigint, occurrences bigint"
    )
    counts_df = spill(
        summarise(partial_counts_df, ["token"], "sum(occurrences) AS occurrences")
    )
    vocabulary, other_counts_df = _split_vocabulary(
        counts_df, predicted_tokens, broadcast_tokens, num_buckets
    )
    network = LogBilinear(vocabulary.frequencies(), architecture)
    weights = network.initial_weights()
    encoded_df = annotate(
        texts_df,
        partial(_encode, spark.sparkContext.broadcast(vocabulary)),
        "tokens binary",
        "text",
    )
    with ScratchFolder(spark) as scratch:
        train_df = scratch.spill(
            encoded_df.selectExpr(
                "tokens", f"pmod(xxhash64(tokens), {rounds}) AS slice"
            ),
            "tokens",
        )
        train_df = train_df.coalesce(
            max(vocabulary.total_tokens // MIN_TOKENS_PER_TASK, 1)
        )
        for i in range(rounds):
            weights = _train_round(
                train_df.where(col("slice") == i).select("tokens"), network, weights, i
            )
    return LanguageModel(vocabulary, other_counts_df, network, weights)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the full text, and
    ``base_score`` is that of a unigram model with the same smoothing. A null or empty text has only the end-of-text
    token. A model trained on an empty corpus has only the unseen token and scores 0. Duplicate rows and null IDs are
    scored normally, and extra columns are ignored.
    """
    vocabulary = model.vocabulary
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, model.network, model.weights)
    )
    schema = """
        n_tokens bigint, n_known bigint, base_score double, score double, unlisted array<bigint>, shifts array<float>
    """
    scored_df = annotate(
        documents.select("doc_id", "text"),
        lambda texts: _score(*model_bc.value, texts),
        schema,
        "text",
    )
    scored_df = spill(
        scored_df.drop("text").withColumn("row", monotonically_increasing_id())
    )

    # Tokens outside the broadcast vocabulary were scored as unseen. A token that was rare in training can still be
    # frequent in these documents and skew the join.
    unlisted_df = scored_df.selectExpr(
        "row", "inline(arrays_zip(unlisted, shifts)) AS (token, shift)"
    )
    matched_df = broadcast_or_salted_join(unlisted_df, model.other_counts, ["token"])
    gain_expr = f"sum(log10(1 + occurrences / {SMOOTHING}D)) AS gain"
    corrections_df = summarise(
        matched_df, ["row"], "count(*) AS n_seen", gain_expr, "sum(shift) AS shift"
    )
    return (
        scored_df.drop("unlisted", "shifts")
        .join(corrections_df, "row", "left")
        .fillna(0, ["n_seen", "gain", "shift"])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + n_seen AS n_known",
            "base_score + gain AS base_score",
            "score + gain + shift AS score",
            "pow(10, -(score + gain + shift) / n_tokens) AS perplexity",
        )
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in order and the token count of each text."""
    words = Words(texts, LOWER_CASE)
    return (
        np.insert(words.hashes, words.bounds[1:], END).view(np.int64),
        words.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for hash_chunks in batched(
        (hash_tokens(chunk["text"])[0] for chunk in iter_chunks(batches)),
        CHUNKS_PER_COUNT,
    ):
        hashes = np.concatenate(hash_chunks)
        hashes.sort()
        offsets = find_run_offsets(hashes)
        yield {"token": hashes[offsets[:-1]], "occurrences": np.diff(offsets)}


def _split_vocabulary(
    counts_df: DataFrame, predicted: int, limit: int, num_buckets: int
) -> tuple[Vocabulary, DataFrame]:
    """Split the counts into a vocabulary of at most ``limit`` top tokens and a DataFrame of the rest.

    Uses the lowest count cutoff that fits the limit, found from a histogram to avoid sorting all tokens.
    """
    total_tokens, distinct_tokens = counts_df.selectExpr(
        "coalesce(sum(occurrences), 0)", "count(*)"
    ).first()
    histogram = (
        counts_df.groupBy("occurrences")
        .count()
        .orderBy(desc("occurrences"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_counts = histogram["occurrences"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    in_vocab = col("occurrences") > int(excluded_counts.max(initial=0))
    top_tokens = (
        counts_df.where(in_vocab)
        .toArrow()
        .sort_by([("occurrences", "descending"), ("token", "ascending")])
    )
    hashes = top_tokens["token"].to_numpy()
    occurrences = top_tokens["occurrences"].to_numpy()
    predicted = min(predicted, len(hashes))
    masses = _compute_bucket_masses(counts_df, num_buckets)
    np.subtract.at(
        masses, hashes[:predicted] % num_buckets, occurrences[:predicted] + SMOOTHING
    )
    return Vocabulary(
        hashes, occurrences, predicted, total_tokens, distinct_tokens, masses
    ), counts_df.where(~in_vocab)


def _compute_bucket_masses(counts_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Sum the smoothed token counts by hash bucket, adding the mass of one unseen token to the first bucket."""
    sums_df = summarise(
        counts_df,
        [f"pmod(token, {num_buckets}) AS bucket"],
        f"sum(occurrences + {SMOOTHING}D) AS mass",
    )
    sums = sums_df.toArrow()
    masses = np.zeros(num_buckets)
    masses[sums["bucket"].to_numpy()] = sums["mass"].to_numpy()
    masses[0] += SMOOTHING
    return masses


def _encode(vocabulary: Broadcast[Vocabulary], texts: pa.Array) -> Columns:
    hashes, lengths = hash_tokens(texts)
    token_ids = vocabulary.value.look_up(hashes)[1].astype("<u2")
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return {"tokens": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)}


def _train_round(
    encoded_df: DataFrame, network: LogBilinear, weights: np.ndarray, round_index: int
) -> np.ndarray:
    """Train a copy of the weights on each partition and return their average, weighted by token count."""
    weights_bc = encoded_df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        local_weights = weights_bc.value.copy()
        num_tokens = 0
        rng = np.random.default_rng(
            [network.architecture.seed, round_index, partition_id]
        )
        for chunk in iter_chunks(batches, "tokens"):
            data, offsets = concatenate_texts(chunk["tokens"], b"")
            tokens = np.frombuffer(data, "<u2")
            network.train(
                local_weights,
                tokens.astype(np.int64),
                np.diff(offsets) // tokens.itemsize,
                rng,
            )
            num_tokens += len(tokens)
        if num_tokens:
            offsets = (
                np.append(
                    np.arange(0, len(local_weights), BLOCK_ROWS), len(local_weights)
                )
                * local_weights.shape[1]
            )
            blocks = np.arange(len(offsets) - 1)
            tasks = np.full_like(blocks, partition_id)
            totals = np.full_like(blocks, num_tokens)
            yield {
                "block": blocks,
                "task": tasks,
                "trained": totals,
                "weights": to_list_array(local_weights.ravel(), offsets),
            }

    schema = "block int, task int, trained bigint, weights array<float>"
    weights_df = map_batches(encoded_df, train_partition, schema)
    num_tasks = encoded_df.rdd.getNumPartitions()
    while num_tasks > 1:
        weights_df = weights_df.withColumn("task", expr(f"int(task DIV {FAN_IN})"))
        weights_df = map_groups(weights_df, ["block", "task"], _average_weights, schema)
        num_tasks = math.ceil(num_tasks / FAN_IN)
    mean_weights = (
        weights_df.toArrow()
        .sort_by("block")["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    weights_bc.destroy()
    return mean_weights.reshape(weights.shape) if len(mean_weights) else weights


def _average_weights(copies: pa.Table) -> Columns:
    counts = copies["trained"].to_numpy()
    weights = (
        copies["weights"].combine_chunks().flatten().to_numpy().reshape(len(counts), -1)
    )
    keys = copies.select(["block", "task"]).slice(0, 1).to_pydict()
    return keys | {
        "trained": [counts.sum()],
        "weights": [(counts @ weights / counts.sum()).astype(np.float32)],
    }


def _score(
    vocabulary: Vocabulary, network: LogBilinear, weights: np.ndarray, texts: pa.Array
) -> Columns:
    """Score texts, treating tokens outside the broadcast vocabulary (``unlisted``) as unseen.

    ``shifts`` holds the correction that rescores each such token under its own bucket if it was seen in training.
    """
    log_masses = np.log10(vocabulary.frequencies())

    def compute_log_prob_per_count(
        contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return (
            network.log_probabilities_after(weights, contexts, targets) / math.log(10)
            - log_masses[targets]
        )

    hashes, lengths = hash_tokens(texts)
    vocab_indices, token_ids = vocabulary.look_up(hashes)
    offsets = lengths_to_offsets(lengths)
    unlisted = np.flatnonzero(vocab_indices < 0)
    log_counts = np.log10(np.append(vocabulary.counts, 0)[vocab_indices] + SMOOTHING)
    contexts = network.contexts(token_ids, lengths)
    log_probs = compute_log_prob_per_count(contexts, token_ids)
    unseen_log_probs = compute_log_prob_per_count(
        contexts[unlisted], np.full_like(unlisted, UNSEEN)
    )
    shifts = log_probs[unlisted] - unseen_log_probs
    log_probs[unlisted] = unseen_log_probs
    return {
        "n_tokens": lengths,
        "n_known": sum_lists(vocab_indices >= 0, offsets),
        "base_score": sum_lists(log_counts - math.log10(vocabulary.mass), offsets),
        "score": sum_lists(log_probs + log_counts, offsets),
        "unlisted": to_list_array(hashes[unlisted], np.searchsorted(unlisted, offsets)),
        "shifts": to_list_array(
            shifts.astype(np.float32), np.searchsorted(unlisted, offsets)
        ),
    }
