"""Quality rules that remove per-host boilerplate lines and filter out documents with too little remaining content.

Lines are compared by a hash of their words after lowercasing A-Z and replacing every digit with 0, so "Page 2 of 9" and
"page 3  of 7" count as the same line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from skymart.llm.arrays import to_list_array, mix_hash, list_parent_indices, sum_lists
from skymart.llm.batches import Columns, annotate, make_temp_column_name
from skymart.llm.jaccard_join import cluster_near_duplicates
from skymart.llm.parity_sketch import Similarity
from skymart.llm.tokens import (
    LOWER_CASE_MASK_DIGITS,
    PRESERVE_CASE,
    NEWLINE,
    Words,
    hash_spans,
)
from skymart.operators import relational
from skymart.sources.scratch import ScratchFolder, spill

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_removed_lines bigint, n_removed_words bigint, clean_text string
"""
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents, regardless of host size.
    Exact duplicates count as one document, as do near-duplicates under ``near_copies``. Setting ``line_percent``
    exempts lines whose document count is at most that percentage of the host's distinct texts.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``repeat_percent`` percent of them
    are in repeated n-grams. It is flagged ``depleted`` if boilerplate removal leaves fewer than ``min_words_left``
    words or less than ``min_percent_left`` percent of its words.
    """

    line_documents: int = 4
    line_percent: float = 0
    min_words: int = 50
    repeat_percent: float = 50
    min_words_left: int = 25
    min_percent_left: float = 20
    near_copies: Similarity = Similarity()


class Lines:
    """Line boundaries for a batch of texts, as byte spans (excluding the newline) and as word offsets."""

    def __init__(self, words: Words):
        self.ends = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == NEWLINE)
        line_offsets = np.concatenate([[0], self.ends + 1])
        self.starts = line_offsets[:-1]
        self.bounds = np.searchsorted(line_offsets, words.offsets)
        self.text_of = list_parent_indices(np.diff(self.bounds))
        self.word_bounds = np.searchsorted(words.starts, line_offsets)
        self.word_counts = np.diff(self.word_bounds)


def find_boilerplate_lines(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return a materialised table of boilerplate lines: ``line_key`` (a hash of host and line) and ``n_documents``.

    The first pass counts distinct texts per line. Texts containing a line above the threshold are then clustered across
    hosts with the exact Jaccard join, and those lines are recounted by cluster. This prevents exact or near-duplicate
    texts from being treated as boilerplate. Distinct counts are partitioned by text or cluster before aggregating by
    line, so neither a large host nor a very common line causes skew.
    """
    above_count = col("n_documents") > thresholds.line_documents
    above_percent = 100 * col("n_documents") > thresholds.line_percent * col(
        "host_documents"
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        keys_by_text = scratch.spill(_extract_line_keys(documents, host).distinct())
        # Append a null sentinel key to each text so the same aggregation also counts texts per host.
        lines = keys_by_text.selectExpr(
            "host", "text_key", "explode(array_append(keys, NULL)) AS line_key"
        )
        line_counts = relational.summarise(
            lines, ["host", "line_key"], "count(*) AS n_documents"
        )
        frequent_lines = scratch.spill(line_counts.filter(above_count))
        with_host_totals = relational.with_group_totals(
            frequent_lines, ["host"], host_documents=F.max("n_documents")
        )
        candidates = spill(
            with_host_totals.filter(col("line_key").isNotNull() & above_percent).drop(
                "host"
            )
        )
        if candidates.isEmpty():
            return candidates.select("line_key", "n_documents")

        occurrences = scratch.spill(
            relational.broadcast_or_salted_join(
                lines.drop("host"), candidates.drop("n_documents"), ["line_key"]
            )
        )
        clusters = _group_near_duplicates(
            documents, host, occurrences, thresholds.near_copies, scratch
        )
        clustered = relational.broadcast_or_salted_join(
            occurrences, clusters, ["text_key"]
        )
        cluster_counts = relational.summarise(
            clustered,
            ["line_key", "host_documents"],
            "count(DISTINCT component_id) AS n_documents",
        )
        return spill(
            cluster_counts.filter(above_count & above_percent).select(
                "line_key", "n_documents"
            )
        )


def assess_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add quality metrics, filter flags and a copy of ``text`` with its host's boilerplate lines removed.

    * Original text: ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line); ``n_repeat_words`` (words in trigrams that occur more than once); and
      ``base_failed``.
    * Boilerplate removal: ``n_removed_lines``, ``n_removed_words``, ``clean_text`` and ``depleted``.
    * ``kept``: true unless ``base_failed`` or ``depleted`` is set.

    A count exactly at a threshold passes. Null and empty texts have zero counts and fail the base rules. Blank lines
    are never removed, and null hosts are treated as one host. All input rows are returned, including duplicates.

    The boilerplate table is broadcast if small enough, and otherwise joined on line key, with the same result.
    """
    boilerplate = find_boilerplate_lines(documents, thresholds, host).select("line_key")
    text_key_col = make_temp_column_name()
    line_keys_col = make_temp_column_name()
    if relational.is_broadcastable(boilerplate):
        broadcast_keys = np.sort(boilerplate.toArrow()["line_key"].to_numpy())
        documents = documents.withColumn(line_keys_col, lit(None).cast("array<bigint>"))
    else:
        broadcast_keys = None
        lines = _extract_line_keys(documents, host).selectExpr(
            "text_key", "explode(keys) AS line_key"
        )
        matched = relational.broadcast_or_salted_join(lines, boilerplate, ["line_key"])
        keys_by_text = relational.summarise(
            matched,
            [f"text_key AS {text_key_col}"],
            f"collect_set(line_key) AS {line_keys_col}",
        )
        documents = relational.lookup_join(
            documents.withColumn(text_key_col, _text_key(host)),
            keys_by_text,
            [text_key_col],
            "left",
        )

    def assess_batch(
        texts: pa.Array, hosts: pa.Array, joined_keys: pa.Array
    ) -> Columns:
        boilerplate_keys = (
            np.unique(joined_keys.flatten().to_numpy())
            if broadcast_keys is None
            else broadcast_keys
        )
        return _compute_base_metrics(texts) | _remove_boilerplate_lines(
            texts, hosts, boilerplate_keys
        )

    remaining_words = "(n_words - n_removed_words)"
    below_minimum = f"{remaining_words} < {thresholds.min_words_left} OR 100 * {remaining_words} < {thresholds.min_percent_left} * n_words"
    column_exprs = {
        "clean_text": "coalesce(clean_text, text)",
        "base_failed": f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.repeat_percent} * n_words",
        "depleted": f"n_removed_words > 0 AND ({below_minimum})",
    }
    return (
        annotate(
            documents,
            assess_batch,
            METRICS_SCHEMA,
            "text",
            xxhash64(host),
            line_keys_col,
        )
        .drop(text_key_col, line_keys_col)
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .withColumn("kept", F.expr("NOT (base_failed OR depleted)"))
    )


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return documents that pass ``assess_quality``, with the input columns and boilerplate removed from ``text``."""
    row_col = make_temp_column_name()
    passed = assess_quality(
        documents.select(struct("*").alias(row_col), "text", host), thresholds, host
    ).filter("kept")
    return passed.select(
        col(row_col).withField("text", col("clean_text")).alias(row_col)
    ).select(f"{row_col}.*")


def _text_key(host: str) -> Column:
    return xxhash64(xxhash64(host), "text")


def _group_near_duplicates(
    documents: DataFrame,
    host: str,
    occurrences: DataFrame,
    similarity: Similarity,
    scratch: ScratchFolder,
) -> DataFrame:
    """Materialise a mapping from each ``text_key`` in ``occurrences`` to its near-duplicate ``component_id``."""
    text_keys = scratch.spill(occurrences.selectExpr("text_key AS doc_id").distinct())
    texts = relational.broadcast_or_salted_join(
        documents.select(_text_key(host).alias("doc_id"), "text"), text_keys, ["doc_id"]
    )
    # Clustering reads the texts several times, so materialise them if the join requires a shuffle.
    clusters = cluster_near_duplicates(
        texts if relational.is_broadcastable(text_keys) else scratch.spill(texts),
        similarity,
    )
    return scratch.spill(
        clusters.selectExpr("doc_id AS text_key", "component_id").distinct()
    )


def _extract_line_keys(documents: DataFrame, host: str) -> DataFrame:
    """Return each document's host hash, text key and the distinct keys of its non-blank lines."""

    def compute_line_keys(texts: pa.Array, hosts: pa.Array) -> Columns:
        _, lines, keys = _hash_lines(texts, hosts)
        non_blank = np.flatnonzero(lines.word_counts)
        return {
            "keys": to_list_array(
                keys[non_blank], np.searchsorted(non_blank, lines.bounds)
            )
        }

    hashed = documents.select(
        "text", xxhash64(host).alias("host"), _text_key(host).alias("text_key")
    )
    with_keys = annotate(
        hashed, compute_line_keys, "keys array<bigint>", "text", "host"
    )
    return with_keys.selectExpr("host", "text_key", "array_distinct(keys) AS keys")


def _hash_lines(texts: pa.Array, hosts: pa.Array) -> tuple[Words, Lines, np.ndarray]:
    words = Words(texts, LOWER_CASE_MASK_DIGITS)
    lines = Lines(words)
    return (
        words,
        lines,
        mix_hash(
            words.hash_runs(lines.word_bounds), hosts.to_numpy()[lines.text_of]
        ).view(np.int64),
    )


def _compute_base_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, PRESERVE_CASE)
    lines = Lines(words)
    non_blank = np.flatnonzero(lines.word_counts)
    line_hashes = mix_hash(
        hash_spans(words.raw, lines.starts[non_blank], lines.ends[non_blank]),
        lines.text_of[non_blank],
    )
    duplicate_lines = np.delete(non_blank, np.unique(line_hashes, return_index=True)[1])
    whitespace_counts = (
        np.diff(words.offsets) - 1 - sum_lists(words.ends - words.starts, words.bounds)
    )
    symbol_positions = np.flatnonzero(
        np.frombuffer(words.raw.translate(_IS_SYMBOL), bool)
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_dup_lines": np.bincount(
            lines.text_of[duplicate_lines], minlength=len(texts)
        ),
        "n_repeat_words": sum_lists(
            words.in_repeated_window(REPEAT_WINDOW), words.bounds
        ),
    }


def _remove_boilerplate_lines(
    texts: pa.Array, hosts: pa.Array, boilerplate_keys: np.ndarray
) -> dict:
    """Remove lines whose key is in the sorted ``boilerplate_keys``. ``clean_text`` is null for unchanged texts."""
    words, lines, keys = _hash_lines(texts, hosts)
    is_boilerplate = np.searchsorted(boilerplate_keys, keys, "right") > np.searchsorted(
        boilerplate_keys, keys, "left"
    )
    is_removed = is_boilerplate & (lines.word_counts > 0)
    n_removed_lines = sum_lists(is_removed, lines.bounds)
    clean_texts: list[str | None] = [None] * len(texts)
    for row in np.flatnonzero(n_removed_lines):
        remaining_lines = lines.bounds[row] + np.flatnonzero(
            ~is_removed[lines.bounds[row] : lines.bounds[row + 1]]
        )
        spans = zip(
            lines.starts[remaining_lines].tolist(), lines.ends[remaining_lines].tolist()
        )
        clean_texts[row] = b"\n".join(
            words.raw[start:end] for start, end in spans
        ).decode(errors="replace")
    return {
        "n_removed_lines": n_removed_lines,
        "n_removed_words": sum_lists(is_removed * lines.word_counts, lines.bounds),
        "clean_text": clean_texts,
    }
