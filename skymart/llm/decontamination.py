"""Detect and remove evaluation benchmark contamination in training documents.

Texts are normalised by lower-casing A-Z and splitting into words on non-alphanumeric ASCII characters.
The benchmark's word n-grams are broadcast as a hash index. Tasks compute a rolling hash of every document n-gram and
verify each hash match against the actual words, so hash collisions never cause false positives.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    translate,
)

from skymart.llm.arrays import to_list_array, list_positions
from skymart.llm.batches import (
    Columns,
    annotate,
    split_into_chunks,
    make_temp_column_name,
)
from skymart.llm.tokens import ALPHANUMERIC, Words, extract_spans
from skymart.sources.scratch import ScratchFolder, spill

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint>>"
CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}, clean_text string"


def extract_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct n-grams of each ``item_id``, each as a ``phrase`` of ``width`` normalised words."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    return (
        benchmark.select(
            coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
            words.alias("words"),
        )
        .selectExpr("*", f"least(size(words), {window_words}) AS width")
        .filter("size(words) > 0")
        .selectExpr("*", "explode(sequence(1, size(words) - width + 1)) AS first")
        .selectExpr(
            "item_id", "width", "array_join(slice(words, first, width), ' ') AS phrase"
        )
        .distinct()
    )


class NgramIndex:
    """Index of the benchmark n-grams of one width: sorted hashes with parallel arrays of phrases and item ids."""

    def __init__(self, width: int, ngrams: pa.Table):
        grouped = (
            ngrams.filter(pc.field("width") == width)
            .group_by("phrase")
            .aggregate([("item_id", "list")])
        )
        phrases = grouped["phrase"].combine_chunks()
        hashes = np.concatenate(
            [
                Words(phrases[chunk], ALPHANUMERIC).windows(width)[1]
                for chunk in split_into_chunks(phrases)
            ]
        )
        order = np.argsort(hashes)
        self.width, self.hashes = width, hashes[order]
        self.phrases = phrases.take(order).cast(pa.large_binary())
        self.items = grouped["item_id_list"].combine_chunks().take(order)
        # A lookup table of hash prefixes filters out nearly all non-matching n-grams before the binary search.
        prefix_bits = len(hashes).bit_length() + 4
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[hashes >> self.shift] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and the index entry of every verified n-gram match."""
        starts, hashes = words.windows(self.width)
        candidates = np.flatnonzero(
            self.occupied[(hashes >> self.shift).view(np.int64)]
        )
        lo, hi = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[candidates], hi - lo)
        entries = np.repeat(lo, hi - lo) + list_positions(hi - lo)
        word_indices, inverse = np.unique(
            (starts[:, None] + np.arange(self.width)).ravel(), return_inverse=True
        )
        tokens = extract_spans(
            words.data, words.starts[word_indices], words.ends[word_indices]
        ).take(inverse)
        token_lists = to_list_array(tokens, np.arange(len(starts) + 1) * self.width)
        phrases = pc.binary_join(token_lists, pa.scalar(b" ", tokens.type))
        is_match = pc.equal(phrases, self.phrases.take(entries)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], entries[is_match]


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing the n-gram overlap of each full ``text`` with the benchmark (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The new columns are
    ``n_words``; ``n_hit``, the number of words covered by any match; ``item_ids``, sorted as strings; ``spans``, the
    zero-based, end-exclusive ranges of matched words; and ``clean_text``, the text with those spans removed.

    The corpus is never shuffled. If the n-grams exceed ``max_broadcast_bytes``, they are hash-partitioned into shards
    of that size and the corpus is scanned once per shard, with the same result.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing. Items with the same id
    count as one, and a null id is treated as the empty string. All document rows are preserved, including duplicates.
    """
    marked = documents.withColumns(
        {
            "item_ids": lit(None).cast("array<string>"),
            "spans": lit(None).cast(SPANS_TYPE),
        }
    )
    shard = None
    for ngram_indexes in _iter_index_shards(
        extract_benchmark_ngrams(benchmark, window_words), max_broadcast_bytes
    ):
        if shard is not None:
            marked = spill(marked.drop("clean_text"))
            shard.unpersist()
        shard = documents.sparkSession.sparkContext.broadcast(ngram_indexes)
        marked = annotate(
            marked,
            partial(_scan_shard, shard),
            CONTAMINATION_SCHEMA,
            "text",
            "item_ids",
            "spans",
        )
    return marked.withColumn("clean_text", coalesce("clean_text", "text"))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove benchmark passages from the documents, preserving the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_hit_share`` (by default, on any match). Matched
    spans are removed from the rest. Documents without matches, including null and empty ones, are returned unchanged.
    """
    row_col = make_temp_column_name()
    marked = mark_contamination(
        documents.select(struct("*").alias(row_col), "text"), benchmark, window_words
    )
    filtered = marked.filter(col("n_hit") <= max_hit_share * col("n_words"))
    return filtered.select(
        col(row_col).withField("text", col("clean_text")).alias(row_col)
    ).select(f"{row_col}.*")


def _iter_index_shards(ngrams: DataFrame, max_bytes: int) -> Iterator[list[NgramIndex]]:
    with ScratchFolder(ngrams.sparkSession) as scratch:
        materialized = scratch.spill(ngrams, "windows")
        total_bytes = (
            materialized.selectExpr(
                "sum(octet_length(phrase) + octet_length(item_id) + 48)"
            ).first()[0]
            or 1
        )
        n_shards = math.ceil(total_bytes / max_bytes)
        for shard_id in range(n_shards):
            shard = materialized.filter(
                f"pmod(xxhash64(phrase, item_id), {n_shards}) = {shard_id}"
            ).toArrow()
            yield [
                NgramIndex(width, shard)
                for width in pc.unique(shard["width"]).to_pylist()
            ]


def _scan_shard(
    shard: Broadcast[list[NgramIndex]],
    texts: pa.Array,
    known_items: pa.Array,
    known_spans: pa.Array,
) -> Columns:
    """Match the texts against one shard and merge the results with those from previous shards."""
    words = Words(texts, ALPHANUMERIC)
    item_ids = [set(row_items or ()) for row_items in known_items.to_pylist()]
    spans = [
        [tuple(span.values()) for span in row_spans or ()]
        for row_spans in known_spans.to_pylist()
    ]
    for ngram_index in shard.value:
        starts, entries = ngram_index.find(words)
        rows = words.text_of[starts]
        entries_by_row = defaultdict(set)
        for row, start, entry in zip(
            rows.tolist(), (starts - words.bounds[rows]).tolist(), entries.tolist()
        ):
            spans[row].append((start, start + ngram_index.width))
            entries_by_row[row].add(entry)
        for row, row_entries in entries_by_row.items():
            item_ids[row].update(
                ngram_index.items.take(list(row_entries)).flatten().unique().to_pylist()
            )
    spans = [_merge_spans(row_spans) for row_spans in spans]
    return {
        "n_words": words.counts,
        "n_hit": [sum(end - start for start, end in row_spans) for row_spans in spans],
        "item_ids": [sorted(row_items) for row_items in item_ids],
        "spans": spans,
        "clean_text": [
            _remove_spans(words, row, row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ],
    }


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> str:
    starts, ends = (np.array(spans) + words.bounds[row]).T
    clean_ranges = zip(
        [words.offsets[row], *words.ends[ends - 1]],
        [*words.starts[starts], words.offsets[row + 1] - 1],
    )
    return b"".join(words.raw[start:stop] for start, stop in clean_ranges).decode(
        errors="replace"
    )
