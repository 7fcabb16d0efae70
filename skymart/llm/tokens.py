"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts.

Words, lines and n-grams are compared by 64-bit hashes, so a collision occurs about once in 10^19 comparisons.
"""

from __future__ import annotations

import string
import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skymart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix_hash,
    list_parent_indices,
    list_positions,
    sum_lists,
)

SPACE, NEWLINE = ord(" "), ord("\n")
_ASCII_NON_ALPHANUMERIC = "".join(
    char for char in map(chr, range(128)) if not char.isalnum()
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _make_translation_table(
    separators: str, from_chars: str = "", to_chars: str = ""
) -> bytes:
    return bytes.maketrans(
        (separators + from_chars).encode(), (" " * len(separators) + to_chars).encode()
    )


# Translation tables for tokenisation. Each maps separators to spaces and may normalise other ASCII characters.
PRESERVE_CASE = _make_translation_table(string.whitespace)
LOWER_CASE = _make_translation_table(
    string.whitespace, string.ascii_uppercase, string.ascii_lowercase
)
LOWER_CASE_MASK_DIGITS = _make_translation_table(
    string.whitespace,
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + "0" * 10,
)
ALPHANUMERIC = _make_translation_table(
    _ASCII_NON_ALPHANUMERIC, string.ascii_uppercase, string.ascii_lowercase
)


class Words:
    """A text column tokenised into words, in order. Null texts have no words.

    ``raw`` holds the newline-terminated texts at ``offsets``; ``data`` is ``raw`` with the translation table applied.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's offsets into the word arrays.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.raw, self.offsets = concatenate_texts(texts, b"\n")
        self.data = self.raw.translate(translation_table)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != SPACE, prepend=False)
        )
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return list_parent_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a text."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        rolling_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += self.hashes[offset : offset + num_windows]
        window_starts = np.flatnonzero(self.remaining >= width)
        return window_starts, mix_hash(rolling_hashes[window_starts])

    def hash_runs(self, bounds: np.ndarray) -> np.ndarray:
        """Hash each consecutive word sequence delimited by ``bounds``."""
        return sum_lists(
            mix_hash(self.hashes + list_positions(np.diff(bounds)).view(np.uint64)),
            bounds,
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``width`` words that repeats within the same text."""
        window_starts, hashes = self.windows(width)
        keys = hashes + self.text_of[window_starts].view(np.uint64)
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = window_starts[
            np.concatenate([order[duplicates], order[duplicates + 1]])
        ]
        covered = np.zeros(len(self.starts), bool)
        for offset in range(width):
            covered[repeated_starts + offset] = True
        return covered


def concatenate_texts(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their offsets. Nulls are treated as empty."""
    dtype = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(dtype).fill_null(b""),
        pa.scalar(terminator, dtype),
        pa.scalar(b"", dtype),
    )
    _, offsets_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span, of any length, in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix_hash(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * list_positions(tail_counts) + 8
    tail_blocks = (
        blocks[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] = mix_hash(
        hashes[long_spans],
        sum_lists(
            mix_hash(tail_blocks, block_offsets), lengths_to_offsets(tail_counts)
        ),
    )
    return hashes


def extract_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the ``data[start:end]`` spans as an Arrow binary array."""
    lengths = ends - starts
    content = np.frombuffer(data, np.uint8)[
        np.repeat(starts, lengths) + list_positions(lengths)
    ]
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> tuple[np.ndarray, np.ndarray]:
    """Return every Unicode code point as an integer and as a character, for building lookup tables."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return codes, codes.view("U1")
