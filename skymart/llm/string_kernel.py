"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for short strings, and its Nystrom approximation.

Similarity is based on shared three-character subsequences, which need not be contiguous. Each skipped character
multiplies a match's weight by a decay factor, so "idiot" remains similar to "idxiot" and "idiiot". Kernel values are
cosine-normalised. Only letters and digits are used, and a boundary marker is added at both ends of each word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from skymart.llm.arrays import lengths_to_offsets, list_parent_indices, list_positions
from skymart.llm.tokens import NEWLINE, all_characters, code_points, concatenate_texts

SYMBOL_BITS, END_MARK = 7, 1
# Longer words are split into sliding windows of this many symbols, with 50% overlap.
WINDOW = 16
STRINGS_PER_BATCH = 512


@dataclass(frozen=True)
class Strings:
    """Encoded strings of 3 to ``WINDOW`` symbols, stored as spans of one flat array."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> tuple[Strings, np.ndarray]:
        """Return the words' sliding windows and per-word window offsets. Words with no letters or digits yield none."""
        text = (
            "\n" + concatenate_texts(words, b"\n")[0].decode(errors="replace").lower()
        )
        symbols = symbol_numbers()[code_points(text)]
        symbols = symbols[symbols > 0]
        boundaries = np.flatnonzero(symbols == END_MARK)
        lengths = np.diff(boundaries) + 1
        stride = WINDOW // 2
        max_starts = np.maximum(lengths - WINDOW, 0)
        window_counts = (lengths > 2) * (1 - (-max_starts // stride))
        word_indices = list_parent_indices(window_counts)
        starts = boundaries[word_indices] + np.minimum(
            list_positions(window_counts) * stride, max_starts[word_indices]
        )
        return cls(
            symbols, starts, np.minimum(lengths[word_indices], WINDOW)
        ), lengths_to_offsets(window_counts)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, rows: np.ndarray) -> Strings:
        return Strings(self.symbols, self.starts[rows], self.lengths[rows])

    def beginnings(self, length: int) -> np.ndarray:
        """Return each string's ``length``-symbol prefix as a zero-padded byte string for comparison."""
        positions = np.arange(length)
        padded = self.symbols.take(self.starts[:, None] + positions, mode="clip") * (
            positions < self.lengths[:, None]
        )
        return padded.view(f"S{length}").ravel()

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length strings as row indices and a symbol matrix with one column per string."""
        for length in np.flatnonzero(np.bincount(self.lengths)):
            matching_rows = np.flatnonzero(self.lengths == length)
            for start in range(0, len(matching_rows), STRINGS_PER_BATCH):
                rows = matching_rows[start : start + STRINGS_PER_BATCH]
                yield rows, self.symbols[self.starts[rows] + np.arange(length)[:, None]]


@cache
def symbol_numbers() -> np.ndarray:
    """Return a lookup table from code point to symbol ID, with 0 for ignored characters.

    Non-ASCII letters can share an ID, but not within the same alphabet.
    """
    codes, characters = all_characters()
    ascii_codes = code_points(string.digits + string.ascii_lowercase)
    first_shared_id = END_MARK + 1 + len(ascii_codes)
    symbols = (
        first_shared_id + codes % ((1 << SYMBOL_BITS) - first_shared_id)
    ) * np.char.isalnum(characters)
    symbols[ascii_codes], symbols[NEWLINE] = (
        np.arange(END_MARK + 1, first_shared_id),
        END_MARK,
    )
    return symbols.astype(np.uint8)


@cache
def _index_triples(length: int) -> np.ndarray:
    return np.array(list(combinations(range(length), 3))).T


def extract_subsequences(
    symbols: np.ndarray, decay: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed codes and gap-decay weights of all three-symbol subsequences in each column."""
    first, second, third = _index_triples(len(symbols))
    symbols_int32 = symbols.astype(np.int32)
    codes = (symbols_int32 << 2 * SYMBOL_BITS)[first]
    codes |= (symbols_int32 << SYMBOL_BITS)[second]
    codes |= symbols_int32[third]
    return codes, (decay ** (third - first - 2)).astype(np.float32)


def compute_kernel_norms(symbols: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``sqrt(K(x, x))`` for each column by dynamic programming over matching subsequences of growing length."""
    length = len(symbols)
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    decay_matrix = np.tril(decay ** gaps.clip(0), -1).astype(np.float32)
    matches = suffix_weights = (symbols[:, None] == symbols).astype(np.float32)
    for _ in range(2):
        suffix_weights = decay_matrix @ (
            decay_matrix @ suffix_weights.reshape(length, -1)
        ).reshape(matches.shape)
        suffix_weights *= matches
    return np.sqrt(suffix_weights.reshape(length * length, -1).sum(axis=0))


class NystromMap:
    """Feature map whose dot products approximate the kernel, built from kernel values against a few landmarks."""

    def __init__(self, landmarks: Strings, decay: float):
        self.decay = decay
        batches = [
            (rows, symbols, *extract_subsequences(symbols, decay))
            for rows, symbols in landmarks.batches()
        ]
        self.codes = np.unique(
            np.concatenate([codes.ravel() for _, _, codes, _ in batches])
        )
        # Subsequences that occur in no landmark map to a trailing row of zeros.
        self.row_of = np.full(1 << 3 * SYMBOL_BITS, len(self.codes), np.int32)
        self.row_of[self.codes] = np.arange(len(self.codes))
        self.landmarks = np.zeros((len(self.codes) + 1, len(landmarks)), np.float32)
        for rows, symbols, codes, weights in batches:
            np.add.at(
                self.landmarks,
                (self.row_of[codes], rows),
                weights[:, None] / compute_kernel_norms(symbols, decay),
            )
        eigvals, eigvecs = np.linalg.eigh(
            (self.landmarks.T @ self.landmarks).astype(np.float64)
        )
        self.whitening = (
            eigvecs[:, eigvals > 1e-3] / np.sqrt(eigvals[eigvals > 1e-3])
        ).astype(np.float32)

    def kernel(self, strings: Strings) -> np.ndarray:
        """Return the normalised kernel matrix between the strings and the landmarks."""
        values = np.empty((len(strings), self.landmarks.shape[1]), np.float32)
        for rows, symbols in strings.batches():
            codes, weights = extract_subsequences(symbols, self.decay)
            products = [
                weights @ self.landmarks[code_rows]
                for code_rows in self.row_of[codes.T]
            ]
            values[rows] = products / compute_kernel_norms(symbols, self.decay)[:, None]
        return values

    def coordinates(self, strings: Strings) -> np.ndarray:
        return self.kernel(strings) @ self.whitening

    def function(self, weights: np.ndarray, bias: float) -> KernelFunction:
        """Convert a linear model on these features to a function whose cost is independent of the landmark count."""
        landmark_weights = self.whitening @ weights.astype(np.float32)
        return KernelFunction(
            self.decay, self.codes, self.landmarks[:-1] @ landmark_weights, bias
        )


@dataclass(frozen=True)
class KernelFunction:
    """A weighted sum of landmark kernels plus a bias, stored as one weight per landmark subsequence."""

    decay: float
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, strings: Strings) -> np.ndarray:
        weight_table = np.zeros(1 << 3 * SYMBOL_BITS, np.float32)
        values = np.empty(len(strings))
        weight_table[self.codes] = self.weights
        for rows, symbols in strings.batches():
            codes, weights = extract_subsequences(symbols, self.decay)
            values[rows] = (
                weights
                @ weight_table.take(codes)
                / compute_kernel_norms(symbols, self.decay)
            )
        return values + self.bias
