"""Parity sketches of shingle sets, which give an upper bound on Jaccard similarity.

Each shingle flips one sketch bit, selected by its hash. Shingles common to two sets flip the same bits, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. For similar sets that difference
is bounded by a known tolerance, so splitting the sketches into more blocks than that guarantees a matching block.

The high bits of a hash select the block and the remaining bits select the position, so blocks are very sparse. Each
block is compressed to 64 bits in one of two linear forms: the XOR of its shingle hashes, to find matching blocks, or an
XOR-folded bitmap, to count differing bits. Compression can only reduce the distance, so there are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skymart.llm.arrays import (
    lengths_to_offsets,
    mix_hash,
    list_parent_indices,
    list_positions,
    reduce_lists,
    find_run_offsets,
    sum_lists,
)
from skymart.llm.tokens import LOWER_CASE, Words


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes, each sorted in ascending order, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of lowercased ``width``-word shingles. A shorter, non-empty text yields one shingle."""
        words = Words(texts, LOWER_CASE)
        _, hashes = words.windows(width)
        counts = np.maximum(words.counts - width + 1, 0)
        short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
        if len(short_rows):
            short_text_words = Words(texts.take(short_rows), LOWER_CASE)
            hashes = np.insert(
                hashes,
                lengths_to_offsets(counts)[short_rows],
                short_text_words.hash_runs(short_text_words.bounds),
            )
            counts[short_rows] = 1
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], sum_lists(is_first, offsets))

    @cached_property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    def take(self, rows: np.ndarray) -> ShingleSets:
        sizes = self.sizes[rows]
        return ShingleSets(
            self.hashes[np.repeat(self.bounds[rows], sizes) + list_positions(sizes)],
            sizes,
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each set, as an int64 array of shape ``(2, n_sets)``."""
        return np.stack(
            [
                sum_lists(part, self.bounds)
                for part in (self.hashes, mix_hash(self.hashes))
            ]
        ).view(np.int64)

    def shared(self, left_row: int, right_row: int) -> int:
        """Return the intersection size of the sets at the two row indices."""
        sets = (
            self.hashes[self.bounds[row] : self.bounds[row + 1]]
            for row in (left_row, right_row)
        )
        return len(np.intersect1d(*sets, assume_unique=True))

    def block_keys(self, bands: np.ndarray, block_counts: np.ndarray) -> np.ndarray:
        """Return a join key for each block of each sketch, hashed from the block's value, position and size band."""
        block_ids = np.repeat(
            bands.astype(np.int64) << 40, block_counts
        ) + list_positions(block_counts)
        return mix_hash(
            self._xor_into_blocks(self.hashes, block_counts), block_ids
        ).view(np.int64)

    def folded_sketches(self, n_blocks: int) -> np.ndarray:
        """Return one sketch row per set, with each block XOR-folded to 64 bits."""
        bits = np.uint64(1) << (self.hashes & np.uint64(63))
        return self._xor_into_blocks(bits, np.full(len(self.sizes), n_blocks)).reshape(
            -1, n_blocks
        )

    def _xor_into_blocks(
        self, values: np.ndarray, block_counts: np.ndarray
    ) -> np.ndarray:
        rows = list_parent_indices(self.sizes)
        offsets = lengths_to_offsets(block_counts)
        block_indices = offsets[rows] + (
            (self.hashes >> np.uint64(33)).view(np.int64) * block_counts[rows] >> 31
        )
        run_offsets = find_run_offsets(block_indices)
        sketches = np.zeros(offsets[-1], np.uint64)
        sketches[block_indices[run_offsets[:-1]]] = reduce_lists(
            np.bitwise_xor, values, run_offsets
        )
        return sketches


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate threshold: at least ``percent`` percent Jaccard similarity on ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.percent not in range(1, 101):
            raise ValueError(
                "A shingle has at least one word, and the percentage is a whole number from 1 to 100."
            )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Two sets are compared in the smaller set's band."""
        return np.unique((1.5 ** np.arange(56)).astype(np.int64))

    def own_bands(self, sizes: np.ndarray) -> np.ndarray:
        """Return the index of the band that contains each set size."""
        return np.searchsorted(self.band_tops, sizes)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and candidate bands.

        A set can match a similar, non-identical set in its own band or in one of the bands just below it.
        """
        min_bands = np.searchsorted(self.band_tops, -(-sizes * self.percent // 100))
        counts = self.own_bands(sizes) - min_bands + 1
        rows = list_parent_indices(counts)
        bands = min_bands[rows] + list_positions(counts)
        can_match = self.tolerance(sizes[rows], bands) > 0
        return rows[can_match], bands[can_match]

    def tolerance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between each set and a similar set compared in the given band."""
        return (
            np.minimum(sizes, self.band_tops[bands])
            * (100 - self.percent)
            // self.percent
        )

    def blocks(self, bands: np.ndarray, multiplier: float) -> np.ndarray:
        """Return the sketch block count for each band: ``multiplier`` times what the pigeonhole principle requires."""
        return np.ceil(
            multiplier * (self.tolerance(self.band_tops[bands], bands) + 1)
        ).astype(np.int64)

    def allows(
        self, left_size: np.ndarray, right_size: np.ndarray, difference: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and symmetric difference meet the similarity threshold."""
        return difference * (100 + self.percent) <= (left_size + right_size) * (
            100 - self.percent
        )
