"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar (+1/-1) vector. An n-gram is encoded by rotating each letter vector by its
position and multiplying them element-wise (binding). A text profile is the sum of its n-gram vectors (bundling), and a
language prototype is the sum of its text profiles. Texts are classified by highest cosine similarity to a prototype.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skymart.llm.arrays import list_parent_indices, find_run_offsets
from skymart.llm.batches import Columns, annotate, iter_chunks, map_batches
from skymart.llm.tokens import all_characters, code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# An n-gram of up to four letters and its text's index within the chunk are packed into one 64-bit integer.
LETTER_BITS, TEXT_BITS = 12, 14
# Number of n-gram vectors unpacked per matrix multiplication.
NGRAMS_PER_PRODUCT = 512


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors. Cosine noise is about ``dimensions ** -0.5``; similar languages need more dimensions."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.ngram <= 4:
            raise ValueError("An n-gram has one to four letters.")

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group, with group ``g`` in row ``g``. Texts without letters contribute nothing."""
        ngrams, text_indices, weights = self._weighted_ngrams(texts)
        offsets = find_run_offsets(ngrams)
        sums = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        for start in range(0, len(offsets) - 1, NGRAMS_PER_PRODUCT):
            block_offsets = offsets[start : start + NGRAMS_PER_PRODUCT + 1]
            block = slice(block_offsets[0], block_offsets[-1])
            width = len(block_offsets) - 1
            flat_indices = group_ids[text_indices[block]] * width + list_parent_indices(
                np.diff(block_offsets)
            )
            weight_matrix = np.bincount(
                flat_indices, weights[block], len(sums) * width
            ).reshape(-1, width)
            sums += weight_matrix.astype(np.float32) @ self._bind(
                ngrams[block_offsets[:-1]]
            )
        return sums

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode packed n-grams as bipolar vectors. XOR of the sign bits is equivalent to multiplying the signs."""
        bits = 0
        for position, vectors in enumerate(letter_vectors(self)):
            bits = (
                bits
                ^ vectors[ngrams >> LETTER_BITS * position & (1 << LETTER_BITS) - 1]
            )
        return (
            1 - 2 * np.unpackbits(bits, axis=1, count=self.dimensions).view(np.int8)
        ).astype(np.float32)

    def _weighted_ngrams(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (n-gram, text index) pairs, sorted by n-gram, and their weights.

        A weight is the square root of the n-gram's relative frequency in the text. This gives all profiles a similar
        norm and keeps heavily repeated words from dominating.
        """
        padded = [
            f" {(text or b'').decode(errors='replace').lower()} "
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        letters = letter_numbers()[code_points("".join(padded))]
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.uint16), [len(text) for text in padded]
        )
        keep_mask = letters > 0
        keep_mask[1:] |= letters[:-1] > 0
        letters = letters[keep_mask].astype(np.int64)
        text_indices = text_indices[keep_mask]
        ngrams = letters.copy()
        for lag in range(1, self.ngram):
            ngrams[lag:] |= (
                letters[:-lag] * (text_indices[lag:] == text_indices[:-lag])
                << LETTER_BITS * lag
            )
        pairs = np.sort(ngrams << TEXT_BITS | text_indices)
        offsets = find_run_offsets(pairs)
        pairs = pairs[offsets[:-1]]
        ngrams_per_text = np.bincount(text_indices)
        text_indices = pairs & (1 << TEXT_BITS) - 1
        return (
            pairs >> TEXT_BITS,
            text_indices,
            np.sqrt(np.diff(offsets) / ngrams_per_text[text_indices]),
        )


@cache
def letter_numbers() -> np.ndarray:
    """Map code points to letter IDs. Non-letters map to 0, the word separator. IDs collide in large scripts."""
    codes, characters = all_characters()
    half = 1 << LETTER_BITS - 1
    return (
        np.where(codes < half, codes, half + codes % half) * np.char.isalpha(characters)
    ).astype(np.uint16)


@cache
def letter_vectors(encoder: Encoder) -> list[np.ndarray]:
    """Return the random letter vectors as packed sign bits, rotated by each offset from the end of an n-gram."""
    signs = np.random.default_rng(encoder.seed).integers(
        0, 2, (1 << LETTER_BITS, encoder.dimensions), np.uint8
    )
    return [
        np.packbits(np.roll(signs, position, axis=1), axis=1)
        for position in range(encoder.ngram)
    ]


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalised prototype per language, in alphabetical order."""

    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        profiles = self.encoder.bundle(texts, np.arange(len(texts)))
        # Round to suppress float32 error, which depends on the other texts in the chunk.
        similarities = (
            _l2_normalise(profiles.astype(np.float64)) @ self.prototypes.T
        ).round(5)
        predictions = np.array(self.languages, object)[similarities.argmax(axis=1)]
        return {
            "lang_pred": np.where(profiles.any(axis=1), predictions, UNDETERMINED),
            "score": similarities.max(axis=1).clip(0, 1),
        }


def fit_language_profiles(
    labelled_df: DataFrame, encoder: Encoder = Encoder()
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from all labelled ``text`` values.

    Each task pre-aggregates its rows and Spark sums the partial vectors, so a dominant language causes no skew. Rows
    with a null language or no letters are ignored, and duplicate rows are counted each time. To bound the model size,
    more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """

    def bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(encoder.dimensions))
        for chunk in iter_chunks(batches):
            languages = chunk["lang"].dictionary_encode()
            profiles = encoder.bundle(chunk["text"], languages.indices.to_numpy())
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                if profile.any():
                    sums[language] += profile
        for language, profile in sums.items():
            yield {
                "lang": [language] * len(profile),
                "position": np.arange(len(profile)),
                "value": profile,
            }

    train_df = labelled_df.select("text", col("lang").cast("string")).dropna()
    partial_sums_df = map_batches(
        train_df, bundle_by_language, "lang string, position int, value double"
    )
    limit = MAX_LANGUAGES * encoder.dimensions
    totals = (
        partial_sums_df.groupBy("lang", "position")
        .agg(F.sum("value").alias("value"))
        .limit(limit + 1)
        .toArrow()
    )
    if totals.num_rows > limit:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    totals = totals.sort_by([("lang", "ascending"), ("position", "ascending")])
    prototypes = _l2_normalise(
        totals["value"].to_numpy().reshape(-1, encoder.dimensions)
    )
    return LanguageProfiles(
        encoder, totals["lang"].to_pylist()[:: encoder.dimensions], prototypes
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` in [0, 1], based only on the full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties are
    broken alphabetically. All rows are preserved, including duplicates, and there is no shuffle.
    """
    return annotate(
        documents, profiles.predict, "lang_pred string, score double", "text"
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)
