"""Tests for the vectorised tokeniser, checked against a regex reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.llm import tokens
from skymart.llm.batches import split_into_chunks
from skymart.llm.decontamination import WORD_PATTERN
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\t",
    ",",
    "é",
    "\x00",
    "😀",
    "abcdefgh",
    " ",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def read(texts, normalisation=tokens.LOWER_CASE):
    return tokens.Words(pa.array(["cut away", *texts], pa.string())[1:], normalisation)


@hypothesis_settings
@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [(tokens.LOWER_CASE, r"[^\x20\x09-\x0D]+"), (tokens.ALPHANUMERIC, WORD_PATTERN)]
    ),
)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts, token_config):
    words = read(texts, token_config[0])
    expected = [words_of(text, token_config[1]) for text in texts]
    decoded_words = [
        word.decode()
        for word in tokens.extract_spans(
            words.data, words.starts, words.ends
        ).to_pylist()
    ]
    assert decoded_words == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(decoded_words, words.hashes)))
        == len(set(decoded_words))
        == len(set(words.hashes))
    )


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_detects_repeated_ngrams_only_within_each_text(texts):
    expected = []
    for words in map(words_of, texts):
        bigrams = list(zip(words, words[1:]))
        repeated_positions = {
            i + offset
            for i, bigram in enumerate(bigrams)
            if Counter(bigrams)[bigram] > 1
            for offset in (0, 1)
        }
        expected += [i in repeated_positions for i in range(len(words))]
    assert read(texts).in_repeated_window(2).tolist() == expected


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(np.unique(read(variants).hashes)) == 100


def test_chunks_cover_all_rows_and_respect_row_limit():
    chunks = split_into_chunks(pa.array([None] * 10_000 + ["x" * 3_000_000, ""]))
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(10_002)
    )
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 4096
