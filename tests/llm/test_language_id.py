"""Test language profiles against a reference implementation and check accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm import language_id, queries
from skymart.llm.language_id import Encoder, fit_language_profiles, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    read_rows_by_doc_id,
    column,
    generate_text,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_text(seed, 50, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_profiles(
        make_dataframe(
            spark, LABELLED_SCHEMA, [*rows, (None, "nn"), ("123", "dd"), ("kalo", None)]
        )
    )


def compute_reference_profile(text, encoder):
    signs = 1 - 2 * np.unpackbits(
        language_id.letter_vectors(encoder)[0], axis=1
    ).astype(int)
    letters = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    profile = np.zeros(encoder.dimensions)
    for trigram, count in trigrams.items():
        first, second, third = signs[
            language_id.letter_numbers()[list(map(ord, trigram))]
        ]
        profile += (
            (count / trigrams.total()) ** 0.5
            * np.roll(first, 2)
            * np.roll(second, 1)
            * third
        )
    return profile


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    encoder = Encoder(dimensions=64)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 400, language) for language in SYLLABLES),
    ]
    profiles = encoder.bundle(pa.array(texts), np.arange(len(texts)))
    np.testing.assert_allclose(
        profiles,
        [compute_reference_profile(text, encoder) for text in texts],
        atol=1e-4,
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    documents = read_rows_by_doc_id(sample_dir, "documents")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert len(rows) == len(documents)
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_prediction_uses_full_text_and_ignores_non_letters(spark, profiles):
    long_text = generate_text(0, 20_000, "aa") + " " + generate_text(0, 150_000, "bb")
    texts = [None, "", "12 #! 😀", long_text, "МИР", "МИР"]
    predictions_df = identify_languages(
        add_conflicting_columns(
            make_documents(spark, texts), "score", "lang", "lang_pred"
        ),
        profiles,
    )
    assert profiles.languages == ["aa", "bb", "cc"]
    assert column(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
        "cc",
    ]
    assert column(predictions_df, "score")[:3] == [0, 0, 0] and set(
        column(predictions_df, "a.b c")
    ) == {"mine"}


@pytest.mark.parametrize(
    ("rows", "expected"), [([("kalo", "zz"), ("kalo", "yy")], "yy"), ([], "und")]
)
def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, rows, expected
):
    profiles = fit_language_profiles(make_dataframe(spark, LABELLED_SCHEMA, rows))
    assert column(
        identify_languages(make_documents(spark, ["kalo"]), profiles), "lang_pred"
    ) == [expected]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        fit_language_profiles(
            make_dataframe(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")])
        )
