"""Tests for boilerplate removal and the base quality rules, checked against SQL and hand-computed cases."""

import re

import pytest

from skymart.llm import queries
from skymart.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    assess_quality,
)
from tests.compare import assert_same_rows
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    assert_columns_match_sql,
    column,
    generate_text,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
)

LIMITS = QualityThresholds(
    line_documents=2, min_words=2, min_words_left=2, min_percent_left=0
)
HOST_TEXT_PAIRS = [
    ("a", "Page 1 of 9\nfirst own\n\nlines"),
    ("a", "second text\npage 2  OF 7"),
    ("a", "Page 3 of 3\nlittle"),
    ("b", "Page 1 of 9\nPage 1 of 9\nonly two texts of this host have that line"),
    ("b", "Page 1 of 9\nso it stays"),
    *[("c", "a text that was copied")] * 4,
    *[(None, f"menu\nno host {name}") for name in "xyz"],
    ("a", None),
    ("a", ""),
]


def test_quality_metrics_and_filter_results_match_sql(spark, corpus_dir):
    result = queries.line_quality(spark, corpus_dir)
    assert_columns_match_sql(result, queries.LINE_QUALITY_SQL, corpus_dir)
    assert not result.filter("kept AND n_removed_lines > 0").isEmpty()


@pytest.mark.parametrize("joined", [False, True], ids=["broadcast", "joined"])
def test_removes_boilerplate_per_host_and_drops_short_documents(spark, request, joined):
    if joined:
        request.getfixturevalue("nothing_is_small")
    input_df = make_dataframe(
        spark,
        "doc_id bigint, site string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(HOST_TEXT_PAIRS)],
    )
    documents = add_conflicting_columns(
        input_df, "kept", "host", "line_key", "clean_text"
    )
    filtered_df = apply_quality_rules(documents, LIMITS, host="site")
    assert filtered_df.columns == documents.columns
    unchanged_texts = [text for _, text in HOST_TEXT_PAIRS[3:9]]
    null_host_texts = ["no host x", "no host y", "no host z"]
    assert column(filtered_df, "text") == [
        "first own\n\nlines",
        "second text",
        *unchanged_texts,
        *null_host_texts,
    ]


def test_boilerplate_line_must_exceed_host_percentage_threshold(spark):
    texts = [
        f"{generate_text(doc_id, 3)}\n{'common' if doc_id < 6 else 'rarer' if doc_id < 11 else ''}"
        for doc_id in range(50)
    ]
    quality_df = assess_quality(
        make_documents(spark, texts),
        QualityThresholds(line_documents=2, line_percent=10),
    )
    assert column(quality_df, "n_removed_lines") == [1] * 6 + [0] * 44


def test_removes_boilerplate_but_preserves_near_duplicates_on_large_host(
    spark, tmp_path
):
    # Synthetic data: 3,000 unrelated texts, a few with footers, and 50 near-duplicates of one article.
    footers = (
        ["All rights reserved."] * 22
        + ["in five"] * 5
        + ["in four"] * 4
        + ["fifth"] * 4
        + ["fourth"] * 3
    )
    texts = [
        f"{generate_text(seed, 60)}\n{footer}"
        for seed, footer in enumerate(footers + [""] * (3000 - len(footers)))
    ]
    article = [generate_text(f"paragraph {i}", 30) for i in range(8)]
    for seed in range(50):
        edited_lines = [
            f"{line} {generate_text(seed, 2, 'bb')}" if i == seed % 8 else line
            for i, line in enumerate(article)
        ]
        texts.append("\n".join([*edited_lines, "fifth", "fourth"]))
    corpus_path = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "aa", "s", len(text)) for doc_id, text in enumerate(texts)
        ],
    )
    result = queries.line_quality(spark, corpus_path)
    assert (
        column(result, "n_removed_lines")
        == [1] * 27 + [0] * 4 + [1] * 4 + [0] * 2965 + [1] * 50
    )
    assert all(column(result, "kept"))
    assert_columns_match_sql(result, queries.LINE_QUALITY_SQL, corpus_path)


def test_deduplicates_documents_before_counting_lines(spark, stored_plans):
    # Synthetic rows with duplicate and null ids, hosts and texts. Only the null host has "menu" in three distinct texts.
    rows = [(1, "a", "menu\none")] * 3 + [
        (1, "a", "menu\ntwo"),
        (None, "a", None),
        (2, "a", ""),
        (2, None, None),
    ]
    rows += [(3, None, f"menu\n{name}") for name in "xxyz"]
    quality_df = assess_quality(
        make_dataframe(spark, "doc_id bigint, source string, text string", rows), LIMITS
    )
    expected = [(*row, int(row[0] == 3)) for row in rows]
    assert_same_rows(
        quality_df.select("doc_id", "source", "text", "n_removed_lines").collect(),
        expected,
    )
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", "\n".join(stored_plans))
    assert shuffles and not any(
        "line_key" in keys and "text_key" in keys for keys in shuffles
    )


def test_base_quality_metrics_and_thresholds(spark):
    def generate_unique_words(count: int) -> str:
        return " ".join(f"w{chr(0x4E00 + i)}" for i in range(count))

    repetitive_texts = [
        "x " * 25 + generate_unique_words(25),
        "x " * 26 + generate_unique_words(25),
    ]
    texts = [
        "é# b c\n \né# b c\né# b c ",
        generate_unique_words(49),
        generate_unique_words(50),
        *repetitive_texts,
    ]
    quality_df = assess_quality(make_documents(spark, texts))
    first_doc_metrics = quality_df.filter("doc_id = 0").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert first_doc_metrics.collect() == [(9, 12, 3, 1, 9)]
    assert column(quality_df, "kept") == [False, False, True, True, False]
