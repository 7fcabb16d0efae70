from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    SYLLABLES,
    make_arrow_table,
    generate_text,
)


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls in all non-ID columns, duplicates, and empty, unusual and very long texts."""
    languages = [*SYLLABLES, None]
    samples = [
        (f"{generate_text(seed, 40 + seed, lang)}\nFooter 2024", lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text("long", 160_000)]
    samples += [(text, languages[index % 4]) for index, text in enumerate(edge_cases)]
    samples += samples[:5] * 3
    sources = ["b", "a", "É", None, "a", "a", ""]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (doc_id, *row, sources[doc_id % 7], None)
            for doc_id, row in enumerate(samples, -20)
        ],
        labels=[
            (doc_id, [0, 1, 1, None][doc_id % 4], [0, 0, 0, 1, None][doc_id % 5])
            for doc_id in range(-30, 70)
        ],
        benchmark=[
            (10, generate_text(3, 25).upper()),
            (9, generate_text(3, 12)),
            (2, "One, one!"),
            (3, None),
            (4, "..."),
            (5, "😀"),
        ],
        pages=[
            (page_id, [None, "", "http://a.example/x y\r\n"][page_id % 3], row[0])
            for page_id, row in enumerate(samples, -5)
        ],
    )


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
