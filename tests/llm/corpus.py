"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import read_rows
from tests.compare import assert_same_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SYLLABLES = {
    "aa": "ka lo mi ne su ra te vo pa li".split(),
    "bb": "sch ung ver eit ich auf den ber öst üle".split(),
    "cc": "при вет мир до ма ко ше на ло си".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34",
    "#*$%&|<>",
    "A a A a A a",
    "É é é é",
    "😀 😀😀",
    "a\x00b \x00",
    "one\r\none\r\none\n one\none",
    "x" * 5000,
    "\x1c\x85 中文没有空格",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_TO_LOWER))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows)).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single source and sequential IDs starting at 0."""
    return make_dataframe(
        spark,
        "doc_id bigint, text string, source string",
        ((*pair, "s") for pair in enumerate(texts)),
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "a.b c"], lit("mine")))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_rows_by_doc_id(data_dir: str, table: str) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(data_dir, table)}


def assert_columns_match_sql(
    result_df: DataFrame, sql: str, data_dir: str, **views: pa.Table
) -> None:
    """Assert that types and rows match the SQL result, comparing only the columns the query returns."""
    with duckdb.connect() as conn:
        for name, schema in SCHEMAS.items():
            conn.register(
                name,
                make_arrow_table(
                    schema, (row.values() for row in read_rows(data_dir, name))
                ),
            )
        for name, view in views.items():
            conn.register(name, view)
        expected = pa.table(conn.sql(sql))
    actual = result_df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )
