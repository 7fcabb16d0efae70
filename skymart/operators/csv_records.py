"""Parse lines from multiple CSV files, each with its own header, into records.

Input rows have ``file_name``, ``line_no`` and ``line_text``. Each line is joined to its file's header and then split,
so one large file gets the same parallelism as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skymart.functions.csv_text import (
    extract_fields,
    number_value,
    tokenise_line,
    text_value,
    unquote,
)
from skymart.model import FLAG_COLUMNS, MEASURES, SOURCE_COLUMNS, raw_name
from skymart.operators.numbering import number_aggregated_rows
from skymart.operators.relational import (
    filter_by_values,
    lookup_join,
    materialise,
    repartition_for_parallelism,
    summarise,
    with_expensive_column,
)

LINE_KEY_COLUMNS = ("file_name", "line_no")
IS_ROW = "line_kind IN ('short', 'full')"
IS_REJECTED = "line_kind IN ('broken', 'wide')"

_NUMERIC_COLUMNS = {*map(raw_name, MEASURES), *FLAG_COLUMNS}
_LINE_KIND = """
    CASE WHEN line_text = '' THEN 'empty'
         WHEN fields IS NULL THEN 'broken'
         WHEN line_no = header_no THEN 'header'
         WHEN size(fields) < width THEN 'short'
         WHEN size(fields) = width THEN 'full'
         ELSE 'wide' END
"""


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` into ``fields``, preserving quotes. Empty or badly quoted lines yield null."""
    tokenised_df = lines_df.selectExpr("*", f"{tokenise_line('line_text')} AS pieces")
    return with_expensive_column(tokenised_df, "fields", extract_fields("pieces")).drop(
        "pieces"
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its header line number, raw column names (``written``) and trimmed ``names``.

    The header is the first well-formed, non-empty line; a file without one has a null line number and no names. Line 1
    is tried first because Parquet predicate pushdown can skip the remaining text. Only files that don't start with a
    header are scanned in full.
    """
    candidates_df = _get_header_candidates(lines_df.filter("line_no <= 1"))
    header_lines_df = _select_first_header(
        candidates_df.unionByName(
            lines_df.select("file_name").distinct(), allowMissingColumns=True
        )
    )
    unresolved_df = header_lines_df.filter("header IS NULL").select("file_name")
    if not unresolved_df.isEmpty():
        header_lines_df = _select_first_header(
            header_lines_df.union(
                _get_header_candidates(filter_by_values(lines_df, unresolved_df))
            )
        )
    raw_names_expr = (
        f"coalesce(transform(fields, field -> {unquote('field')}), array()) AS written"
    )
    headers_df = with_fields(header_lines_df.selectExpr("file_name", "header.*"))
    headers_df = headers_df.selectExpr(
        "file_name", "line_no AS header_no", raw_names_expr
    )
    return headers_df.selectExpr("*", "transform(written, name -> trim(name)) AS names")


def _get_header_candidates(lines_df: DataFrame) -> DataFrame:
    return with_fields(lines_df).selectExpr(
        "file_name", "nvl2(fields, struct(line_no, line_text), NULL) AS header"
    )


def _select_first_header(candidates_df: DataFrame) -> DataFrame:
    return materialise(summarise(candidates_df, ["file_name"], "min(header) AS header"))


def field_position_exprs(columns: Sequence[str]) -> list[str]:
    """Build a ``NAME_at`` expression per column: its first zero-based position in the header, or -1 if absent."""
    return [
        f"int(array_position(names, '{name}')) - 1 AS {name}_at" for name in columns
    ]


def field_value_exprs(columns: Sequence[str]) -> list[str]:
    """Build expressions that read each field at its position from ``field_position_exprs``, or null if absent."""
    return [f"get(fields, {name}_at) AS {name}" for name in columns]


def split_lines(
    lines_df: DataFrame, headers_df: DataFrame, *header_exprs: str
) -> DataFrame:
    """Add each line's ``fields`` (quotes preserved), ``line_kind`` and ``header_exprs`` evaluated on its header."""
    layouts_df = headers_df.selectExpr(
        "file_name", "header_no", "size(names) AS width", *header_exprs
    )
    # Split after the join so that any shuffle carries only the line text, not the parsed fields as well.
    split_df = with_fields(
        lookup_join(
            repartition_for_parallelism(lines_df, *LINE_KEY_COLUMNS),
            layouts_df,
            ["file_name"],
        )
    )
    return split_df.selectExpr("*", f"{_LINE_KIND} AS line_kind")


def parse_flights(
    lines_df: DataFrame, headers_df: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Parse every non-empty, non-header line into typed source columns, resolved by header name.

    Malformed lines and lines with too many fields are kept with null values, so one pass yields both valid and
    quarantined records. Use ``IS_ROW`` and ``IS_REJECTED`` to separate them.
    """
    columns = [name.lower() for name in SOURCE_COLUMNS]
    if ignore_case:
        headers_df = headers_df.selectExpr(
            "* EXCEPT (names)", "transform(names, name -> lower(name)) AS names"
        )
    records_df = (
        split_lines(
            lines_df,
            headers_df,
            *field_position_exprs(columns if ignore_case else SOURCE_COLUMNS),
        )
        .filter("line_kind NOT IN ('empty', 'header')")
        .selectExpr("* EXCEPT (fields)", f"IF({IS_ROW}, fields, array()) AS fields")
        .selectExpr(
            *LINE_KEY_COLUMNS, "line_kind", "line_text", *field_value_exprs(columns)
        )
    )
    text_exprs = {
        name: text_value(name) for name in columns if name not in _NUMERIC_COLUMNS
    }
    return _decode_columns(
        _decode_columns(records_df, text_exprs),
        {name: number_value(name) for name in _NUMERIC_COLUMNS},
    )


def to_raw_flights(lines_df: DataFrame) -> DataFrame:
    """Convert CSV lines to raw flights. Rejected lines have all-null source columns and are quarantined downstream.

    ``row_seq`` is the file's sequence number in name order, followed by the line number padded to ten digits.
    """
    headers_df = extract_headers(lines_df)
    file_numbers_df = number_aggregated_rows(
        headers_df.select("file_name"), "file_no", ["file_name"]
    )
    return lookup_join(
        parse_flights(lines_df, headers_df), file_numbers_df, ["file_name"]
    ).selectExpr(
        f"file_no * {10**10} + line_no AS row_seq",
        "file_name AS source_file",
        *map(str.lower, SOURCE_COLUMNS),
    )


def _decode_columns(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns with ``column_exprs`` inside a generator, so Spark codegen emits a separate method.

    Decoding all columns in one method exceeds the JVM's JIT size limit, so the method would run interpreted.
    """
    struct_fields = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in df.columns
    )
    return df.selectExpr(f"inline(array(struct({struct_fields})))")
