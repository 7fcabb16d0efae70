"""Full-scan profiling of the monthly CSV files, used to justify the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skymart.functions.csv_text import is_missing, is_number, number_value, unquote
from skymart.functions.dates import parse_strict_date
from skymart.functions.numbers import percentage
from skymart.functions.reshape import stack_rows
from skymart.operators.csv_records import (
    IS_ROW,
    field_value_exprs,
    extract_headers,
    field_position_exprs,
    split_lines,
)
from skymart.operators.relational import summarise

_PADDED_NAMES = "filter(written, name -> name <> trim(name))"
_LINE_KINDS = ("empty", "broken", "short", "full", "wide")
_VALUE_TYPES = ("integer", "decimal", "date", "text")


def header_audit(lines_df: DataFrame) -> DataFrame:
    """Report each file's header inconsistencies and its line counts by kind, including malformed lines."""
    headers_df = extract_headers(lines_df)
    kind_counts_df = summarise(
        split_lines(lines_df, headers_df),
        ["file_name", "line_kind"],
        "count(*) AS lines",
    )
    file_counts_df = summarise(
        kind_counts_df,
        ["file_name"],
        *(
            f"sum(IF(line_kind = '{kind}', lines, 0)) AS {kind}_lines"
            for kind in _LINE_KINDS
        ),
    )
    column_names_df = headers_df.selectExpr("explode(names) AS name").filter(
        "name <> ''"
    )
    all_names = summarise(column_names_df, [], "sort_array(collect_set(name))").scalar()
    header_stats_df = headers_df.withColumn("all_names", all_names).selectExpr(
        "file_name",
        "size(names) AS column_count",
        f"{_PADDED_NAMES} AS padded_names",
        "array_except(all_names, names) AS absent_columns",
    )
    return header_stats_df.join(file_counts_df, "file_name")


def quality_issues(lines_df: DataFrame) -> DataFrame:
    """Compute seven data quality metrics, as affected and total counts, for each file that has a header."""
    headers_df = extract_headers(lines_df).filter("header_no IS NOT NULL")
    columns = ("FlightDate", "Cancelled", "CancellationCode", "ArrDelay", "DepDelay")
    diversion_positions_expr = r"array_compact(transform(names, (name, at) -> IF(name RLIKE r'\ADiv[1-5]', at, NULL)))"
    split_df = split_lines(
        lines_df,
        headers_df,
        *field_position_exprs(columns),
        f"{diversion_positions_expr} AS diversions",
    )
    records_df = split_df.filter(IS_ROW).selectExpr(
        "file_name",
        "size(diversions) AS diversion_cells",
        f"size(filter(diversions, at -> {is_missing('get(fields, at)')})) AS diversion_nulls",
        *field_value_exprs(columns),
    )
    counts_df = summarise(
        records_df.selectExpr(
            "*",
            f"{number_value('Cancelled')} AS flag",
            f"{unquote('FlightDate')} AS day",
        ),
        ["file_name"],
        "count(*) AS rows",
        "sum(diversion_cells) AS diversion_cells",
        "sum(diversion_nulls) AS diversion_nulls",
        "count_if(flag = 0) AS flown",
        "count_if(flag = 1) AS cancelled",
        f"count_if(flag = 0 AND {is_missing('CancellationCode')}) AS code_nulls",
        f"count_if(flag = 1 AND {is_missing('ArrDelay')}) AS arr_delay_nulls",
        f"count_if(flag = 1 AND {is_missing('DepDelay')}) AS dep_delay_nulls",
        f"count_if({parse_strict_date('day')} IS NULL) AS bad_dates",
    )
    metric_exprs = {
        "padded_names": (f"size({_PADDED_NAMES})", "size(names)"),
        "unnamed_columns": ("size(filter(names, name -> name = ''))", "size(names)"),
        "diversion_nulls": ("diversion_nulls", "diversion_cells"),
        "code_null_when_flown": ("code_nulls", "flown"),
        "arr_delay_null_when_cancelled": ("arr_delay_nulls", "cancelled"),
        "dep_delay_null_when_cancelled": ("dep_delay_nulls", "cancelled"),
        "bad_dates": ("bad_dates", "rows"),
    }
    issue_rows = [
        (f"'{issue}'", *(f"coalesce({expr}, 0L)" for expr in count_exprs))
        for issue, count_exprs in metric_exprs.items()
    ]
    return (
        headers_df.join(counts_df, "file_name", "left")
        .selectExpr("file_name", stack_rows(["issue", "affected", "total"], issue_rows))
        .selectExpr("*", f"{percentage('affected', 'total')} AS pct")
    )


def _header_columns(headers_df: DataFrame, default_name_expr: str) -> DataFrame:
    """Return one row per file and column name, with the position of its first occurrence in the header."""
    labels_expr = (
        f"transform(names, (name, at) -> IF(name = '', {default_name_expr}, name))"
    )
    return (
        headers_df.selectExpr("file_name", f"{labels_expr} AS labels")
        .selectExpr("*", "posexplode(labels) AS (position, column_name)")
        .filter("array_position(labels, column_name) = position + 1")
        .drop("labels")
    )


def _explode_fields(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    return (
        split_lines(lines_df, headers_df)
        .filter(IS_ROW)
        .selectExpr("file_name", "posexplode(fields) AS (position, field)")
    )


def count_missing_by_column(lines_df: DataFrame) -> DataFrame:
    """Count missing values and total rows for each column, across the files that contain it."""
    headers_df = extract_headers(lines_df)
    # Every row has a first field, so keeping it even when empty gives the row count in the same pass.
    fields_df = _explode_fields(lines_df, headers_df).filter(
        "position = 0 OR field <> ''"
    )
    field_counts_df = summarise(
        fields_df,
        ["file_name", "position"],
        "count(*) AS cells",
        f"count_if(NOT {is_missing('field')}) AS filled",
    )
    file_counts_df = summarise(
        field_counts_df,
        ["file_name"],
        "max(cells) AS rows",
        "map_from_entries(collect_list((position, filled))) AS filled",
    )
    return summarise(
        _header_columns(headers_df, "concat('Unnamed: ', at)").join(
            file_counts_df, "file_name", "left"
        ),
        ["column_name"],
        "coalesce(sum(rows - coalesce(try_element_at(filled, position), 0)), 0) AS null_count",
        "coalesce(sum(rows), 0) AS row_count",
    )


def top_missing_columns(lines_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` columns with the most missing values."""
    counts_df = count_missing_by_column(lines_df)
    return (
        counts_df.orderBy(["null_count", "column_name"], ascending=[False, True])
        .limit(top_n)
        .selectExpr(
            "column_name",
            "row_number() OVER (ORDER BY null_count DESC, column_name) AS null_rank",
            "null_count",
            "row_count",
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count each named column's values by type and infer the narrowest type that fits them all."""
    headers_df = extract_headers(lines_df)
    # Evaluates to an index into _VALUE_TYPES.
    type_index_expr = f"""
        CASE WHEN {is_number('field')} THEN IF(contains(field, '.'), 1, 0)
             WHEN octet_length(field) IN (10, 12) AND {parse_strict_date(unquote('field'))} IS NOT NULL THEN 2
             ELSE 3 END
    """
    values_df = _explode_fields(lines_df, headers_df).filter(
        f"NOT {is_missing('field')}"
    )
    type_counts_df = summarise(
        values_df,
        ["file_name", "position", f"{type_index_expr} AS value_type"],
        "count(*) AS cells",
    )
    column_counts_df = summarise(
        _header_columns(headers_df, "NULL").join(
            type_counts_df, ["file_name", "position"], "left"
        ),
        ["column_name"],
        *(
            f"sum(IF(value_type = {index}, cells, 0)) AS {type_name}_values"
            for index, type_name in enumerate(_VALUE_TYPES)
        ),
    )
    return column_counts_df.selectExpr(
        "*",
        """
        CASE WHEN integer_values + decimal_values + date_values + text_values = 0 THEN 'empty'
             WHEN decimal_values + date_values + text_values = 0 THEN 'integer'
             WHEN date_values + text_values = 0 THEN 'decimal'
             WHEN integer_values + decimal_values + text_values = 0 THEN 'date'
             ELSE 'text' END AS inferred_type
        """,
    )
