"""Date parsing and calendar attributes."""

from collections.abc import Iterable
from datetime import date


def parse_strict_date(text: str) -> str:
    """Parse ``text`` as a date in strict yyyy-MM-dd format, returning null if it is invalid.

    Spark's cast also accepts short fields, signs, padding, a trailing time and the year 0000. These comparisons
    reject them all, at half the cost of a regular expression.
    """
    format_check = (
        f"octet_length({text}) = 10 AND {text} >= '0001' AND substring({text}, 5, 1) = '-'"
        f" AND substring({text}, 8, 1) = '-' AND contains('0123456789', substring({text}, 10))"
    )
    return f"IF({format_check}, try_cast({text} AS DATE), NULL)"


def is_in_dates(date_expr: str, dates: Iterable[date]) -> str:
    literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return f"({date_expr} IN ({literals}))" if literals else "false"


def month_of(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MM')"


def iso_weekday(date_expr: str) -> str:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return f"(weekday({date_expr}) + 1)"


def is_weekend(date_expr: str) -> str:
    return f"({iso_weekday(date_expr)} >= 6)"


def calendar_attributes(date_expr: str) -> list[str]:
    """Build the expressions for the day dimension's attribute columns."""
    return [
        f"smallint(day({date_expr})) AS dia",
        f"smallint(month({date_expr})) AS mes",
        f"date_format({date_expr}, 'MMMM') AS nombre_mes",
        f"smallint(quarter({date_expr})) AS trimestre",
        f"smallint(year({date_expr})) AS anio",
        f"smallint({iso_weekday(date_expr)}) AS dia_semana",
        f"date_format({date_expr}, 'EEEE') AS nombre_dia",
        f"{is_weekend(date_expr)} AS es_fin_semana",
    ]


def parse_month_from_file_name(file_name: str, extension: str) -> str:
    """Parse a ``_YEAR_MONTH.extension`` suffix into the first day of that month, or null if it doesn't match."""
    suffix_pattern = rf"_((?!0000)\d{{4}}_(?:0?[1-9]|1[0-2]))\.{extension}\z"
    return f"CAST(nullif(replace(regexp_extract({file_name}, r'{suffix_pattern}', 1), '_', '-'), '') AS DATE)"
