"""Expressions for unpivoting one row into multiple rows."""

from collections.abc import Iterable, Sequence


def stack_rows(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Build a ``stack`` expression that generates the given rows, each with one expression per column."""
    row_exprs = [", ".join(map(str, row)) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(columns)})"
