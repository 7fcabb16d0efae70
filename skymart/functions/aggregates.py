"""Aggregate expressions for means that can be rolled up and are deterministic regardless of partitioning.

A mean is kept as an exact decimal sum and a count until the final step. Reports first compute these partial
aggregates per surrogate key, and only then join dimensions and roll up by name, month or state.
"""

FLIGHTS = "count(*) AS flights"
ROLLUP_FLIGHTS = "coalesce(sum(flights), 0)"
CANCELLED_SUM = "sum(cancelled) AS cancelled_sum"
PCT_CANCELLED = "100 * try_divide(sum(cancelled), count(*)) AS pct_cancelled"
ROLLUP_PCT_CANCELLED = (
    "100 * try_divide(sum(cancelled_sum), sum(flights)) AS pct_cancelled"
)


def safe_divide(total: str, count: str) -> str:
    """Divide a decimal total of scale 2 by a count, returning a double, or null if the count is 0.

    Scaling to whole hundredths first makes equal means produce identical doubles, so ranking ties are exact.
    """
    return f"try_divide(double({total} * 100), 100D * {count})"


def mean(measure: str) -> str:
    """Compute the mean of a decimal measure within a group, ignoring nulls."""
    return safe_divide(f"sum({measure})", f"count({measure})")


def partial_aggregates(*measures: str) -> list[str]:
    """Build the sum and non-null count expressions for each measure, aliased as ``rollup_mean`` expects."""
    return [
        expr
        for name in measures
        for expr in (f"sum({name}) AS {name}_sum", f"count({name}) AS {name}_values")
    ]


def rollup_mean(measure: str) -> str:
    """Compute the overall mean of a measure from a group of ``partial_aggregates`` rows."""
    return safe_divide(f"sum({measure}_sum)", f"sum({measure}_values)")


def minutes_sum(measure: str) -> str:
    """Compute the exact sum of a measure, or 0 if it has no non-null values."""
    return f"CAST(coalesce(sum({measure}), 0) AS decimal(18,2))"
