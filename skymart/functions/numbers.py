"""Numeric expressions for missing values, rounding and overflow checks on the warehouse's decimal columns."""

# The smallest magnitude that overflows each decimal type after rounding to two places.
OVERFLOW_THRESHOLDS = {"decimal(7,2)": "99999.995D", "decimal(8,2)": "999999.995D"}


def nan_as_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def missing_as_zero(value: str) -> str:
    return f"coalesce(nanvl({value}, 0D), 0D)"


def is_finite(value: str) -> str:
    """Check whether the value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def is_flag(value: str) -> str:
    """Check whether the value is 0 or 1. The result is never null."""
    return f"coalesce({value} IN (0, 1), false)"


def overflows(value: str, decimal_type: str) -> str:
    """Check whether a double is infinite or too large for the decimal type. NaN counts as missing, not overflow."""
    return (
        f"(abs({value}) >= {OVERFLOW_THRESHOLDS[decimal_type]} AND NOT isnan({value}))"
    )


def as_decimal(value: str, decimal_type: str) -> str:
    """Cast an in-range double to the decimal type, rounding half away from zero; NaN becomes null.

    Spark casts a double to a decimal via a string. Nearly all measures are whole numbers, which skip that conversion.
    """
    return (
        f"CASE WHEN isnan({value}) THEN NULL"
        f" WHEN {value} = rint({value}) THEN CAST(bigint({value}) AS {decimal_type})"
        f" ELSE CAST({value} AS {decimal_type}) END"
    )


def rounded_ratio(numerator: str, count: str) -> str:
    """Return the exact quotient rounded once, half away from zero, to two places; null if ``count`` is 0."""
    hundredths = f"((200BD * abs({numerator}) + {count}) div (2 * nullif({count}, 0)))"
    return f"(IF({numerator} < 0, -0.01, 0.01) * {hundredths})"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total`` to two decimal places; 0 if ``total`` is 0."""
    return (
        f"CAST(coalesce({rounded_ratio(f'100BD * {part}', total)}, 0) AS decimal(5,2))"
    )
