"""Helpers for numeric parsing, safe division and percentages."""

from __future__ import annotations


def is_whole_number(text: str, least_digits: int = 1, most_digits: int = 9) -> str:
    """Check whether a string consists solely of ``least_digits`` to ``most_digits`` ASCII digits."""
    return rf"{text} RLIKE r'^\d{{{least_digits},{most_digits}}}\z'"


def parse_int(text: str, least_digits: int = 1, most_digits: int = 9) -> str:
    """Parse a string of ``least_digits`` to ``most_digits`` digits as an int, or return null if invalid."""
    return f"CASE WHEN {is_whole_number(text, least_digits, most_digits)} THEN try_cast({text} AS INT) END"


def is_plain_decimal(text: str, most_digits: int) -> str:
    """Check for digits with an optional fractional part and no sign, exponent, thousands separator or padding."""
    return rf"{text} RLIKE r'^\d{{1,{most_digits}}}(\.\d+)?\z'"


def is_positive_decimal(text: str) -> str:
    """Check whether a plain decimal string is greater than zero, at any precision."""
    return f"{text} RLIKE '[1-9]'"


def truncate_to_bigint(text: str, most_digits: int) -> str:
    """Truncate a plain decimal string to a bigint without a float conversion, or return null if invalid."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS BIGINT)"
    return f"CASE WHEN {is_plain_decimal(text, most_digits)} THEN {integer_part} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or 0 for null inputs or a zero denominator."""
    return f"coalesce(try_divide(CAST({numerator} AS DOUBLE), {denominator}), 0D)"


def percentage(count: str, total: str) -> str:
    """Return ``count`` as a decimal(5,2) percentage of ``total``, using half-up rounding."""
    basis_points = (
        f"(20000 * CAST({count} AS DECIMAL(20, 0)) + {total}) DIV (2 * {total})"
    )
    return f"CAST(({basis_points}) * 0.01 AS DECIMAL(5, 2))"


def format_percentage(count: str, total: str) -> str:
    """Format ``count / total`` as a percentage such as '12.3%', using half-even rounding."""
    percent = f"100 * CAST({count} AS DECIMAL(16, 0)) / CAST({total} AS DECIMAL(16, 0))"
    return f"concat(CAST(bround({percent}, 1) AS STRING), '%')"


def sum_or_zero(value: str, condition: str | None = None) -> str:
    """Sum ``value``, optionally only over rows matching ``condition``. Return 0 if there are no rows."""
    return (
        f"coalesce(sum({f'if({condition}, {value}, 0)' if condition else value}), 0L)"
    )
