"""Parsers for the date strings in the feeds.

Each parser validates the format before casting. This keeps it strict (Spark's cast alone accepts
padding and partial dates) and independent of the session's time zone and parser policy.
"""

from __future__ import annotations

_YEAR = r"(?!0000)\d{4}"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_COMPACT_DATE = rf"{_YEAR}\d{{4}}"
_DASHED_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_SLASHED_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST_TIMESTAMP = rf"\d\d-\d\d-{_YEAR} {_TIME}"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def _date_from_positions(text: str, *, year: int, month: int, day: int) -> str:
    """Build a date from the zero-padded fields starting at the given 1-based positions."""
    parts = f"substring({text}, {year}, 4), substring({text}, {month}, 2), substring({text}, {day}, 2)"
    return f"try_cast(concat_ws('-', {parts}) AS DATE)"


def parse_mixed_format_date(text: str) -> str:
    """Parse a leading date as yyyyMMdd, yyyy-M-d or M/d/yyyy, falling back to d/M/yyyy."""
    prefix = f"substring({text}, 1, 10)"
    return f"""CASE
        WHEN {_matches_pattern(prefix, _COMPACT_DATE)} THEN {_date_from_positions(text, year=1, month=5, day=7)}
        WHEN {_matches_pattern(prefix, _DASHED_DATE)} THEN try_cast({prefix} AS DATE)
        WHEN {_matches_pattern(prefix, _SLASHED_DATE)} THEN coalesce(
            try_cast(regexp_replace({prefix}, r'{_SLASHED_DATE}', '$3-$1-$2') AS DATE),
            try_cast(regexp_replace({prefix}, r'{_SLASHED_DATE}', '$3-$2-$1') AS DATE))
        END"""


def parse_iso_date(text: str) -> str:
    """Parse a leading yyyy-MM-dd date, ignoring any trailing time or offset."""
    prefix = f"substring({text}, 1, 10)"
    return f"CASE WHEN {_matches_pattern(prefix, _ISO_DATE)} THEN try_cast({prefix} AS DATE) END"


def parse_compact_date(text: str) -> str:
    """Parse a leading yyyyMMdd date."""
    prefix = f"substring({text}, 1, 8)"
    return f"CASE WHEN {_matches_pattern(prefix, _COMPACT_DATE)} THEN {_date_from_positions(text, year=1, month=5, day=7)} END"


def parse_timestamp_date(text: str) -> str:
    """Extract the date from a string that fully matches dd-MM-yyyy HH:mm:ss."""
    return f"CASE WHEN {_matches_pattern(text, _DAY_FIRST_TIMESTAMP)} THEN {_date_from_positions(text, year=7, month=4, day=1)} END"


def date_key(day: str) -> str:
    """Convert a date to an integer key in yyyyMMdd format."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"
