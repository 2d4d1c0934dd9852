"""Text cleaning and tokenization helpers."""

from __future__ import annotations

from platewatch.functions.columns import literal, is_in

# Placeholder strings that upstream exports use for missing values.
PLACEHOLDERS = ("None", "nan")

# The code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Unicode letters and decimal digits, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def is_present(text: str) -> str:
    """Check that a string is not null, empty or a placeholder. The result is never null."""
    return f"({text} IS NOT NULL AND NOT {is_in(text, ('', *PLACEHOLDERS))})"


def null_if_missing(text: str) -> str:
    """Replace empty strings and placeholders with null."""
    return f"CASE WHEN NOT {is_in(text, ('', *PLACEHOLDERS))} THEN {text} END"


def null_if_placeholder(text: str) -> str:
    """Replace placeholders with null, preserving empty strings."""
    return f"CASE WHEN NOT {is_in(text, PLACEHOLDERS)} THEN {text} END"


def default_if_empty(text: str, default: str) -> str:
    """Replace null or empty strings with ``default``."""
    return f"coalesce(nullif({text}, ''), {literal(default)})"


def truncate_to_width(text: str, width: int) -> str:
    """Truncate a string to a declared column width, measured in code points."""
    return f"substring({text}, 1, {width})"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace (``trim`` removes plain spaces only)."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def title_case(text: str) -> str:
    """Capitalise each sequence of letters, as in "Cote D'Ivoire".

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted after every non-letter.
    """
    spaced_text = rf"regexp_replace({text}, r'\P{{L}}', '$0 ')"
    return rf"regexp_replace(initcap({spaced_text}), r'(\P{{L}}) ', '$1')"


def remove_control_chars(text: str) -> str:
    """Remove the control characters that spreadsheets reject, preserving tabs and line breaks."""
    return rf"regexp_replace({text}, r'[\x00-\x08\x0b\x0c\x0e-\x1f]', '')"


def words(text: str) -> str:
    """Tokenize a string into lowercase words, in order. A word is a maximal sequence of letters and digits."""
    return f"regexp_extract_all(lower({text}), r'[{WORD_CHARACTERS}]+', 0)"


def join_non_null(array_expr: str) -> str:
    """Join an array's non-null elements with commas, or return null if the result is empty."""
    return f"nullif(array_join({array_expr}, ', '), '')"


def word_ngrams(tokens: str, max_n: int) -> str:
    """Return the distinct n-grams of a token array column, for n from 1 to ``max_n``."""
    ngram_exprs = [
        f"transform({tokens}, (word, at) -> array_join(slice({tokens}, at + 1, {n}), ' '))"
        for n in range(2, max_n + 1)
    ]
    return f"array_distinct(concat({', '.join([tokens, *ngram_exprs])}))"
