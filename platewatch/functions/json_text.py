"""Strict JSON parsing for string columns.

Spark's JSON functions accept single quotes, unquoted NaN and trailing content after the first value. These
helpers reject such input so that truncated or concatenated downloads are not treated as valid data.
"""

from __future__ import annotations

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_LIST = rf"^{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?\]{_SPACE}\z"


def parse_json_as(text: str, data_type: str) -> str:
    """Parse a JSON string as ``data_type``."""
    return f"from_json({text}, '{data_type}', {_STRICT_JSON_OPTIONS})"


def normalize_json(text: str) -> str:
    """Return the input in compact form if it is exactly one valid JSON value, otherwise null.

    The input is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel
    is recovered as the second element only if the input is not truncated and has no trailing content.
    """
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    pair = parse_json_as(f"concat('[', {text}, ',', {sentinel}, ']')", "array<string>")
    validated_json = (
        f"CASE WHEN get(pair, 1) = {sentinel} THEN coalesce(pair[0], 'null') END"
    )
    return f"transform(array({pair}), pair -> {validated_json})[0]"


def starts_with_bracket(text: str, bracket: str) -> str:
    """Check whether the first token of a JSON string is the given bracket."""
    return rf"{text} RLIKE r'^{_SPACE}\{bracket}'"


def extract_object_array(document: str, key: str, record_type: str) -> str:
    """Extract the objects from the array at ``key`` in a valid JSON object, or null if there is no array.

    Typed parsing is faster but fails on arrays that mix objects with other values, so only those fall back
    to per-element parsing. Once read as text, an object is indistinguishable from a string containing a serialized
    object, so element types are checked against a copy of the document with its string values blanked out.
    """
    typed_array = f"{parse_json_as(document, f'{key} array<{record_type}>')}.{key}"
    blanked_json = rf"""regexp_replace({document}, r'({_STRING}{_SPACE}:)|(?=(")){_STRING}', '$1$2$2')"""
    elements, blanked_elements = (
        f"{parse_json_as(text, f'{key} array<string>')}.{key}"
        for text in (document, blanked_json)
    )
    parse_element = f"(element, outline) -> CASE WHEN startswith(outline, '{{') THEN {parse_json_as('element', record_type)} END"
    return f"array_compact(coalesce({typed_array}, zip_with({elements}, {blanked_elements}, {parse_element})))"


def is_string_array(text: str) -> str:
    """Check whether the input has the form of a JSON array of strings."""
    return f"{text} RLIKE r'{_STRING_LIST}'"


def string_or_first_element(text: str) -> str:
    """Return the first element if the input is a JSON array of strings, otherwise the input unchanged."""
    items = f"coalesce({parse_json_as(text, 'array<string>')}, array({text}))"
    return f"CASE WHEN {is_string_array(text)} THEN get({items}, 0) ELSE {text} END"
