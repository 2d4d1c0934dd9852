"""Tests for the scalar SQL expression helpers, using hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest

from platewatch.functions import dates, json_text, numbers, text
from platewatch.functions.columns import literal
from platewatch.staging.adverse import age_in_years


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, set_conf, request):
    """Return a helper asserting that an expression over column ``value`` maps each input to its expected result."""
    set_conf({"spark.sql.ansi.enabled": request.param})

    def assert_evaluates_to(expression: str, expected: dict) -> None:
        df = spark.createDataFrame(pa.table({"value": pa.array(expected, pa.string())}))
        assert dict(df.selectExpr("value", expression).collect()) == expected

    return assert_evaluates_to


def test_mixed_date_formats_are_tried_in_order(check):
    valid = {
        "20240115": date(2024, 1, 15),
        "2024-1-5": date(2024, 1, 5),
        "2024-01-15 23:00": date(2024, 1, 15),
        "05/06/2024": date(2024, 5, 6),
        "15/01/2024": date(2024, 1, 15),
        "00010101": date(1, 1, 1),
    }
    invalid = [
        "20240230",
        "2024115",
        "202401150",
        " 20240115",
        "20240115\n",
        "00000101",
        "2024-01",
        "",
        None,
    ]
    check(dates.parse_mixed_format_date("value"), valid | dict.fromkeys(invalid))


def test_partial_or_invalid_timestamps_parse_to_null(check):
    invalid = [
        "29-02-2023 10:00:00",
        "01-01-2024 24:00:00",
        "01-01-2024",
        "01-01-2024 10:00:00 ",
    ]
    check(
        dates.parse_timestamp_date("value"),
        {"29-02-2024 23:59:59": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_title_case_matches_python(check):
    names = [
        "COTE D'IVOIRE",
        "guinea-bissau",
        "CURAÇAO",
        "são tomé",
        "TÜRKİYE,ITALY",
        "FİJİ  (X)",
        "3rd  PLACE",
        "",
    ]
    check(
        text.title_case("value"), {name: name.title() for name in names} | {None: None}
    )


def test_strips_unicode_whitespace(check):
    check(
        text.strip_whitespace("value"),
        {"\xa0\t a b\u3000\n": "a b", " \u2003": "", "\u200bx": "\u200bx", None: None},
    )


def test_only_exact_placeholders_become_null(check):
    check(
        text.null_if_missing("value"),
        {"": None, "None": None, "nan": None, None: None, " ": " ", "NaN": "NaN"},
    )


def test_removes_control_chars_and_preserves_line_breaks(check):
    check(
        text.remove_control_chars("value"),
        {"".join(map(chr, range(34))) + "\x7f": "\t\n\r !\x7f"},
    )


def test_words_extracts_alphanumeric_tokens(check):
    check(
        text.words("value"),
        {
            "E. Coli O157:H7's pâté_2½": ["e", "coli", "o157", "h7", "s", "pâté", "2"],
            "--": [],
        },
    )


def test_truncates_large_numbers_without_precision_loss(check):
    invalid = ["1,200", "-1", "1e3", "5.", ".5", " 4", "1" * 19]
    check(
        numbers.truncate_to_bigint("value", 18),
        {"9" * 18 + ".99": 10**18 - 1, "0.9": 0} | dict.fromkeys(invalid),
    )


def test_percentage_rounding_on_ties(check):
    check(
        f"string({numbers.percentage('bigint(value)', '800')})",
        {"1": "0.13", "3": "0.38", "800": "100.00"},
    )
    check(
        numbers.format_percentage("bigint(value)", "2000"),
        {"1": "0.0%", "3": "0.2%", "5": "0.2%", "2000": "100.0%"},
    )


def test_converts_ages_to_completed_years(check):
    ages = {"18|Month(s)": 1, "6|month": 0, "400|day": 1, "3|week": 3, "0.5|year": 0}
    invalid = ["0|year", "0.0|year", "-1|year", "adult|year", "1000000000|day"]
    check(
        age_in_years("split_part(value, '|', 1)", "split_part(value, '|', 2)"),
        ages | dict.fromkeys(invalid),
    )


def test_normalize_json_requires_single_valid_value(check):
    # The malformed inputs are synthetic test data.
    malformed = [
        "",
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        '["a\tb"]',
        '"open',
        None,
    ]
    valid = [" [1] ", "null", '"text"', '{"a": 1, "a": 2}']
    check(
        f"{json_text.normalize_json('value')} IS NOT NULL",
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )


def test_extracts_label_from_string_or_json_array(check):
    unchanged = {
        label: label
        for label in ["Wales", "[1]", '["a", null]', '["cut', '["a"] x', '["\\x"]']
    }
    check(
        json_text.string_or_first_element("value"),
        {'["W\\u00e9", "b"]': "Wé", " [ ] ": None} | unchanged,
    )


def test_literal_escapes_special_characters(check):
    special_chars = 'O\'Neil \\ "x" ${spark.app.name}'
    check(literal(special_chars), {"any": special_chars})
