"""Tests for PII detection. All names, numbers and credentials here are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.crf import PackedSequences, Span, forward_backward, viterbi
from platewatch.llm.personal_data import base_spans, train_tagger
from platewatch.llm.word_shapes import ShapedLines
from tests.llm.corpus import sample, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_expected_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
            return (
                16 <= len(digits) <= 19 and sum(digits[::-2] + luhn_doubled) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (_a0é",
                "b.c",
                "x@y",
                "255.",
                "256",
                "0.1.",
                "4111 1111",
                "11111111",
                "+1 ",
            ]
        )
    )
)
@settings(max_examples=1500, deadline=None)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert base_spans("".join(fragments)) == find_expected_spans("".join(fragments))


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a@", "+1", "."])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert (
        base_spans(run * 300_000 + " @ 1.1.1." + "9" * 5000 + " x@y.z")[0].kind
        == "email"
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    sequences = PackedSequences(ShapedLines(["a b\nc d e f", None, "g"]))
    emissions = 2 * rng.normal(size=(7, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    best_tags, log_normaliser = [], 0
    for line in ([0, 1], [2, 3, 4, 5], [6]):
        tag_paths = list(product(range(3), repeat=len(line)))
        scores = [
            emissions[line, tags].sum() + transitions[(0, *tags[:-1]), tags].sum()
            for tags in tag_paths
        ]
        best_tags += tag_paths[np.argmax(scores)]
        log_normaliser += np.logaddexp.reduce(scores)
    assert (
        viterbi(emissions[sequences.tokens], transitions, sequences).tolist()
        == best_tags
    )
    assert forward_backward(emissions[sequences.tokens], transitions, sequences)[
        0
    ] == pytest.approx(log_normaliser)


def test_tagger_learns_custom_entity_types(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (f"ticket AB-{number}00 is open", [("ticket", 7, 13)]) for number in range(1, 9)
    ]
    edge_case_rows = [
        (None, None),
        ("no spans", None),
        ("odd spans", [None, (None, 0, 3), ("ticket", 50, 60)]),
    ]
    tagger = train_tagger(spark.createDataFrame(rows + edge_case_rows, schema))
    assert tagger.tag(["see XY-123, please", None]) == [[Span("ticket", 4, 10)], []]
    assert train_tagger(spark.createDataFrame([], schema)).tag(["see XY-123"]) == [[]]
