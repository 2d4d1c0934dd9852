"""Detect and mask personal data (PII) with four regexes, plus a conditional random field (CRF) for what they miss.

The CRF uses word shapes and their context as features. Trained on the seed dataset, it also detects names, street
addresses, dates of birth, national phone numbers, obfuscated email addresses, bank accounts, social security numbers
and secrets. Detection and masking are map-only and need no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from platewatch.llm.batches import text_slices
from platewatch.llm.crf import Span, SpanTagger
from platewatch.llm.personal_data_examples import SPANS_TYPE
from platewatch.llm.tables import (
    bounded_sample,
    limit_arrow_batch_size,
    broadcast_model,
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in value.split(".")
    )


def _is_card(value: str, fewest_digits: int = 16) -> bool:
    return fewest_digits <= len(
        digits := _extract_digits(value)
    ) <= 19 and _passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_account(value: str) -> bool:
    """Return whether the value is a card number or IBAN with a valid checksum."""
    compact = re.sub("[ -]", "", value)
    if re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact):
        return (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        )
    return compact.isdigit() and _is_card(
        compact, fewest_digits=15 if compact.startswith(("34", "37")) else 16
    )


# The regex and match validator for each base PII kind. To avoid rescanning long runs of characters, the email pattern
# also consumes runs that are not addresses, and the IP pattern only matches at the start of a run of digits.
BASE_DETECTORS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
# Word shapes cannot show whether a value is well formed, so CRF spans of these kinds must also pass validation.
TAGGED_SPAN_VALIDATORS: dict[str, Callable[[str], object]] = {
    "account": _is_account,
    "address": _extract_digits,
    "mailbox": re.compile(
        r"(?i)[^\s@]++(?:@| [(\[]?at[)\]]? )(?:[\w-]++(?:\.| [(\[]?dot[)\]]? ))++\w++"
    ).fullmatch,
    "ssn": lambda value: len(_extract_digits(value)) == 9,
    "telephone": _is_phone,
}


def train_tagger(labelled_df: DataFrame, max_examples: int = 5000) -> SpanTagger:
    """Train the CRF on at most ``max_examples`` ``(text, spans)`` rows, sampled by hash.

    Spans are ``(kind, start, end)`` with code point offsets. Null spans are ignored, and a tagger trained without any
    spans tags nothing.
    """
    valid_df = labelled_df.selectExpr(
        "text", "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans"
    )
    rows = bounded_sample(valid_df, max_examples, "text").collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or ()]
        for row in rows
    ]
    return SpanTagger([row.text for row in rows], spans)


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return the ``base_spans`` and ``tagged_spans`` of each ``(doc_id, text)`` row, with code point offsets.

    Base spans are the leftmost matches of each of the ``BASE_DETECTORS`` that pass validation, ordered by kind and
    then start. Base spans of different kinds may overlap. Tagged spans are ordered by kind name and then start, and
    never overlap another span.

    Null or empty text has no spans. Duplicate rows and null ``doc_id`` values are preserved, other columns are
    ignored, and empty input returns an empty result.
    """
    result_type = pa.struct({"base_spans": SPANS_TYPE, "tagged_spans": SPANS_TYPE})
    spans_col = _apply_pii_udf(
        documents, tagger, lambda _, base, tagged: (base, tagged), result_type
    )
    return (
        limit_arrow_batch_size(documents)
        .select("doc_id", spans_col.alias("found"))
        .select("doc_id", "found.*")
    )


def mask_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, preserving all other data and nulls.

    Overlapping spans are merged into one mask, named after the earliest span, with ties going to the longest.
    """
    return limit_arrow_batch_size(documents).withColumn(
        "text", _apply_pii_udf(documents, tagger, _mask_spans, pa.string())
    )


def base_spans(text: str) -> list[Span]:
    """Return the validated matches of the ``BASE_DETECTORS`` in ``text``."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _apply_pii_udf(
    documents: DataFrame,
    tagger: SpanTagger,
    build_result: Callable[[str | None, list[Span], list[Span]], object],
    result_type: pa.DataType,
) -> Column:
    broadcast_tagger = broadcast_model(documents.sparkSession, tagger)

    def process_batch(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        results = []
        for text, is_candidate, tagged in zip(
            text_list, candidate_mask, broadcast_tagger.value.tag(text_list)
        ):
            base = base_spans(text) if is_candidate else []
            results.append(
                build_result(text, base, _filter_tagged_spans(text, base, tagged))
            )
        return pa.array(results, result_type)

    @arrow_udf(from_arrow_type(result_type))
    def pii_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_batch(texts[batch_slice]) for batch_slice in text_slices(texts)]
        )

    return pii_udf("text")


def _filter_tagged_spans(
    text: str | None, base: list[Span], tagged: list[Span]
) -> list[Span]:
    base_intervals = sorted((span.start, span.end) for span in base)
    running_max_end = [0, *accumulate((end for _, end in base_intervals), max)]
    return sorted(
        span
        for span in tagged
        if running_max_end[bisect_left(base_intervals, (span.end,))] <= span.start
        and TAGGED_SPAN_VALIDATORS.get(span.kind, bool)(text[span.start : span.end])
    )


def _mask_spans(text: str | None, base: list[Span], tagged: list[Span]) -> str | None:
    parts, position = [], 0
    for kind, start, end in sorted(
        base + tagged, key=lambda span: (span.start, -span.end)
    ):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if parts else text
