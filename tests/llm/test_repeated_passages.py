"""Tests for repeated passage removal using relative Lempel-Ziv factorization."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from platewatch.llm.queries import repeated_passages
from platewatch.llm.repeated_passages import (
    ReferenceBlock,
    long_factors,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows
from tests.feed_files import get_sample_data_dir
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    sample,
    table,
    with_clashing_columns,
    split_words,
)


def remove_repeats_brute_force(rows: list[tuple], min_words: int) -> list[tuple]:
    docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        words[i : i + min_words]
        for _, words in docs
        for i in range(len(words) - min_words + 1)
    )
    results = []
    for doc_id, words in docs:
        repeat_starts = [
            i
            for i in range(len(words) - min_words + 1)
            if ngram_counts[words[i : i + min_words]] > 1
        ]
        removed_positions = {
            pos for i in repeat_starts for pos in range(i, i + min_words)
        }
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_words: int, **kwargs
) -> None:
    documents_df = with_clashing_columns(table(spark, "documents", rows))
    cleaned_rows = remove_repeated_passages(
        documents_df, min_words=min_words, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in cleaned_rows
    ]
    assert_same_rows(actual, remove_repeats_brute_force(rows, min_words))
    assert all(
        sum(span.end - span.start for span in row.spans) == row.n_removed
        for row in cleaned_rows
    )


def test_factorization_is_greedy_and_matches_across_factor_boundaries():
    block = ReferenceBlock(
        pa.array(["a b c d e f", "a b c d e", "d e f", "b c d"]), min_words=3
    )
    assert [factor for factor in zip(*block.long_factors()) if factor[0] < 6] == [
        (0, 5, 6),
        (3, 3, 11),
    ]


def test_each_factor_matches_its_source_span(spark):
    rows = [(seed, prose(seed, 200, vocabulary=2)) for seed in range(30)]
    doc_words = {doc_id: split_words(text) for doc_id, text in rows}
    factors = long_factors(
        table(spark, "documents", rows), min_words=15, anchor_stretches=2
    ).collect()
    assert len(factors) > 100
    for doc_id, start, length, source_id, source_start in factors:
        assert length >= 15 and (doc_id, start) != (source_id, source_start)
        assert (
            doc_words[doc_id][start : start + length]
            == doc_words[source_id][source_start : source_start + length]
        )


def test_removes_repeated_passages_of_at_least_35_words(spark):
    texts = [prose(0, 100), prose(8, 60_000, 10**6)]
    for seed, length in enumerate([34, 35, 36, 70, 500], start=1):
        texts += [
            f"{prose(10 * seed + copy, 20 * copy)}\n{prose(seed, length)} end{copy}"
            for copy in range(3)
        ]
    texts += [
        f"{prose(7, 40)} between {prose(7, 40)}",
        "la " * 35,
        "lo " * 36,
        "li lu " * 3000,
    ]
    assert_matches_brute_force(spark, make_edge_case_rows(texts), 35)


@pytest.mark.parametrize(
    ("vocabulary", "min_words", "anchor_words"),
    [(2, 12, 3), (3, 8, 8), (8, 4, 1), (2000, 1, 8)],
)
def test_partitioning_by_anchor_finds_all_repeats(
    spark, many_partitions, vocabulary, min_words, anchor_words
):
    rows = make_edge_case_rows(prose(seed, seed, vocabulary) for seed in range(1, 90))
    assert_matches_brute_force(
        spark, rows, min_words, anchor_words=anchor_words, anchor_stretches=2
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Title\n\nx y z rest\tof  it\n"), (2, "x\ny\nz"), (3, None)]
    cleaned_df = remove_repeated_passages(table(spark, "documents", rows), min_words=3)
    assert sorted(cleaned_df.collect()) == [
        (1, " Title\n\nrest\tof  it\n", 7, 3, [(1, 4)]),
        (2, "", 3, 3, [(0, 3)]),
        (3, None, 0, 0, []),
    ]


def test_sample_matches_brute_force_and_reuses_text_shuffle(spark):
    expected = remove_repeats_brute_force(
        sample(spark, "documents").select("doc_id", "text").collect(), 35
    )
    result_df = repeated_passages(spark, str(get_sample_data_dir("sf0.01")))
    assert_same_rows(
        result_df,
        [
            (*fields, hashlib.sha256(text.encode()).hexdigest())
            for *fields, text in expected
        ],
    )
    assert (
        "ReusedExchange [doc_id"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, "documents", [])).count() == 0
