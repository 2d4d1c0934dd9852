"""Test sketch estimates against exact results. Uses the largest sample dataset, as sketches are exact on few rows."""

from __future__ import annotations

import math

import pytest

from platewatch.crosscheck import duckdb_sql
from platewatch.reports.estimates import (
    approx_distinct_recalls,
    approx_frequent_reason_words,
    approx_outbreak_sizes,
)
from tests.comparing import run_duckdb
from tests.feed_files import get_sample_data_dir


@pytest.fixture(params=["largest", "feeds_dir", "empty_dir"])
def folder(request) -> str:
    return (
        str(get_sample_data_dir("sf0.1"))
        if request.param == "largest"
        else request.getfixturevalue(request.param)
    )


def get_exact_results(query_name: str, data_dir: str) -> list[tuple]:
    return run_duckdb(duckdb_sql(query_name), data_dir)[1]


def test_distinct_counts_are_within_three_percent(spark, folder):
    estimated = {
        row[:3]: row[3:] for row in approx_distinct_recalls(spark, folder).collect()
    }
    exact = {
        row[:3]: row[3:] for row in get_exact_results("exact_distinct_recalls", folder)
    }
    assert estimated.keys() == exact.keys()
    for group_key, counts in exact.items():
        assert estimated[group_key] == pytest.approx(counts, rel=0.03, abs=2)


def test_quantiles_are_within_rank_error_bound(spark, folder):
    estimated = {
        row.Setting: row for row in approx_outbreak_sizes(spark, folder).collect()
    }
    sorted_sizes = dict(get_exact_results("ordered_outbreak_sizes", folder))
    assert estimated.keys() == sorted_sizes.keys()
    for setting, sizes in sorted_sizes.items():
        row, count = estimated[setting], len(sizes)
        assert (row.OutbreakCount, row.MaxIllnesses) == (count, sizes[-1])
        for quantile, value in {0.5: row.P50, 0.9: row.P90, 0.99: row.P99}.items():
            assert value in {
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - quantile * count) <= count / 200 + 1
            }


def test_frequent_words_have_full_recall_and_bounded_count_error(spark, folder):
    estimated = {
        row[:2]: row[2:]
        for row in approx_frequent_reason_words(spark, folder).collect()
    }
    exact = {
        row[:2]: row[2:] for row in get_exact_results("exact_reason_words", folder)
    }
    assert {
        word for word, (count, total) in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for word, (estimated_count, reported_total) in estimated.items():
        count, total = exact[word]
        assert reported_total == total and count >= 0.004 * total
        assert abs(estimated_count - count) <= math.ceil(total / 1000)
