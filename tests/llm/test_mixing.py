"""Tests for source mixing with Pareto order sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from platewatch.llm.mixing import SourceMixer
from platewatch.llm.queries import TRAINING_MIX, source_mix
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


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= over_cap


def assert_meets_targets(allocation: list, documents: list[tuple]) -> None:
    assert_same_rows(
        [row[:2] for row in allocation],
        [(row[0], len(split_words(row[1]))) for row in documents],
    )
    rows_by_source = defaultdict(list)
    for row in allocation:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["", "B", "a", "a", "a", "a", "é", "\uffff", "🙂", None]
    text_rows = make_edge_case_rows(
        prose(seed, int(rng.lognormvariate(3, 1))) for seed in range(600)
    )
    return [
        *((*row, None, rng.choice(sources)) for row in text_rows),
        (9000, "tiny", None, "c"),
        (9001, "", None, "d"),
    ]


def test_edge_case_allocation_meets_targets_regardless_of_partitioning(
    spark, rows, set_conf
):
    documents_df = with_clashing_columns(table(spark, "documents", rows))
    mixer = SourceMixer(documents_df, **TRAINING_MIX)
    allocation = mixer.allocation().collect()
    assert_meets_targets(allocation, rows)
    assert mixer.mixed().dtypes == documents_df.dtypes
    assert_same_rows(
        mixer.mixed().select("doc_id"),
        [(row.doc_id,) for row in allocation for _ in range(row.copies)],
    )

    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(
        SourceMixer(
            table(spark, "documents", rows[::-1], partitions=7), **TRAINING_MIX
        ).allocation(),
        allocation,
    )


def test_sample_allocation_meets_targets_without_python_udfs(spark):
    allocation_df = source_mix(spark, str(get_sample_data_dir("sf0.01")))
    assert_meets_targets(allocation_df.collect(), sample(spark, "documents").collect())
    plan = allocation_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_sampling_rates_match_inclusion_probabilities(spark):
    sizes = [1] * 4000 + [4] * 4000 + [900] * 2
    rows = [
        (doc_id, "w " * size, None, "wanted") for doc_id, size in enumerate(sizes)
    ] + [(-1, "w", None, "unlisted")]
    allocation = (
        SourceMixer(table(spark, "documents", rows), {"wanted": 0.7}, scale=0.4)
        .allocation()
        .collect()
    )
    eligible = [row for row in allocation if row.source == "wanted"]
    probs = {row.size: row.inclusion for row in eligible}
    n_sampled = Counter(row.size for row in eligible if row.copies)
    assert (
        probs[900] == 1
        and n_sampled[900] == 2
        and probs[4] == pytest.approx(2 * probs[1])
    )
    assert sum(row.inclusion * row.size for row in eligible) == pytest.approx(
        eligible[0].target
    )
    assert all(
        n_sampled[size] / 4000 == pytest.approx(probs[size], abs=0.02)
        for size in (1, 4)
    )
    assert [row.taken for row in allocation if row.source == "unlisted"] == [0]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_selects_no_documents(spark, rows):
    mixer = SourceMixer(table(spark, "documents", rows), **TRAINING_MIX)
    assert [(row.target, row.taken) for row in mixer.allocation().collect()] == [
        (0, 0)
    ] * len(rows)
    assert mixer.mixed().count() == 0
