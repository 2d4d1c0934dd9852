"""Tests for text statistics, robust covariance estimation and quality filtering."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from platewatch.llm.quality_rules import QualityRules
from platewatch.llm.queries import quality_verdicts
from platewatch.llm.robust_covariance import RobustModels, chi_square_quantile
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

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(words[i : i + 8] for i in range(len(words) - 7))
    repeated = {
        i + offset
        for i in range(len(words) - 7)
        if ngram_counts[words[i : i + 8]] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_chi_square_quantiles_match_reference_values():
    assert [round(chi_square_quantile(0.975, dof), 3) for dof in (1, 2, 8)] == [
        5.024,
        7.378,
        17.535,
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_estimates_ignore_outliers_and_duplicates_and_fall_back_for_small_groups(
    spark, set_conf, threshold
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    clusters = [
        ("near", rng.multivariate_normal([0, 0], covariance, 3000)),
        ("near", rng.normal([4, -6], 0.3, (1000, 2))),
        ("near", np.full((6000, 2), 30.0)),
        (None, rng.multivariate_normal([100, 100], covariance, 600)),
        ("tiny", np.full((1, 2), 500.0)),
    ]
    schema = "kind string, a double, b double"
    train_df = spark.createDataFrame(
        [(kind, *point) for kind, points in clusters for point in points.tolist()],
        schema,
    )
    models = RobustModels(train_df, {"a": 0.01, "b": 0.01}, ["kind"])
    test_df = spark.createDataFrame(
        [("near", 4.0, -6.0), (None, 104.0, 94.0), ("tiny", 500.0, 500.0)], schema
    )
    near, shifted, fallback = (
        row.distance
        for row in models.with_distance(test_df, ["a"]).orderBy("a").collect()
    )
    expected = np.sqrt(np.array([4, -6]) @ np.linalg.solve(covariance, [4, -6]))
    assert near == pytest.approx(expected, rel=0.1) and shifted == pytest.approx(
        expected, rel=0.1
    )
    assert fallback > 50


def test_uses_base_rules_when_corpus_is_too_small_for_estimates(spark):
    ngram_8, ngram_15 = prose(1, 8), prose(2, 15)
    texts = [
        prose(0, 20),
        prose(0, 19),
        "a\n\n \n \na\na \n<b> #|\r\n<b> #|\r\n",
        prose(4, 300_000, 9),
    ]
    texts += [
        f"{ngram_8} x {ngram_8}",
        "la " * 9,
        ngram_8,
        *(f"{ngram_15} {prose(3, n)} {ngram_15}" for n in (69, 70)),
    ]
    rows = make_edge_case_rows(texts)
    documents_df = with_clashing_columns(table(spark, "documents", rows))
    rules = QualityRules(documents_df)
    assert_same_rows(
        rules.verdicts().select(BASE_COLUMNS),
        [compute_expected_counts(*row) for row in rows],
    )
    assert rules.kept().dtypes == documents_df.dtypes
    assert_same_rows(
        rules.kept().select("doc_id", "text"),
        [row for row in rows if not compute_expected_counts(*row)[-1]],
    )


def test_sample_verdicts_agree_with_unseen_labels(spark):
    verdicts_df = quality_verdicts(spark, str(get_sample_data_dir("sf0.01")))
    expected = [
        compute_expected_counts(row.doc_id, row.text)
        for row in sample(spark, "documents").collect()
    ]
    assert_same_rows(verdicts_df.select(BASE_COLUMNS), expected)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        sample(spark, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_rejects_moderate_outliers_and_keeps_normal_group_variation(spark):
    def make_text(seed: int, n_duplicates: int = 0, n_numbers: int = 0) -> str:
        # Vary the length because documents with identical features are deduplicated before fitting.
        words = (
            prose(seed, 400 + seed % 100)
            .translate(str.maketrans("0123456789", "abcdefghij"))
            .split()
        )
        words[:n_numbers] = map(str, range(10_000, 10_000 + n_numbers))
        lines = [" ".join(words[i : i + 4]) for i in range(0, len(words), 4)]
        lines[1 : 2 * n_duplicates : 2] = [lines[-1]] * n_duplicates
        return "\n".join(lines)

    inliers = [make_text(seed) for seed in range(300)]
    inliers += [make_text(300 + n, n_duplicates=5 + n) for n in range(12)]
    inliers += [make_text(400 + n, n_numbers=4 + 2 * n) for n in range(12)]
    outliers = [make_text(500, n_duplicates=40), make_text(501, n_numbers=100)]
    verdicts_df = QualityRules(
        table(spark, "documents", enumerate(outliers + inliers))
    ).verdicts()
    assert_same_rows(
        verdicts_df.filter("NOT kept").select("doc_id", "base_failed"),
        [(0, False), (1, False)],
    )


def test_empty_input_returns_no_verdicts(spark):
    assert QualityRules(table(spark, "documents", [])).verdicts().count() == 0
