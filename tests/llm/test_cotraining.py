"""Tests for the co-trained classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm.cotraining import compute_cotraining_scores
from platewatch.llm.document_views import extract_text_terms
from platewatch.llm.logistic import TermModel
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    sample,
    table,
    with_clashing_columns,
)


def test_term_model_selects_only_predictive_terms():
    features = np.random.default_rng(0).random((2000, 3000)) < 0.03
    model = TermModel.fit(
        np.nonzero(features)[1],
        features.sum(axis=1),
        features[:, [5, 77, 2999]].any(axis=1),
    )
    assert model.terms.tolist() == [5, 77, 2999]


def test_pseudo_labels_propagate_between_views(spark):
    # Labels link 'apple' to one source. Only unlabelled rows link that to 'berry', and 'berry' to a second source.
    pairs = [
        ("apple", "first"),
        ("stone", "third"),
        ("berry", "first"),
        ("berry", "second"),
        ("stone", "third"),
    ]
    rows = [
        (n, f"{pairs[n % 5][0]} {prose(n, 5)}", "en", pairs[n % 5][1])
        for n in range(1000)
    ]
    labels_df = table(
        spark, "labels", [(n, int(n % 5 == 0)) for n in range(1000) if n % 5 < 2]
    )
    documents_df = table(spark, "documents", rows)

    def compute_second_source_mean_scores(rounds: int) -> tuple:
        scores_df = compute_cotraining_scores(
            documents_df, labels_df, ["quality"], rounds=rounds, per_round=1000
        )
        source_df = scores_df.filter("doc_id % 5 = 3 AND doc_id < 1000")
        return source_df.selectExpr(
            "avg(quality_content)", "avg(quality_metadata)", "avg(quality_score)"
        ).first()

    assert compute_second_source_mean_scores(rounds=0) == pytest.approx(
        (0.5, 0.5, 0.5), abs=0.15
    )
    assert min(compute_second_source_mean_scores(rounds=2)) > 0.9


def test_predicts_held_out_sample_labels(spark):
    documents_df = sample(spark, "documents", "sf0.1")
    labels_df = sample(spark, "labels", "sf0.1")
    scores_df = compute_cotraining_scores(
        documents_df,
        labels_df.filter("doc_id % 3 > 0"),
        ["quality", "toxic"],
        max_labelled=2000,
    )
    held_out = scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    # Low-quality sample documents can be labelled toxic without containing toxic terms, so skip them for that target.
    for target, rows in [
        ("quality", held_out),
        ("toxic", [row for row in held_out if row.quality]),
    ]:
        for label in (0, 1):
            probabilities = np.array(
                [row[f"{target}_score"] for row in rows if row[target] == label]
            )
            assert np.mean(np.rint(probabilities) == label) > 0.95, (target, label)


@pytest.mark.parametrize("place", [0, 199, 200, 5000, 20_049])
def test_extracts_rare_word_terms_at_any_position_in_long_text(place):
    words = prose(0, 20_049).split()
    words.insert(place, "Überflüssiges")
    word_terms, text_terms = extract_text_terms(
        pa.array(["überflüssiges", " ".join(words)])
    ).to_pylist()
    assert len(word_terms) == 7 and set(word_terms) <= set(text_terms)


def test_detects_toxic_passage_in_long_clean_text(spark):
    # The insults are synthetic test data.
    def make_toxic_passage(seed: int) -> str:
        return f"{prose(seed, 20)} idiot {prose(seed + 5000, 20)} moron"

    rows = [
        (n, make_toxic_passage(n) if n % 4 == 0 else prose(n, 42)) for n in range(800)
    ]
    labels_df = table(spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(800)])
    is_toxic = {}
    for length in (5000, 20_000):
        words = prose(length, length).split()
        is_toxic[" ".join(words)] = False
        for position in (0, length // 2 - 30, length):
            is_toxic[
                " ".join(
                    [*words[:position], make_toxic_passage(999), *words[position:]]
                )
            ] = True
    documents_df = table(spark, "documents", [*rows, *enumerate(is_toxic, start=1000)])
    scores = (
        compute_cotraining_scores(documents_df, labels_df, ["toxic"])
        .filter("doc_id >= 1000")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic_score > 0.5 for row in scores] == list(is_toxic.values())


@pytest.mark.parametrize(
    "labels",
    [[], [(None, 1), (0, None), (12345, 1)], [(0, 1), (0, 0), (1, 1), (2, 1), (3, 1)]],
)
def test_scoring_handles_edge_case_documents_and_labels(spark, labels):
    rows = make_edge_case_rows([prose(0, 30), prose(1, 200_000)])
    documents_df, labels_df = map(
        with_clashing_columns,
        [table(spark, "documents", rows), table(spark, "labels", labels)],
    )
    scores = compute_cotraining_scores(
        documents_df, labels_df, ["quality", "toxic"]
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.toxic_score) for row in scores],
        [(doc_id, 0.5) for doc_id, _ in rows],
    )
    assert all(0.5 <= row.quality_score < 1 for row in scores)


def test_empty_input_returns_no_scores(spark):
    assert (
        compute_cotraining_scores(
            table(spark, "documents", []), table(spark, "labels", [(1, 1)]), ["quality"]
        ).count()
        == 0
    )
