"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from platewatch.llm.personal_data import base_spans
from platewatch.storage.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    sample,
    table,
    with_clashing_columns,
    split_words,
)


def test_each_stage_transforms_previous_stage_output(spark, ids_of):
    documents_df = sample(spark, "documents").union(
        table(spark, "documents", make_edge_case_rows([prose(0, 40)]))
    )
    stage_df = documents_df
    stage_outputs = [documents_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == documents_df.dtypes
        stage_df = materialize(
            stage(spark, with_clashing_columns(stage_df), "unused"), name
        )
        stage_outputs.append(stage_df.collect())
    raw, filtered, deduplicated, masked, mixed, pieces = stage_outputs

    assert set(deduplicated) < set(filtered) < set(raw) and len(filtered) > 0.75 * len(
        raw
    )
    assert not any(
        "!! " in row.text or " | " in row.text or len(split_words(row.text)) < 20
        for row in filtered
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert any(base_spans(row.text) for row in deduplicated) and not any(
        base_spans(row.text) for row in masked
    )
    assert Counter(row.doc_id for row in masked) == Counter(
        row.doc_id for row in deduplicated
    )
    assert all(row.n_chars == len(row.text) for row in masked)

    assert set(mixed) < set(masked) and max(Counter(mixed).values()) == 2
    n_mixed_words, n_masked_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (mixed, masked)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_masked_words, rel=0.01)
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(row.text)) for row in mixed
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None)], [(None, prose(0, 40))] * 2],
    ids=["none", "null", "no ids"],
)
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, rows):
    table(spark, "documents", rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == (
        2 if len(rows) == 2 else 0
    )
