"""Tests for best-fit sequence packing into token matrices."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from platewatch.llm.batches import from_npy
from platewatch.llm.queries import token_matrices
from platewatch.llm.token_matrices import (
    best_fit_decreasing,
    pack_matrices,
    write_matrices,
)
from tests.feed_files import get_sample_data_dir
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    sample,
    table,
    with_clashing_columns,
)


def unpack_matrices(matrices: list, seq_len: int) -> Counter:
    """Unpack matrices into document chunks as a training data loader would, validating their layout."""
    chunks = Counter()
    for matrix in matrices:
        ids = from_npy(matrix.input_ids)
        positions = from_npy(matrix.position_ids)
        assert ids.shape == positions.shape == (matrix.n_sequences, seq_len)
        assert set(range(0, ids.size + 1, seq_len)) <= set(matrix.cu_seqlens)
        segments = zip(
            pairwise(matrix.cu_seqlens), matrix.doc_ids, matrix.doc_starts, strict=True
        )
        for (start, end), doc_id, doc_start in segments:
            assert positions.ravel()[start:end].tolist() == list(range(end - start))
            if doc_start is None:
                assert end % seq_len == 0 and not ids.ravel()[start:end].any()
            else:
                chunks[doc_id, doc_start, tuple(ids.ravel()[start:end].tolist())] += 1
    return chunks


def compute_expected_chunks(rows: list[tuple], encode, seq_len: int) -> Counter:
    encoded = [(doc_id, tuple(encode(text))) for doc_id, text in rows]
    return Counter(
        (doc_id, i, ids[i : i + seq_len])
        for doc_id, ids in encoded
        for i in range(0, len(ids), seq_len)
    )


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= 16]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    sequences = best_fit_decreasing(lengths, 16)
    assert sorted(sum(lengths[i] for i in indices) for indices in sequences) == sorted(
        bin_loads
    )
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))


def test_edge_case_documents_round_trip_through_matrices(
    spark, encoder, ids_of, tmp_path
):
    rows = make_edge_case_rows(
        [*(prose(seed, seed) for seed in range(1, 60)), " a" * 63, " a" * 64]
    )
    documents_df = with_clashing_columns(table(spark, "documents", rows))
    packed_df = pack_matrices(
        documents_df, encoder, sequence_length=64, matrix_rows=5, shard_tokens=100
    )
    matrices = write_matrices(packed_df, str(tmp_path / "matrices")).collect()
    assert unpack_matrices(matrices, 64) == compute_expected_chunks(rows, ids_of, 64)
    assert len({matrix.matrix_id for matrix in matrices}) == len(matrices)
    assert from_npy(matrices[0].input_ids).dtype == np.uint16


def test_sample_data_packs_losslessly_with_minimal_padding(spark, ids_of):
    matrices = token_matrices(spark, str(get_sample_data_dir("sf0.01"))).collect()
    rows = sample(spark, "documents").select("doc_id", "text").collect()
    assert unpack_matrices(matrices, 2048) == compute_expected_chunks(
        rows, ids_of, 2048
    )
    assert sum(matrix.n_tokens for matrix in matrices) > 0.99 * 2048 * sum(
        matrix.n_sequences for matrix in matrices
    )


def test_empty_input_produces_no_matrices(spark, encoder, tmp_path):
    assert (
        write_matrices(
            pack_matrices(table(spark, "documents", []), encoder),
            str(tmp_path / "none"),
        ).count()
        == 0
    )
