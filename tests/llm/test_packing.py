"""Tests for sequence packing with non-negative least squares (NNLS)."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.packing import assemble_sequences, pack_sequences
from platewatch.llm.packing_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_packing,
    solve_repeat_counts,
)
from platewatch.llm.queries import packed_pieces
from tests.feed_files import get_sample_data_dir
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    sample,
    table,
    with_clashing_columns,
)


def check_sequences_and_get_fill_ratio(pieces: list, sequence_length: int) -> float:
    """Assert that sequences have no gaps and fit within ``sequence_length``, then return the overall fill ratio."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= sequence_length
    return sum(end_offsets.values()) / (sequence_length * len(end_offsets))


def test_integer_partitions_sum_to_capacity():
    assert list(integer_partitions(6, 3, 6)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(20, 30))
    target = rng.normal(size=20)
    solution = nonnegative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )


def test_solves_perfectly_packable_histogram_exactly():
    histogram = {16: 10**12, 11: 700, 5: 700, 7: 600, 2: 300}
    assert solve_repeat_counts(histogram, 16, 3) == {
        (16,): 10**12,
        (11, 5): 700,
        (7, 7, 2): 300,
    }


@given(
    st.dictionaries(st.integers(1, 12), st.integers(1, 30)),
    st.sampled_from([0.0, 0.01, 0.6]),
)
@settings(deadline=None)
def test_plan_assigns_each_unit_once_within_capacity(histogram, max_padding):
    sources, destinations = [], []
    for run in plan_packing(histogram, 12, 3, max_padding):
        assert max_padding < 0.5 or run.take == run.size
        for i in range(run.pieces):
            sources += [
                (run.size, run.first_rank + i, run.skip + unit)
                for unit in range(run.take)
            ]
            destinations += [
                (run.first_sequence + i, run.slot + unit) for unit in range(run.take)
            ]
    expected = [
        (size, rank, unit)
        for size, n in histogram.items()
        for rank in range(n)
        for unit in range(size)
    ]
    assert sorted(sources) == sorted(expected)
    assert len(set(destinations)) == len(destinations) and all(
        slot < 12 for _, slot in destinations
    )


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(prose(seed, seed) for seed in range(1, 80)),
        [(doc_id, " a" * 39) for doc_id in range(90)],
    ],
    ids=["odd rows", "one awkward length"],
)
def test_packs_each_token_exactly_once(spark, encoder, ids_of, many_partitions, rows):
    documents_df = with_clashing_columns(table(spark, "documents", rows))
    packed_df = pack_sequences(documents_df, encoder, sequence_length=64, unit=2)
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), start=piece.start
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    )
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.ids) and len(piece.ids) == 4 * piece.length
        for piece in pieces
    )
    assert check_sequences_and_get_fill_ratio(pieces, 64) > 0.95

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packs_all_sample_tokens_with_high_fill_ratio(spark, ids_of):
    pieces = packed_pieces(spark, str(get_sample_data_dir("sf0.01"))).collect()
    tokens_by_doc = {
        row.doc_id: np.array(ids_of(row.text), "<u4")
        for row in sample(spark, "documents").collect()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == packed_counts[piece.doc_id]
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert check_sequences_and_get_fill_ratio(pieces, 2048) > 0.985


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_sequences(table(spark, "documents", []), encoder).count() == 0
