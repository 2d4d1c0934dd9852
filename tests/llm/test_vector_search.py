"""Tests for exact top-k search over vector-approximation files (VA-files)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from platewatch.llm.queries import nearest_vectors
from platewatch.llm.vector_search import (
    ApproximationFile,
    build_index,
    search_index,
    quantize_vector,
)
from tests.comparing import assert_same_rows
from tests.feed_files import get_sample_data_dir
from tests.llm.corpus import sample, table, with_clashing_columns


def find_top_k_brute_force(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [row for row in vectors if row[0] != query_id]
        dot_products = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def search(spark, vectors: list[tuple], queries: list[tuple], k: int, **index_options):
    vectors_df = with_clashing_columns(
        spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    )
    queries_df = with_clashing_columns(
        spark.createDataFrame(queries, "query_id bigint, vector array<bigint>")
    )
    return search_index(
        build_index(vectors_df, **index_options), queries_df, k, block_rows=10
    )


@pytest.mark.parametrize("bits", [1, 6])
def test_ties_and_edge_case_vectors_match_brute_force(spark, bits):
    values = (
        np.random.default_rng(0).integers(-2, 3, size=(200, 5)).tolist()
        + [[1, 1, 1, 1, 1]] * 100
    )
    values += [
        [],
        [0] * 5,
        [3],
        [1] * 9,
        [127, -128],
        [128],
        [2**62] * 5,
        [-(2**63)] * 5,
    ]
    vectors = [*enumerate(values, start=-20), (0, values[20])]
    queries = vectors[:300:10] + vectors[-9:-1]
    invalid = [(None, [9] * 5), (1000, None)]
    result_df = search(
        spark,
        vectors + invalid,
        queries + queries[:2] + invalid,
        7,
        bits=bits,
        file_rows=100,
    )
    assert_same_rows(result_df, find_top_k_brute_force(vectors, queries, 7))


def test_search_prunes_most_exact_vector_reads():
    vectors = (
        np.random.default_rng(1).normal(scale=1000, size=(5000, 32)).astype(np.int64)
    )
    va_file = ApproximationFile.build(np.arange(5000), vectors, bits=6)
    for query, (ids, _, n_read) in zip(
        vectors[:20], va_file.search(np.full(20, -1), vectors[:20], 10)
    ):
        assert ids.tolist() == np.argsort(-(vectors @ query))[:10].tolist()
        assert n_read < 250


def test_non_finite_vectors_quantize_to_null(spark):
    embeddings = [
        [0.5, -0.001, 1e300],
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [],
    ]
    quantized = (
        table(spark, "embeddings", enumerate(embeddings))
        .select(quantize_vector("embedding", 64))
        .collect()
    )
    assert [row[0] for row in quantized] == [
        [32, -1, 2**63 - 1],
        None,
        None,
        None,
        None,
        None,
        [],
    ]


def test_sample_data_results_match_brute_force(spark):
    rows = sample(spark, "embeddings").collect()
    vectors = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in rows
    ]
    result_df = nearest_vectors(spark, str(get_sample_data_dir("sf0.01")))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df,
        find_top_k_brute_force(
            vectors, [row for row in vectors if row[0] % 20 == 0], 20
        ),
    )


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 0), (1, 1), (3, 1)])
def test_small_index_returns_fewer_than_k_rows(spark, n_vectors, n_queries):
    rows = [(i, [i, 1]) for i in range(3)]
    result_df = search(spark, rows[:n_vectors], rows[:n_queries], 5)
    assert_same_rows(
        result_df, find_top_k_brute_force(rows[:n_vectors], rows[:n_queries], 5)
    )
