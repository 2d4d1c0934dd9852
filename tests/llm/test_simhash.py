"""Tests for SimHash fingerprints, the Hamming trie join and near-duplicate grouping."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from platewatch.llm.hamming_trie import find_hamming_edges
from platewatch.llm.queries import near_duplicates
from platewatch.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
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


def compute_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def cluster_brute_force(rows: list[tuple]) -> list[tuple]:
    doc_hashes = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_hashes}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    docs_with_id = [(doc_id, fp) for doc_id, fp in doc_hashes if doc_id is not None]
    min_doc_ids = {
        fp: min(
            (doc_id for doc_id, doc_fp in docs_with_id if doc_fp in components[fp]),
            default=None,
        )
        for fp in fingerprints
    }
    return [(doc_id, fp, min_doc_ids[fp]) for doc_id, fp in doc_hashes]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    originals = [prose(seed, 600) for seed in range(8)]
    variants = [
        f"{text} and {suffix}" for text in originals[1:5] for suffix in range(6)
    ]
    return make_edge_case_rows(
        [*originals, *variants, originals[6].upper(), *[originals[7]] * 30]
    )


@pytest.mark.parametrize(
    ("max_distance", "task_rows"),
    [(3, 50_000), (3, 60), (0, 100), (1, 1000), (6, 1000)],
)
def test_trie_join_components_match_brute_force(spark, max_distance, task_rows):
    rng = random.Random(max_distance)
    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(20)),
        *(rng.getrandbits(40) for _ in range(40)),
    ]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    distinct = set(values)
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in distinct], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(
            fingerprints_df, max_distance, task_rows
        ).collect()
    ]
    assert find_connected_components(distinct, edges) == find_connected_components(
        distinct, find_pairs_within_distance(distinct, max_distance)
    )


def test_dense_cluster_yields_linear_edge_count(spark):
    values = [
        (to_signed_int64(1 << a | 1 << b),) for a, b in combinations(range(64), 2)
    ]
    assert find_hamming_edges(
        spark.createDataFrame(values, "fingerprint bigint"), 3
    ).count() < 4 * len(values)


def test_edge_case_groups_match_brute_force(spark, rows):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(table(spark, "documents", rows))
    )
    expected = cluster_brute_force(rows)
    assert (
        len({group_id for _, _, group_id in expected})
        < len({fp for _, fp, _ in expected}) - 5
    )
    assert_same_rows(
        groups_df,
        [(doc_id, to_signed_int64(fp), group_id) for doc_id, fp, group_id in expected],
    )


def test_sample_data_groups_match_brute_force(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = cluster_brute_force(
        sample(spark, "documents", "sf0.001").select("doc_id", "text").collect()
    )
    result_df = near_duplicates(spark, str(get_sample_data_dir("sf0.001")))
    assert_same_rows(
        result_df,
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected],
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    documents_df = with_clashing_columns(table(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(rows, cluster_brute_force(rows))
        if doc_id == group_id
    }
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, "documents", [])).count() == 0
    assert drop_near_duplicates(table(spark, "documents", [])).count() == 0
