"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Nodes at the same depth are traversed in pairs. Taking different branches adds one bit error, and a node pair is
pruned along with its subtrees as soon as its errors exceed the budget.

Allowing the full budget from the root would prune almost nothing near the top. Instead, the bits are treated as a
ring of ``max_distance + 1`` blocks, with one trie per block rotation. By the cycle lemma, every matching pair has
a rotation whose first j blocks contain fewer than j errors, for all j. Each trie can therefore raise the budget by
one error per block without missing a match.

Spark expands the top levels of the tries until every node pair fits within the per-task row limit. Each task then
traverses the remaining levels locally, representing a node as a range of the sorted keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewatch.functions.columns import with_exprs, named, select_exprs, union_all
from platewatch.llm.batches import run_boundaries, rebatch_by_key
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import checkpoint, materialize

BITS = 64

# Number of trie levels Spark descends per step when splitting an oversized node pair.
_LEVELS_PER_STEP = 4
# Number of node pairs a task expands at a time. Expanding depth-first in batches bounds memory usage.
_PAIR_BATCH_SIZE = 100_000
_NODE_PAIR_COLUMNS = ["turn", "depth", "low", "high"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int = 50_000
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the distinct ``fingerprint`` values.

    Two values are connected if and only if a chain of matches within ``max_distance`` links them. Each task reduces
    its matches to a spanning forest, so there are never many more edges than values.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "pair", rows_per_task):
            yield _spanning_forest(batch, max_distance)

    pairs_df = _build_node_pairs(fingerprints, max_distance, rows_per_task)
    return (
        pairs_df.repartition("pair")
        .sortWithinPartitions("pair")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _block_bits(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the number of bit errors allowed in the first ``depth`` bits."""
    return min((depth - 1) // _block_bits(max_distance), max_distance)


def _build_node_pairs(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int
) -> DataFrame:
    """Return one row for each unpruned node pair ``(low, high)`` and each key in its subtrees."""
    depth = _block_bits(max_distance)
    rotations = select_exprs(
        fingerprints,
        "fingerprint",
        turn=f"explode(sequence(0, {max_distance * depth}, {depth}))",
    )
    keyed_df = with_exprs(
        rotations,
        key=f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)",
    )
    # The first block must match exactly, so up to that depth each node is paired only with itself.
    pairs_df = _with_node_pair(keyed_df, depth, partner=_node_prefix(depth))
    completed_dfs = []
    while depth < BITS:
        pair_sizes = pairs_df.groupBy(*_NODE_PAIR_COLUMNS).agg(
            *named(
                keys="count(*)", has_both_nodes="min(node) = low AND max(node) = high"
            )
        )
        oversized_df = checkpoint(
            pair_sizes.filter(f"keys > {rows_per_task}").drop("keys")
        )
        if oversized_df.isEmpty():
            break
        flagged_df = join_lookups(
            pairs_df, Lookup(oversized_df, _NODE_PAIR_COLUMNS), spread_by=["key"]
        )
        completed_dfs.append(
            flagged_df.filter("has_both_nodes IS NULL").drop("has_both_nodes")
        )
        levels = min(_LEVELS_PER_STEP, BITS - depth)
        depth += levels
        branches = with_exprs(
            flagged_df.filter("has_both_nodes"),
            branch=f"explode(sequence(0, {2**levels - 1}))",
        )
        children = _with_node_pair(
            branches, depth, partner=f"shiftleft(low ^ high ^ node, {levels}) | branch"
        )
        pairs_df = materialize(
            children.filter(
                f"bit_count(low ^ high) <= {_error_budget(depth, max_distance)}"
            ),
            "trie",
        )
    return union_all([*completed_dfs, pairs_df])


def _node_prefix(depth: int) -> str:
    return f"shiftrightunsigned(key, {BITS - depth})"


def _with_node_pair(df: DataFrame, depth: int, partner: str) -> DataFrame:
    nodes = select_exprs(
        df,
        "fingerprint",
        "turn",
        "key",
        depth=str(depth),
        node=_node_prefix(depth),
        partner=partner,
    )
    pairs = with_exprs(
        nodes, low="least(node, partner)", high="greatest(node, partner)"
    ).drop("partner")
    return with_exprs(pairs, pair=f"xxhash64({', '.join(_NODE_PAIR_COLUMNS)})")


def _spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Traverse a batch's node pairs and link each fingerprint to the smallest one in its connected component."""
    uint_columns = {
        name: batch[name].to_numpy().astype(np.uint64)
        for name in [*_NODE_PAIR_COLUMNS, "node", "key"]
    }
    order = np.lexsort(list(uint_columns.values())[::-1])
    rotation, depth, low, high, node, keys = (
        column[order] for column in uint_columns.values()
    )

    pair_bounds = run_boundaries(rotation, depth, low, high)
    node_bounds = run_boundaries(rotation, depth, low, high, node)
    start, end = pair_bounds[:-1], pair_bounds[1:]
    first_node_end = node_bounds[np.searchsorted(node_bounds, start) + 1]
    last_node_start = node_bounds[np.searchsorted(node_bounds, end) - 1]
    pairs = np.stack(
        [
            start,
            first_node_end,
            last_node_start,
            end,
            np.bitwise_count(low ^ high)[start],
        ]
    )
    has_both_nodes = (low[start] == high[start]) | (start != last_node_start)
    frontier = [
        (int(level), pairs[:, has_both_nodes & (depth[start] == level)])
        for level in np.unique(depth)
    ]

    fingerprints, fingerprint_ids = np.unique(
        batch["fingerprint"].to_numpy()[order], return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for a, b in _find_close_leaf_pairs(keys, frontier, max_distance):
        roots = _union_sets(roots, fingerprint_ids[a], fingerprint_ids[b])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _find_close_leaf_pairs(
    keys: np.ndarray, frontier: list[tuple[int, np.ndarray]], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs within ``max_distance``, searching from the node pairs in ``frontier``.

    Each node pair is an array column ``(a_start, a_end, b_start, b_end, errors)``.
    """
    cumulative_zeros = {}
    while frontier:
        depth, pairs = frontier.pop()
        # Nodes with a single key no longer branch, so compare their remaining bits directly.
        at_leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, at_leaves], pairs[2, at_leaves]
        is_close = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
        yield a[is_close], b[is_close]
        if at_leaves.all():
            continue
        if depth not in cumulative_zeros:
            is_zero = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0
            cumulative_zeros[depth] = np.cumulative_sum(
                is_zero, dtype=np.int32, include_initial=True
            )
        children = _expand_child_pairs(
            pairs[:, ~at_leaves],
            cumulative_zeros[depth],
            _error_budget(depth + 1, max_distance),
        )
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            frontier.append((depth + 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, budget: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, errors = pairs
    a_split = a_start + cumulative_zeros[a_end] - cumulative_zeros[a_start]
    b_split = b_start + cumulative_zeros[b_end] - cumulative_zeros[b_start]
    has_budget = errors < budget
    branches = [
        ((a_start, a_split, b_start, b_split, errors), True),
        ((a_split, a_end, b_split, b_end, errors), True),
        ((a_start, a_split, b_split, b_end, errors + 1), has_budget),
        # Skip this branch for a node paired with itself, where it is symmetric to the previous one.
        (
            (a_split, a_end, b_start, b_split, errors + 1),
            has_budget & (a_start != b_start),
        ),
    ]
    return np.concatenate(
        [
            np.stack(child)[:, allowed & (child[0] < child[1]) & (child[2] < child[3])]
            for child, allowed in branches
        ],
        axis=1,
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing ``a`` and ``b`` using union-find with full path compression.

    On both input and output, ``roots`` maps each element directly to the smallest member of its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
