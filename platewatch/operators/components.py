"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step maps every node to the neighbour with the lowest hash and drops the edges within the merged groups.
The graph shrinks by a constant fraction per step regardless of topology, so even a long chain takes a
logarithmic number of steps, each cheaper than the last. The final few steps would do very little work, so
they are combined into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from platewatch.functions.columns import named, select_exprs
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import checkpoint

# Number of edges a task contracts at a time, which bounds its memory usage.
EDGE_BATCH_SIZE = 100_000


def connected_components(
    edges_df: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``(node, component)`` for every node that an edge ``(a, b)`` connects to a different node.

    Each component is identified by one of its nodes.
    """
    remaining_df = edges_df.where("a <> b")
    mappings = []
    for step in count():
        stars_df = checkpoint(_contract_edges_locally(remaining_df, step, batch_size))
        if stars_df.count() <= batch_size:
            break
        mappings.append(checkpoint(_min_neighbour_mapping(stars_df, step)))
        remaining_df = _relabel_edges(stars_df, mappings[-1])
    components_df = checkpoint(
        _min_neighbour_mapping(
            _contract_edges_locally(stars_df.coalesce(1), step, batch_size), step
        )
    )
    for mapping_df in reversed(mappings):
        component_lookup = Lookup(
            components_df.toDF("component", "_final"), ["component"]
        )
        resolved_df = join_lookups(mapping_df, component_lookup, spread_by=["node"])
        components_df = checkpoint(
            select_exprs(resolved_df, "node", component="coalesce(_final, component)")
        )
    return components_df


def _node_priority(node_col: str, step: int) -> str:
    return f"xxhash64({step}, {node_col})"


def _contract_edges_locally(
    edges_df: DataFrame, step: int, batch_size: int
) -> DataFrame:
    """Reduce each batch of edges to star graphs with the same connectivity, using union-find as a map-side combine."""
    schema = edges_df.select("a", "b").schema
    arrow_schema = to_arrow_schema(schema)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: tuple) -> tuple:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
        for edge_batch in batched(edges, batch_size):
            parents.clear()
            for a, b, a_priority, b_priority in edge_batch:
                low, high = sorted(
                    [find_root((a_priority, a)), find_root((b_priority, b))]
                )
                parents[high] = low
            star_edges = [
                {"a": node[1], "b": find_root(node)[1]}
                for node in parents
                if parents[node] != node
            ]
            yield pa.RecordBatch.from_pylist(star_edges, arrow_schema)

    ranked_df = select_exprs(
        edges_df,
        "a",
        "b",
        a_priority=_node_priority("a", step),
        b_priority=_node_priority("b", step),
    )
    return ranked_df.mapInArrow(contract_partition, schema)


def _min_neighbour_mapping(edges_df: DataFrame, step: int) -> DataFrame:
    endpoints = [
        f"named_struct('priority', {_node_priority(col, step)}, 'node', {col})"
        for col in ("a", "b")
    ]
    candidates_df = select_exprs(
        edges_df, node="explode(array(a, b))", offer=f"least({', '.join(endpoints)})"
    )
    return candidates_df.groupBy("node").agg(*named(component="min(offer).node"))


def _relabel_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    endpoint_lookups = [
        Lookup(mapping_df.toDF(col, f"new_{col}"), [col]) for col in ("a", "b")
    ]
    relabeled_df = join_lookups(
        edges_df, *endpoint_lookups, spread_by=["a", "b"]
    ).where("NOT new_a <=> new_b")
    return select_exprs(
        relabeled_df, a="least(new_a, new_b)", b="greatest(new_a, new_b)"
    ).distinct()
