"""Exact top-k inner product search over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are partitioned evenly into files. Each file quantizes every dimension into roughly equal-frequency cells
and stores the cells of each vector. A query scans the cells to get an upper bound on every score (a lower bound on
the distance), then scores exact vectors in descending bound order until no remaining candidate can enter the top k.
Queries are also partitioned into blocks. Each (file, block) pair is searched in a task and the results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.llm.batches import from_npy, integers, to_npy
from platewatch.storage.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)
# Number of queries for which a task computes score bounds at a time.
_QUERY_BATCH_SIZE = 128
# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-9


def quantize_vector(vector_col: str, scale: float) -> Column:
    """Map each component x to ``floor(scale * x)``; null if the vector or any component is null or not finite."""
    all_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite,
        transform(vector_col, lambda x: floor(x.cast("double") * float(scale))),
    )


@dataclass(frozen=True)
class ApproximationFile:
    """Vectors sorted by id, their cell in each dimension, and the minimum and maximum value of each cell."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, bits: int) -> ApproximationFile:
        """Quantize each dimension into ``2 ** bits`` cells."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        lows = np.sort(vectors, axis=0)[np.arange(2**bits) * len(ids) // 2**bits].T
        cells = np.empty(vectors.shape, np.min_scalar_type(2**bits - 1))
        highs = lows.copy()
        for dimension, values in enumerate(vectors.T):
            cells[:, dimension] = (
                np.searchsorted(lows[dimension], values, side="right") - 1
            )
            np.maximum.at(highs[dimension], cells[:, dimension], values)
        return ApproximationFile(ids, vectors, cells, lows, highs)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each query's top ``k`` ids and scores, excluding its own id, and the number of exact vectors read."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
        )
        dimensions = np.arange(n_dims)
        corners = np.hstack(
            [self.highs[dimensions, self.cells], self.lows[dimensions, self.cells]]
        ).astype(float)
        max_magnitude = np.abs(corners).max(initial=0)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            weights = queries[batch].astype(float)
            max_scores = max_magnitude * np.abs(weights).sum(axis=1)
            batch_bounds = (
                np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)]) @ corners.T
            )
            batch_bounds += _ROUNDING_MARGIN * max_scores[:, None]
            for query_id, query, bounds, max_score in zip(
                query_ids[batch], queries[batch], batch_bounds, max_scores
            ):
                bounds[
                    np.searchsorted(self.ids, query_id) : np.searchsorted(
                        self.ids, query_id, "right"
                    )
                ] = -np.inf
                yield self._refine(
                    query.astype(np.int64 if max_score < 2**62 else object), bounds, k
                )

    def _refine(
        self, query: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Score candidates by descending upper bound, doubling the batch size, until none can enter the top ``k``."""
        candidates = np.flatnonzero(bounds > -np.inf)
        top_k = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        batch_size, n_read = 2 * k, 0
        while len(candidates):
            if len(candidates) > batch_size:
                candidates = candidates[
                    np.argpartition(-bounds[candidates], batch_size)
                ]
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            exact_scores = np.clip(
                self.vectors[batch].astype(query.dtype) @ query,
                _INT64_INFO.min,
                _INT64_INFO.max,
            ).astype(np.int64)
            top_k = np.append(top_k, batch)
            scores = np.append(scores, exact_scores)
            order = np.lexsort((top_k, ~scores))[:k]
            top_k, scores = top_k[order], scores[order]
            candidates = (
                candidates[bounds[candidates] >= scores[-1]]
                if scores[-1] > _INT64_INFO.min
                else candidates
            )
            batch_size = 2 * batch_size
            n_read = n_read + len(batch)
        return self.ids[top_k], scores, n_read


def build_index(
    vectors_df: DataFrame, *, bits: int = 6, file_rows: int = 16_384
) -> DataFrame:
    """Build approximation files from integer ``(vec_id, vector)`` rows, skipping rows where either is null.

    The result is an ordinary table, with one file per row, that can be saved and searched later.
    """

    def build_file_arrays(ids: np.ndarray, matrix: np.ndarray) -> dict[str, np.ndarray]:
        return vars(ApproximationFile.build(ids, matrix, bits))

    valid_df = select_exprs(vectors_df, id="vec_id", vector="vector").dropna()
    return _blocks(
        valid_df, file_rows, build_file_arrays, list(ApproximationFile.__annotations__)
    )


def search_index(
    index_df: DataFrame, queries_df: DataFrame, k: int, *, block_rows: int = 1024
) -> DataFrame:
    """Return the top ``k`` inner products for each ``(query_id, vector)`` as ``(query_id, rank, vec_id, score)``.

    Ties go to the lower ``vec_id``, and vectors with the query's own id are excluded. Queries with a null id or
    vector are dropped. Queries are deduplicated, but a duplicate vector appears as often as it was indexed. Missing
    components count as zero, scores are clipped to the int64 range, and other columns are ignored. The result is
    empty if either input is empty.
    """
    valid_queries_df = (
        select_exprs(queries_df, id="query_id", vector="vector").dropna().distinct()
    )
    fields = ["query_ids", "queries"]
    blocks_df = _blocks(
        valid_queries_df, block_rows, lambda *arrays: dict(zip(fields, arrays)), fields
    )
    n_files, n_blocks = (
        df.selectExpr("coalesce(max(number), 0) + 1").first()[0]
        for df in (index_df, blocks_df)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_struct_array()):
            arrays = {
                name: from_npy(value.as_py())
                for name, value in pair.items()
                if pa.types.is_binary(value.type)
            }
            query_ids = arrays.pop("query_ids")
            vectors = arrays.pop("queries")
            ids, scores, _ = zip(
                *ApproximationFile(**arrays).search(query_ids, vectors, k)
            )
            query_idx = np.repeat(np.arange(len(ids)), list(map(len, ids)))
            cols = [
                pair["block"].as_py() << 32 | query_idx,
                query_ids[query_idx],
                *map(np.concatenate, (ids, scores)),
            ]
            yield pa.record_batch(cols, ["query", "query_id", "vec_id", "score"])

    # Rows are few but expensive, so set an explicit partition count to stop AQE from coalescing them by size.
    n_partitions = min(
        n_files * n_blocks,
        int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    files_df = with_exprs(
        index_df, file="number", block=f"explode(sequence(0, {n_blocks - 1}))"
    )
    probes_df = with_exprs(
        blocks_df, file=f"explode(sequence(0, {n_files - 1}))", block="number"
    )
    left_df, right_df = (
        df.drop("number").repartition(n_partitions, "file", "block")
        for df in (files_df, probes_df)
    )
    pairs_df = left_df.join(right_df.hint("merge"), ["file", "block"])
    hits_df = pairs_df.mapInArrow(
        search_partition, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return (
        hits_df.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _blocks(
    df: DataFrame,
    block_rows: int,
    build_arrays: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
    fields: list[str],
) -> DataFrame:
    """Materialize ``(id, vector)`` rows as numbered blocks, partitioned round-robin so duplicates cause no skew."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            block = pa.concat_batches(batch_list)
            arrays = build_arrays(
                integers(block["id"]), _to_padded_matrix(block["vector"])
            )
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "number": partition_id,
                    **{name: [to_npy(arrays[name])] for name in fields},
                }
            )

    partitioned_df = df.repartition(max(math.ceil(df.count() / block_rows), 1))
    return materialize(
        partitioned_df.mapInArrow(
            pack_partition,
            ", ".join(["number int", *(f"{name} binary" for name in fields)]),
        ),
        "vectors",
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix, using the smallest signed dtype that fits."""
    lengths = integers(pc.list_value_length(vectors))
    values = integers(vectors.flatten())
    dtype = np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix
