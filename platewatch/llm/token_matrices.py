"""Training matrices built with best-fit-decreasing packing (Ding et al., "Fewer Truncations", ICML 2024).

Each task tokenizes its documents, buffers them into shards of bounded size and packs each shard independently. There
is no shuffle, and a retried task writes the same matrices. A shard fills thousands of sequences, so the overhead of
one or two partially filled ones is negligible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from platewatch.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    text_batches,
    to_npy,
)
from platewatch.llm.tables import limit_arrow_batch_size, broadcast_model
from platewatch.llm.tokenizing import DocumentEncoder, DocumentPieces

MATRIX_SCHEMA = pa.schema(
    {
        "matrix_id": pa.int64(),
        "n_sequences": pa.int32(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
)

_PADDING_SENTINEL = -1
_ROW_GROUP_BYTES = 16 << 20


class CapacityTree:
    """Segment tree indexing open sequences by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        """Register a sequence with its remaining free space."""
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and free space, or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items, longest first, into the fullest sequence with enough space. Return each sequence's item indices."""
    tree, sequences = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        sequence_id, free_space = tree.take_tightest(lengths[item]) or (
            len(sequences),
            capacity,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(item)
        if free_space > lengths[item]:
            tree.add(sequence_id, free_space - lengths[item])
    return sequences


def pack_matrices(
    documents: DataFrame,
    encoder: DocumentEncoder,
    *,
    sequence_length: int = 2048,
    matrix_rows: int = 32,
    pad_id: int = 0,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into matrices of up to ``matrix_rows`` sequences, one ``MATRIX_SCHEMA`` row per matrix.

    ``input_ids`` and ``position_ids`` are ``.npy`` matrices in the smallest unsigned dtype; positions restart at 0
    for every segment. ``cu_seqlens`` holds the cumulative segment lengths over the flattened matrix, in the format
    expected by variable-length attention. Segment i starts at token ``doc_starts[i]`` of document ``doc_ids[i]``.
    Padding is a separate segment with a null start.

    Only documents longer than a sequence are split, and no tokens are dropped. A null or empty text encodes to just
    the EOS token. Duplicate rows are each packed once, a null ``doc_id`` stays null, and pieces of equal length are
    packed in input order. Other columns are ignored, and empty input produces empty output.
    """
    encoder_broadcast = broadcast_model(documents.sparkSession, encoder)
    token_dtype = np.min_scalar_type(max(encoder.highest_id, pad_id))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix_ids = count(TaskContext.get().partitionId() << 32)
        for shard in _iter_shards(
            batches, encoder_broadcast.value, token_dtype, shard_tokens, sequence_length
        ):
            sequences = best_fit_decreasing(
                shard.pieces.lengths.tolist(), sequence_length
            )
            for rows in batched(sequences, matrix_rows):
                matrix = {"matrix_id": next(matrix_ids), **shard.matrix(rows, pad_id)}
                yield pa.RecordBatch.from_pylist([matrix], MATRIX_SCHEMA)

    return (
        limit_arrow_batch_size(documents)
        .select("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(MATRIX_SCHEMA))
    )


def write_matrices(matrices_df: DataFrame, path: str) -> DataFrame:
    """Write matrices to a new Parquet directory, in row groups that a data loader can stream, and read them back."""
    matrices_df.write.options(
        **{"parquet.block.size": _ROW_GROUP_BYTES, "parquet.enable.dictionary": False}
    ).parquet(path, compression="zstd")
    return matrices_df.sparkSession.read.schema(matrices_df.schema).parquet(path)


class _Shard:
    """A group of tokenized documents, split into pieces of at most ``sequence_length`` tokens."""

    def __init__(
        self,
        encoded_batches: list[tuple[pa.Array, np.ndarray, np.ndarray]],
        sequence_length: int,
    ) -> None:
        doc_ids, token_ids, token_counts = zip(*encoded_batches)
        self.pieces = DocumentPieces(np.concatenate(token_counts), sequence_length)
        self._doc_ids = (
            pa.concat_arrays(doc_ids).cast(pa.int64()).take(self.pieces.documents)
        )
        self._ids = np.concatenate(token_ids)
        self._width = sequence_length

    def matrix(self, rows: Sequence[list[int]], pad_id: int) -> dict:
        segments = []
        for row in rows:
            lengths = self.pieces.lengths[row].tolist()
            segments += zip(row, lengths)
            if sum(lengths) < self._width:
                segments.append((_PADDING_SENTINEL, self._width - sum(lengths)))
        piece_indices, lengths = np.array(segments).T
        is_text = piece_indices != _PADDING_SENTINEL
        input_ids = np.full(len(rows) * self._width, pad_id, self._ids.dtype)
        input_ids[np.repeat(is_text, lengths)] = self._ids[
            concat_ranges(self.pieces.offsets[piece_indices[is_text]], lengths[is_text])
        ]
        position_ids = concat_ranges(np.zeros_like(lengths), lengths).astype(
            np.min_scalar_type(self._width - 1)
        )
        return {
            "n_sequences": len(rows),
            "n_tokens": lengths[is_text].sum(),
            "input_ids": to_npy(input_ids.reshape(-1, self._width)),
            "position_ids": to_npy(position_ids.reshape(-1, self._width)),
            "cu_seqlens": lengths_to_offsets(lengths).tolist(),
            "doc_ids": self._doc_ids.take(
                pa.array(piece_indices, mask=~is_text)
            ).to_pylist(),
            "doc_starts": pa.array(
                self.pieces.starts[piece_indices], mask=~is_text
            ).to_pylist(),
        }


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: DocumentEncoder,
    token_dtype: np.dtype,
    shard_tokens: int,
    sequence_length: int,
) -> Iterator[_Shard]:
    encoded_batches, buffered_tokens = [], 0
    for batch in text_batches(batches):
        token_ids, token_counts = encoder.encode(batch["text"])
        encoded_batches.append(
            (batch["doc_id"], token_ids.astype(token_dtype), token_counts)
        )
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            yield _Shard(encoded_batches, sequence_length)
            encoded_batches, buffered_tokens = [], 0
    if encoded_batches:
        yield _Shard(encoded_batches, sequence_length)
