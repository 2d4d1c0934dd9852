"""Pack a corpus into sequences using a single global plan computed from its length histogram.

Documents are tokenized once and materialized. Each piece is ranked among pieces of the same size by adding its
task-local rank to the counts from all earlier tasks. This avoids shuffling all pieces of one size into a single
partition, however skewed the sizes are. The plan then maps rank ranges to sequence ranges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from platewatch.functions.columns import with_exprs, named
from platewatch.llm.batches import text_batches
from platewatch.llm.packing_plan import Placement, plan_packing
from platewatch.llm.tables import limit_arrow_batch_size, broadcast_model
from platewatch.llm.tokenizing import ID_TYPE, DocumentEncoder, DocumentPieces
from platewatch.storage.scratch import materialize

PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
]

_PIECE_KEY = ["task", "size", "task_rank"]
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "doc_tokens", *_PIECE_KEY], pa.int64()
        ),
        "ids": pa.binary(),
    }
)


def pack_sequences(
    documents: DataFrame,
    encoder: DocumentEncoder,
    *,
    sequence_length: int = 2048,
    unit: int = 8,
    depth: int = 3,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian 32-bit), their checksum ``ids_crc32``, ``sequence_id`` and ``offset`` within the sequence.
    The pieces of a sequence are contiguous.

    Lengths are rounded up to multiples of ``unit`` for planning. Combinations of up to ``depth`` pieces are chosen by
    least squares, and the remaining pieces are packed greedily. Documents are split every ``sequence_length`` tokens,
    and further only as needed to keep unfilled units within ``max_padding``.

    A null or empty text encodes to just the end token. Duplicate rows are packed separately, a null ``doc_id`` stays
    null, and pieces of equal size are placed in input order. Other columns are ignored. Empty input returns no rows.
    """
    if sequence_length % unit:
        raise ValueError(
            f"the sequence length {sequence_length} is no multiple of the unit {unit}"
        )
    tokenized_df = materialize(
        _tokenize_into_pieces(documents, encoder, sequence_length, unit),
        "pieces",
        compression="zstd",
    )
    # Compute the checksum at scan time so that queries reading only the layout do not shuffle token ids.
    pieces = with_exprs(tokenized_df, ids_crc32="crc32(ids)")
    capacity = sequence_length // unit
    short_df = pieces.where(f"size < {capacity}")
    plan = plan_packing(
        dict(short_df.groupBy("size").count().collect()), capacity, depth, max_padding
    )

    # Full-size pieces each get their own sequence, so they need neither planning nor a shuffle.
    n_planned = max(
        (placement.first_sequence + placement.pieces for placement in plan), default=0
    )
    sequence_id_expr = f"{n_planned} + shiftleft(task, 32) + task_rank"
    full_df = with_exprs(
        pieces.where(f"size = {capacity}"), sequence_id=sequence_id_expr, offset="0L"
    )
    return (
        _apply_packing_plan(short_df, plan, unit)
        .select(PIECE_COLUMNS)
        .union(full_df.select(PIECE_COLUMNS))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        *named(pieces="sort_array(collect_list(struct(offset, doc_id, length, ids)))")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _tokenize_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, sequence_length: int, unit: int
) -> DataFrame:
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_counters = defaultdict(count)
        for batch in text_batches(batches):
            ids, token_counts = broadcast_encoder.value.encode(batch["text"])
            pieces = DocumentPieces(token_counts, sequence_length)
            sizes = (-(-pieces.lengths // unit)).tolist()
            columns = {
                "doc_id": batch["doc_id"].take(pieces.documents),
                "start": pieces.starts,
                "length": pieces.lengths,
                "doc_tokens": token_counts[pieces.documents],
                "task": [TaskContext.get().partitionId()] * len(sizes),
                "size": sizes,
                "task_rank": [next(rank_counters[size]) for size in sizes],
                "ids": [
                    ids[start:stop].tobytes()
                    for start, stop in zip(pieces.offsets, pieces.offsets[1:])
                ],
            }
            yield pa.RecordBatch.from_pydict(columns, _PIECE_SCHEMA)

    return (
        limit_arrow_batch_size(documents)
        .select("doc_id", "text")
        .mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))
    )


def _apply_packing_plan(
    pieces: DataFrame, plan: list[Placement], unit: int
) -> DataFrame:
    """Assign pieces to sequences and offsets, joining the token ids back last so they are shuffled only once."""
    token_columns = ["ids", "ids_crc32"]
    placed_df = _place(_rank_within_size(pieces.drop(*token_columns)), plan, unit)
    sequence_window = Window.partitionBy("sequence_id").orderBy("slot")
    layout_df = placed_df.withColumn(
        "offset", F.sum("length").over(sequence_window) - col("length")
    )
    packed_df = layout_df.join(pieces.select(*_PIECE_KEY, *token_columns), _PIECE_KEY)
    if not any(placement.skip for placement in plan):
        return packed_df
    first_byte = f"skip * {unit * ID_TYPE.itemsize} + 1"
    n_bytes = f"length * {ID_TYPE.itemsize}"
    return with_exprs(
        with_exprs(packed_df, ids=f"substring(ids, int({first_byte}), int({n_bytes}))"),
        ids_crc32="crc32(ids)",
    )


def _rank_within_size(pieces: DataFrame) -> DataFrame:
    counts = pieces.groupBy("task", "size").count()
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("task")) - col(
        "count"
    )
    offsets = counts.select("task", "size", rank_offset.alias("earlier"))
    return with_exprs(
        pieces.join(offsets, ["task", "size"]), rank="earlier + task_rank"
    )


def _place(pieces: DataFrame, plan: list[Placement], unit: int) -> DataFrame:
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in plan], schema)
    )
    return with_exprs(
        pieces.join(broadcast(plan_df), "size").where(
            "rank >= first_rank AND rank < first_rank + pieces"
        ),
        sequence_id="first_sequence + rank - first_rank",
        start=f"start + skip * {unit}",
        length=f"least(take * {unit}, length - skip * {unit})",
    )
