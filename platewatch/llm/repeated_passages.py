"""Repeated passage removal using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference. Text is factorized greedily against suffix-indexed reference blocks. Each
factor is the longest match at any other position, and long factors are the duplicate spans.

Blocks are partitioned by content, so a text is only compared against blocks where it could have a long factor:

1. Every window of ``min_words`` has an anchor (minimizer): its n-gram of ``anchor_words`` with the lowest hash.
   Consecutive windows with the same anchor form a segment. Identical windows have identical anchors.
2. Anchors are counted. A segment whose anchor occurs once cannot match, so it is never sent to a block.
3. The remaining segments are shuffled to their anchor's block, where they are indexed and factorized.
4. A hot anchor is salted across several blocks. Each block emits its deduplicated windows, which are then
   repartitioned by the hash of the whole window and factorized in a second pass.

Hashes are only used for partitioning; duplicates are detected by comparing the words themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.llm.batches import (
    Words,
    range_coverage_mask,
    integers,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_boundaries,
    hash_strings,
    segment_sums,
    text_batches,
    rebatch_by_key,
    window_hashes,
)
from platewatch.llm.tables import WORD_PATTERN, limit_arrow_batch_size
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import materialize

MIN_WORDS = 35

# Target segment count per reference block. Segments of several anchors are batched together to reach it.
_SEGMENTS_PER_BLOCK = 1000
_TEXT_KEY = {"doc_id": pa.int64(), "text_hash": pa.int64()}
_LOCATION_FIELDS = {**_TEXT_KEY, "start": pa.int32(), "length": pa.int32()}
_ANCHORED_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "anchor": pa.int64(), "occurrences": pa.int32()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "block": pa.int64(),
        "is_dealt": pa.bool_(),
        "words": pa.string(),
    }
)
_SOURCE_FIELDS = {"source_doc_id": pa.int64(), "source_start": pa.int32()}
# A row is either a factor (source fields set) or a window awaiting factorization (words set).
_PARSED_SCHEMA = pa.schema([*_SEGMENT_SCHEMA, *_SOURCE_FIELDS.items()])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    anchor_words: int = 8,
    anchor_stretches: int = 500,
) -> DataFrame:
    """Remove from ``(doc_id, text)`` every word in a window of ``min_words`` that also occurs at another position.

    All occurrences are removed, including the first and repeats within one text. Each output row has the remaining
    ``text`` with its whitespace preserved, ``n_words``, ``n_removed`` and the removed ``spans`` as word offsets (end
    exclusive). An anchor with more than ``anchor_stretches`` segments is salted across several blocks. Neither
    anchor setting affects the result.

    A null text stays null and has no words. Duplicate rows match each other and are all returned. A null or
    duplicate ``doc_id`` is passed through, other columns are ignored, and empty input produces empty output.
    """
    texts_df = _with_text_keys(documents)
    factors_df = _collect_parts_by_text(
        _factorize_texts(texts_df, min_words, anchor_words, anchor_stretches),
        "start",
        "length",
    )
    return _join_parts(texts_df, factors_df, "left").mapInArrow(
        _remove_factors, from_arrow_schema(_RESULT_SCHEMA)
    )


def long_factors(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    anchor_words: int = 8,
    anchor_stretches: int = 500,
) -> DataFrame:
    """Return the factors that ``remove_repeated_passages`` removes, each with the location of another occurrence.

    The ``length`` words at ``start`` in ``doc_id`` equal those at ``source_start`` in ``source_doc_id``.
    """
    factors_df = _factorize_texts(
        _with_text_keys(documents), min_words, anchor_words, anchor_stretches
    )
    return factors_df.select("doc_id", "start", "length", *_SOURCE_FIELDS)


class ReferenceBlock:
    """Text segments indexed by a suffix array over the start positions of all full windows."""

    def __init__(self, segments: pa.Array, min_words: int) -> None:
        self.words = Words(segments)
        self._min_words = min_words
        starts = self.words.window_starts(min_words)
        suffix_lengths = (
            self.words.offsets[1:][self.words.text_numbers[starts]] - starts
        )

        # One zero-padded row per suffix. Big-endian codes allow the rows to be sorted as byte strings.
        width = int(self.words.counts.max()) + 1
        code_dtype = np.min_scalar_type(len(self.words.vocabulary)).newbyteorder(">")
        codes = np.concatenate(
            [self.words.codes + 1, np.zeros(width, np.int32)]
        ).astype(code_dtype)
        suffixes = sliding_window_view(codes, width)[starts]
        suffixes[np.arange(width) >= suffix_lengths[:, None]] = 0
        order = np.argsort(
            suffixes.view(f"S{width * codes.itemsize}").ravel(), kind="stable"
        )

        # A suffix shares its longest common prefix (LCP) with one of its two neighbours in sorted order.
        sorted_suffixes = suffixes[order]
        mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
        mismatches[:, -1] = True
        lcp = np.concatenate([[0], mismatches.argmax(axis=1), [0]])
        self._longest_match = np.zeros(len(codes), np.int64)
        self._longest_match[starts[order]] = np.minimum(
            np.maximum(lcp[:-1], lcp[1:]), suffix_lengths[order]
        )
        self._source = np.zeros(len(codes), np.int64)
        neighbours = np.arange(len(order)) + np.where(lcp[1:] > lcp[:-1], 1, -1)
        self._source[starts[order]] = starts[order[neighbours]]
        self.distinct_windows = starts[order[lcp[:-1] < min_words]]

    def long_factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each long factor's start, length and source, using a greedy parse vectorized over all segments.

        A match shorter than a window counts as one literal word. After a long match, parsing resumes at the first
        window that crosses its end. Resuming at the end itself would miss matches spanning that boundary.
        """
        cursors = self.words.offsets[:-1]
        ends = self.words.offsets[1:]
        factor_starts = []
        while len(cursors):
            factor_starts.append(
                cursors[self._longest_match[cursors] >= self._min_words]
            )
            cursors = cursors + np.maximum(
                self._longest_match[cursors] - self._min_words + 1, 1
            )
            has_window = cursors + self._min_words <= ends
            cursors = cursors[has_window]
            ends = ends[has_window]
        starts = np.concatenate(factor_starts)
        return starts, self._longest_match[starts], self._source[starts]


def _with_text_keys(documents: DataFrame) -> DataFrame:
    return select_exprs(
        limit_arrow_batch_size(documents),
        doc_id="bigint(doc_id)",
        text_hash="xxhash64(text)",
        text="text",
    )


def _factorize_texts(
    texts_df: DataFrame, min_words: int, anchor_words: int, anchor_stretches: int
) -> DataFrame:
    anchored_df = materialize(
        _find_anchored_segments(texts_df, min_words, min(anchor_words, min_words)),
        "anchors",
    )
    candidates_df = _collect_parts_by_text(
        _assign_blocks(anchored_df, anchor_stretches),
        "start",
        "length",
        "block",
        "is_dealt",
    )
    segments_df = _join_parts(texts_df, candidates_df, "inner").mapInArrow(
        _extract_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    next_block_expr = (
        "IF(words IS NULL, text_hash ^ coalesce(doc_id, 0), xxhash64(words))"
    )
    return _factorize_in_blocks(
        with_exprs(_factorize_in_blocks(segments_df, min_words), block=next_block_expr),
        min_words,
    )


def _find_anchored_segments(
    texts_df: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    ngrams_per_window = min_words - anchor_words + 1

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch["text"])
            window_starts = words.window_starts(min_words)
            if not len(window_starts):
                continue
            hashes = window_hashes(
                hash_strings(words.vocabulary)[words.codes], anchor_words
            )
            anchor_positions = _find_minimizer_positions(hashes, ngrams_per_window)[
                window_starts
            ]
            anchors, text_indices = (
                hashes[anchor_positions],
                words.text_numbers[window_starts],
            )

            # Cap the segment length, since periodic text can share one anchor across any number of windows.
            runs = run_boundaries(anchors, text_indices)
            first = np.flatnonzero(
                concat_ranges(np.zeros_like(runs[1:]), np.diff(runs))
                % ngrams_per_window
                == 0
            )
            last = np.append(first[1:], len(window_starts)) - 1
            columns = {
                **{name: batch[name].take(text_indices[first]) for name in _TEXT_KEY},
                "start": window_starts[first] - words.offsets[text_indices[first]],
                "length": last - first + min_words,
                "anchor": anchors[first].view(np.int64),
                "occurrences": 1 + (anchor_positions[first] != anchor_positions[last]),
            }
            yield pa.RecordBatch.from_pydict(columns, _ANCHORED_SCHEMA)

    return texts_df.mapInArrow(find_segments, from_arrow_schema(_ANCHORED_SCHEMA))


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).astype(np.int64)


def _assign_blocks(anchored_df: DataFrame, anchor_stretches: int) -> DataFrame:
    """Keep the segments whose anchor is repeated and assign each a ``block``.

    The n segments of a hot anchor are salted across at most sqrt(n) blocks. Each block emits a window at most once,
    so neither pass shuffles many more than sqrt(n) rows to one key.
    """
    counts_df = (
        anchored_df.groupBy("anchor").agg(*named(n="sum(occurrences)")).where("n > 1")
    )
    repeated_df = materialize(
        select_exprs(
            counts_df,
            "anchor",
            blocks=f"ceil(n / greatest({anchor_stretches}, sqrt(n)))",
        ),
        "repeated",
    )
    location_cols = [*_TEXT_KEY, "start"]
    matched_df = join_lookups(
        anchored_df, Lookup(repeated_df, ["anchor"]), spread_by=location_cols
    ).where("blocks IS NOT NULL")
    return with_exprs(
        matched_df,
        block=f"anchor ^ pmod(xxhash64({', '.join(location_cols)}), blocks)",
        is_dealt="blocks > 1",
    )


def _collect_parts_by_text(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy(*_TEXT_KEY).agg(collect_set(struct(*fields)).alias("parts"))


def _join_parts(texts_df: DataFrame, parts_df: DataFrame, how: str) -> DataFrame:
    """Join ``parts_df`` to the texts. Both callers use the same columns and join keys, so texts are shuffled once."""
    join_condition = expr("doc_id <=> its_id AND text_hash = its_hash")
    return texts_df.join(
        parts_df.toDF("its_id", "its_hash", "parts").hint("merge"), join_condition, how
    ).drop("its_id", "its_hash")


def _locate_parts(
    batch: pa.RecordBatch, words: Words
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened parts with their row indices, start offsets in ``words`` and lengths."""
    parts = batch["parts"].flatten()
    row_indices = parent_indices(integers(pc.list_value_length(batch["parts"])))
    return (
        parts,
        row_indices,
        words.offsets[row_indices] + integers(parts.field("start")),
        integers(parts.field("length")),
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = Words(batch["text"])
        parts, row_indices, starts, lengths = _locate_parts(batch, words)
        columns = {
            **{name: batch[name].take(row_indices) for name in _TEXT_KEY},
            **{field.name: parts.field(field.name) for field in parts.type},
            "words": words.joined(starts, lengths),
        }
        yield pa.RecordBatch.from_pydict(columns, _SEGMENT_SCHEMA)


def _factorize_in_blocks(segments_df: DataFrame, min_words: int) -> DataFrame:
    """Replace segments with their long factors and, for salted anchors, their distinct windows."""

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block", _SEGMENTS_PER_BLOCK):
            if batch["words"].null_count:
                yield batch.filter(batch["words"].is_null()).cast(_PARSED_SCHEMA)
            if batch["words"].null_count < len(batch):
                yield from _factorize_block(
                    batch.filter(batch["words"].is_valid()), min_words
                )

    return (
        segments_df.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(factorize_partition, from_arrow_schema(_PARSED_SCHEMA))
    )


def _factorize_block(
    segments: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    block = ReferenceBlock(segments["words"], min_words)

    def resolve_locations(positions: np.ndarray) -> dict:
        row_indices = block.words.text_numbers[positions]
        starts = (
            integers(segments["start"])[row_indices]
            + positions
            - block.words.offsets[row_indices]
        )
        return {
            "start": starts,
            **{name: segments[name].take(row_indices) for name in _TEXT_KEY},
        }

    def build_batch(
        positions: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(positions), field.type) for field in _PARSED_SCHEMA
        }
        return pa.RecordBatch.from_pydict(
            null_columns | resolve_locations(positions) | columns, _PARSED_SCHEMA
        )

    starts, lengths, source_positions = block.long_factors()
    sources = resolve_locations(source_positions)
    yield build_batch(
        starts,
        length=lengths,
        source_doc_id=sources["doc_id"],
        source_start=sources["start"],
    )

    is_salted = integers(segments["is_dealt"]) > 0
    if len(
        window_starts := block.distinct_windows[
            is_salted[block.words.text_numbers[block.distinct_windows]]
        ]
    ):
        lengths = np.full(len(window_starts), min_words)
        yield build_batch(
            window_starts,
            length=lengths,
            words=block.words.joined(window_starts, lengths),
        )


def _remove_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = Words(batch["text"])
        _, _, starts, lengths = _locate_parts(batch, words)
        is_removed = range_coverage_mask(starts, lengths, len(words.values))

        boundaries = run_boundaries(is_removed, words.text_numbers)
        span_starts = boundaries[:-1][is_removed[boundaries[:-1]]]
        span_ends = boundaries[1:][is_removed[boundaries[:-1]]]
        row_indices = words.text_numbers[span_starts]
        relative_bounds = [
            span_starts - words.offsets[row_indices],
            span_ends - words.offsets[row_indices],
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
            np.bincount(row_indices, minlength=len(batch)),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": list(
                map(_remove_spans, batch["text"].to_pylist(), spans.to_pylist())
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.offsets),
            "spans": spans,
        }
        yield pa.RecordBatch.from_pydict(columns, _RESULT_SCHEMA)


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    """Remove each word in ``spans`` along with its trailing whitespace."""
    if not spans:
        return text
    leading_space, *words_and_separators = re.split(f"({WORD_PATTERN})", text)
    for span in reversed(spans):
        del words_and_separators[2 * span["start"] : 2 * span["end"]]
    return leading_space + "".join(words_and_separators)
