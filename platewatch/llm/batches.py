"""Executor-side NumPy and Arrow helpers. Nested lists are represented as a flat array plus offsets."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate number of text bytes a task processes at a time, to bound memory usage.
TEXT_SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values = word_lists.flatten()
        self.counts = integers(pc.list_value_length(word_lists))
        self.offsets = lengths_to_offsets(self.counts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each range of words into a space-separated string."""
        word_lists = to_list_array(
            self.values.take(concat_ranges(starts, lengths)), lengths
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))


def integers(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a NumPy int64 array, filling nulls with zero."""
    return values.cast(pa.int64()).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def range_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte array and offsets of a string or binary array. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Hash each string with XXH64, which is stable across processes, unlike Python's built-in ``hash``."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values.astype(np.uint64) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _ODD_MULTIPLIER + hashes[step:])
        current_width += step
    return hashes


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``TEXT_SLICE_BYTES`` each. A single text is never split, regardless of size."""
    byte_offsets = lengths_to_offsets(integers(pc.binary_length(texts)))[:-1]
    return [
        slice(start, stop)
        for start, stop in pairwise(
            run_boundaries(byte_offsets // TEXT_SLICE_BYTES).tolist()
        )
    ]


def text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch by text size using ``text_slices``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch[column]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_rows`` rows, keeping rows with the same key in one batch.

    The partition must be sorted by the integer column ``key``.
    """
    pending, n_pending, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = run_boundaries(keys)[int(keys[0] == last_key) : -1]
        start = 0
        while (
            group_idx := np.searchsorted(group_starts, start + target_rows - n_pending)
        ) < len(group_starts):
            stop = int(group_starts[group_idx])
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, n_pending, start = [], 0, stop
        pending.append(batch[start:])
        n_pending = n_pending + len(batch) - start
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def to_npy(array: np.ndarray) -> bytes:
    """Serialize an array in the ``.npy`` format, which preserves its shape and dtype."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_npy(data: bytes) -> np.ndarray:
    """Deserialize an array written by ``to_npy``."""
    return np.load(io.BytesIO(data))
