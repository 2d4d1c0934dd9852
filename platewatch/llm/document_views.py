"""Hashed term features for two views of a document: text content and page metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from platewatch.functions.columns import select_exprs
from platewatch.llm.batches import (
    Words,
    integers,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
    run_boundaries,
    mix64,
    hash_strings,
    text_slices,
)
from platewatch.llm.tables import limit_arrow_batch_size
from platewatch.llm.text_statistics import text_statistics

VIEWS = ("content", "metadata")

# Wide enough that hash collisions with informative terms are rare, even in very long texts.
_TERM_BITS = 32
_WORD, _STEM, _STYLE = range(3)
# Prefixes of these lengths act as stems, matching the inflected forms of a word.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Texts are scored in sliding windows, so a passage's weight does not depend on the document's length.
_WINDOW_WORDS = 200
_WINDOW_STEP = 100
# A word or stem emits one term for each count threshold it reaches within a window.
_COUNT_LEVELS = (1, 2, 3)
_LEVEL_BITS = 2
# Minimum fraction of a window's words that must share a style (uppercase, punctuation, repetition) to emit its term.
_STYLE_SHARE = 1 / 4

# Page layout ratios for the metadata view, and the thresholds at which each emits a term.
_LAYOUT_FEATURES = (
    "n_lines / (n_words + 1)",
    "n_dup_lines / (n_lines + 1)",
    "n_repeat_words / (n_words + 1)",
    "n_symbols / (word_chars + 1)",
    "n_marks / (word_chars + 1)",
    "n_digits / (word_chars + 1)",
)
_LAYOUT_THRESHOLDS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.6)


class TermWindows(NamedTuple):
    """Flattened window terms (``held``), term counts per window (``lengths``) and window counts (``per_text``)."""

    held: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def build_document_views(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and one column for each of ``VIEWS``.

    The content view is the raw text, which is far smaller than the output of ``extract_window_terms``. The metadata
    view contains terms for source, language, declared size and layout, but no words. Null metadata is hashed like any
    other value, and a null text has null content.
    """
    stats_df = limit_arrow_batch_size(documents).select(
        *("doc_id", "lang", "source", "n_chars"),
        xxhash64("text").alias("text_hash"),
        col("text").alias("content"),
        text_statistics("text").alias("counts"),
    )
    fields = ["'source', source", "'lang', lang", "'size', floor(log2(n_chars))"]
    layout = [
        f"IF({ratio} >= {threshold}, hash('layout', {index}, {threshold}), NULL)"
        for index, ratio in enumerate(_LAYOUT_FEATURES)
        for threshold in _LAYOUT_THRESHOLDS
    ]
    terms = ", ".join(
        f"pmod({term}, {2**_TERM_BITS})"
        for term in [*(f"hash({field})" for field in fields), *layout]
    )
    metadata = f"array_distinct(array_compact(array({terms})))"
    return select_exprs(
        stats_df.select("*", "counts.*"),
        "doc_id",
        "text_hash",
        "content",
        metadata=metadata,
    )


def extract_window_terms(
    texts: pa.Array, term_filter: np.ndarray | None = None
) -> Iterator[TermWindows]:
    """Yield the word, stem and style terms of each sliding window, one slice of the texts at a time.

    The windows cover every word, and a short or null text produces a single window. Pass the terms of interest as
    ``term_filter`` to skip counting the others.
    """
    return (
        _build_windows(Words(texts[text_slice]), term_filter)
        for text_slice in text_slices(texts)
    )


def extract_text_terms(texts: pa.Array) -> pa.ChunkedArray:
    """Return the distinct terms of each text across all of its windows."""
    chunks = []
    for terms, lengths, window_counts in extract_window_terms(texts):
        pairs = np.sort(
            np.repeat(parent_indices(window_counts), lengths) << _TERM_BITS | terms
        )
        chunks.append(
            to_list_array(
                *_unpack_row_terms(
                    pairs[run_boundaries(pairs)[:-1]], len(window_counts)
                )
            )
        )
    return pa.chunked_array(chunks, pa.list_(pa.uint32()))


def _build_windows(words: Words, term_filter: np.ndarray | None) -> TermWindows:
    n_windows = (
        1
        + (np.maximum(words.counts - _WINDOW_WORDS, 0) + _WINDOW_STEP - 1)
        // _WINDOW_STEP
    )
    text_ids = parent_indices(n_windows)
    sizes = np.minimum(words.counts[text_ids], _WINDOW_WORDS)
    # Align the last window with the end of the text so that it is as long as the others.
    starts = np.minimum(
        concat_ranges(np.zeros_like(n_windows), n_windows) * _WINDOW_STEP,
        words.counts[text_ids] - sizes,
    )
    starts += words.offsets[text_ids]

    def count_terms(
        hashes: np.ndarray, codes: np.ndarray, is_term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed (window, term) pairs and their counts. The lowest bits are reserved for the count level."""
        terms = hashes & 2 ** (_TERM_BITS - _LEVEL_BITS) - 1
        if term_filter is not None:
            is_term = is_term & pc.is_in(
                terms, pa.array(term_filter >> _LEVEL_BITS)
            ).to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(is_term[codes])
        first, stop = np.searchsorted(positions, [starts, starts + sizes])
        window_terms = terms[codes[positions[concat_ranges(first, stop - first)]]]
        pairs = np.sort(
            parent_indices(stop - first) << _TERM_BITS | window_terms << _LEVEL_BITS
        )
        boundaries = run_boundaries(pairs)
        return pairs[boundaries[:-1]], np.diff(boundaries)

    pair_chunks = []
    for hashes, is_term in _hash_words_and_stems(words.vocabulary):
        pairs, counts = count_terms(hashes, words.codes, is_term)
        pair_chunks += [
            pairs[counts >= min_count] | level
            for level, min_count in enumerate(_COUNT_LEVELS)
        ]
    hashes, codes = _hash_word_styles(words)
    pairs, counts = count_terms(hashes, codes, np.ones(len(hashes), bool))
    pair_chunks.append(pairs[counts >= _STYLE_SHARE * sizes[pairs >> _TERM_BITS]])
    return TermWindows(
        *_unpack_row_terms(np.sort(np.concatenate(pair_chunks)), len(sizes)), n_windows
    )


def _hash_words_and_stems(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes for whole words, then for each stem length, with a mask of the words that are long enough."""
    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    data, offsets = get_bytes_and_offsets(normalized)
    starts = offsets[:-1]
    n_chars = integers(pc.utf8_length(normalized))
    # The hash is a sum over (position, byte) pairs, so one cumulative sum gives the hash of every prefix.
    sums = lengths_to_offsets(
        mix64(concat_ranges(np.ones_like(starts), np.diff(offsets)) << 8 | data).view(
            np.int64
        )
    )
    yield np.diff(sums[offsets]) + _WORD, np.ones(len(normalized), bool)
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    first_char_indices = lengths_to_offsets(n_chars)[:-1]
    start_sums = sums[starts]
    for length in _STEM_LENGTHS:
        ends = char_offsets.take(first_char_indices + length, mode="clip")
        yield sums[ends] - start_sums + _STEM, n_chars >= length


def _hash_word_styles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the style hashes and each word's index into them."""
    last_char = pc.utf8_slice_codeunits(words.vocabulary, -1).dictionary_encode()
    punctuation = pc.if_else(
        pc.utf8_is_alnum(last_char.dictionary), "", last_char.dictionary
    )
    hashes = hash_strings(
        pc.replace_substring_regex(punctuation, r"[^.,!?]", "#"), _STYLE
    ).view(np.int64)
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    is_repeat = np.diff(words.text_numbers << 32 | words.codes, prepend=-1) == 0
    codes = (4 * integers(last_char.indices) + is_upper)[words.codes] + 2 * is_repeat
    return (hashes[:, None] + np.arange(4)).ravel(), codes


def _unpack_row_terms(pairs: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    return (pairs & 2**_TERM_BITS - 1).astype(np.uint32), np.bincount(
        pairs >> _TERM_BITS, minlength=n_rows
    )
