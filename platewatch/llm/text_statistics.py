"""Document-level character, word and line statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from platewatch.llm.batches import (
    Words,
    range_coverage_mask,
    get_bytes_and_offsets,
    mix64,
    segment_sums,
    text_slices,
    window_hashes,
)

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WORDS that the text holds more than once, the first included",
    "n_lines": "lines with a word",
    "n_marks": "ASCII punctuation characters other than SYMBOLS",
    "n_digits": "ASCII digits",
    "n_capital_words": "words whose letters are all capitals",
    "n_echo_words": "words that equal the word before",
}
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

# Later classes take precedence when a character belongs to more than one.
_CHARACTER_CLASSES = [string.whitespace, string.punctuation, SYMBOLS, string.digits]


def text_statistics(text: str | Column) -> Column:
    """Compute the ``STATISTICS`` as a struct column. All counts are zero for a null text."""

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(texts[chunk]) for chunk in text_slices(texts)]
        )

    return statistics(text)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    n_whitespace, n_punctuation, n_symbols, n_digits = _count_characters(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    is_uppercase = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    text_word_keys = words.text_numbers << 32 | words.codes
    counts = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy() - n_whitespace,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _is_in_repeated_window(words, text_word_keys), words.offsets
        ),
        "n_lines": n_lines,
        "n_marks": n_punctuation,
        "n_digits": n_digits,
        "n_capital_words": segment_sums(is_uppercase[words.codes], words.offsets),
        "n_echo_words": segment_sums(
            np.diff(text_word_keys, prepend=-1) == 0, words.offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], list(STATISTICS)
    )


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    byte_to_class = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        for byte in characters.encode():
            byte_to_class[byte] = class_id
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    class_ids = range(1, len(_CHARACTER_CLASSES) + 1)
    return [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        for class_id in class_ids
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    distinct_keys = np.unique(
        text_indices << 32
        | lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _is_in_repeated_window(words: Words, text_word_keys: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WORDS)
    window_ids = (
        pa.array(window_hashes(mix64(text_word_keys), REPEAT_WORDS)[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return range_coverage_mask(
        starts[np.bincount(window_ids)[window_ids] > 1],
        REPEAT_WORDS,
        len(text_word_keys),
    )
