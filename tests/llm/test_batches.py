"""Tests for the Arrow batch helpers and the document encoder."""

from __future__ import annotations

import os
from itertools import batched

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewatch.llm.batches import TEXT_SLICE_BYTES, Words, text_slices, rebatch_by_key
from platewatch.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(
    st.none() | st.text() | st.text("ab1's .\n\t\xa0é"), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.values.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_text_slices_are_bounded_without_splitting_texts():
    texts = pa.array(
        [
            "a" * (3 * TEXT_SLICE_BYTES),
            None,
            "b" * (TEXT_SLICE_BYTES // 2),
            "c" * TEXT_SLICE_BYTES,
            "d",
        ]
    )
    assert text_slices(texts) == [slice(0, 1), slice(1, 4), slice(4, 5)]


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 9), st.integers(1, 9))
@settings(deadline=None)
def test_rebatch_keeps_each_key_in_one_batch(keys, input_batch_size, target_batch_size):
    batches = [
        pa.record_batch({"key": list(chunk)})
        for chunk in batched(sorted(keys), input_batch_size)
    ]
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(rebatched_keys, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in rebatched_keys) == len(set(keys))
    assert all(
        len(chunk) - chunk.count(chunk[-1]) < target_batch_size
        for chunk in rebatched_keys
    )


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    token_ids, token_counts = encoder.encode(pa.array(texts, pa.string()))
    assert token_ids.tolist() == [token for text in texts for token in ids_of(text)]
    assert token_counts.tolist() == [len(ids_of(text)) for text in texts]


def test_encoder_handles_edge_cases_and_very_long_texts(encoder, ids_of):
    texts = [*EDGE_CASE_TEXTS, " " * 499_000 + "a", " " * 1_100_000 + "a"]
    assert encoder.encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in ids_of(text)
    ]


def test_encoder_supports_custom_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path)
        .encode("Some  WORDS here", add_special_tokens=False)
        .ids
    )
    assert DocumentEncoder(path, end_id=7).encode(pa.array(["Some  WORDS here"]))[
        0
    ].tolist() == [*expected, 7]
