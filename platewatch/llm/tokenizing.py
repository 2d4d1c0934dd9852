"""Tokenize texts into token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from platewatch.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# End-of-document token id, appended to every document.
END_ID = 1
ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to the same code point. The rest map to U+0100, U+0101 and so on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
_MAX_FAST_TEXT_LENGTH = 500_000


class DocumentEncoder:
    """Encode texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, then append ``end_id``.

    Plain byte-level vocabularies use ``tiktoken``, which produces the same ids five times faster. Other
    vocabularies, very long texts and texts containing a special token fall back to ``tokenizers``. Null texts are
    treated as empty.

    ``path`` is read by the process that creates the encoder and defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None, end_id: int = END_ID) -> None:
        self._tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _build_tiktoken_encoding(config, self._added)
            if _is_plain_byte_level(config)
            else None
        )
        self.end_id = end_id
        self.highest_id = max(self._tokenizer.get_vocab_size() - 1, end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts and the token count of each text."""
        end_token = np.array([self.end_id], ID_TYPE)
        encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
        token_counts = np.array([len(ids) + 1 for ids in encoded])
        return (
            np.concatenate([part for ids in encoded for part in (ids, end_token)]),
            token_counts,
        )

    def _encode_text(self, text: str) -> np.ndarray:
        if (
            self._fast
            and 0 < len(text) <= _MAX_FAST_TEXT_LENGTH
            and not any(token in text for token in self._added)
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


class DocumentPieces:
    """Documents split into chunks of ``window`` tokens, with any remainder kept as a shorter final chunk."""

    def __init__(self, token_counts: np.ndarray, window: int) -> None:
        chunk_counts = -(-token_counts // window)
        self.documents = parent_indices(chunk_counts)
        self.starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        self.lengths = np.minimum(token_counts[self.documents] - self.starts, window)
        self.offsets = lengths_to_offsets(self.lengths)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with no normalizer and with ids in merge order, so they can serve as merge ranks."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
    ):
        return False
    unsupported_options = [
        model["dropout"],
        model["continuing_subword_prefix"],
        model["end_of_word_suffix"],
    ]
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(unsupported_options)
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return merged_ids == sorted(set(merged_ids))


def _build_tiktoken_encoding(
    config: dict, added_tokens: list[str]
) -> tiktoken.Encoding:
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(unprintable_bytes)
    }
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte_level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
