"""Convert texts to lines of word shapes: 'Dr.' becomes 'Xx.' and '555-0134' becomes 'ddd-dddd'.

A batch has millions of words but few distinct shapes, so features are computed per shape rather than per word.
"""

from __future__ import annotations

import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm.batches import integers, lengths_to_offsets, run_boundaries

# Words that signal or are part of PII. All other words are represented by their shape alone.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear signed sincerely regards",
    "name": "name nom nombre",
    "street": "street st road rd avenue ave lane drive boulevard blvd",
    "birth": "born dob birth birthday geboren",
    "phone": "phone tel telephone telefon mobile fax call",
    "secret": "password passwd pwd passwort token secret key apikey api_key access_token secret_key bearer",
    "at": "at",
    "dot": "dot",
}
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "akia",
    "asia",
    "aiza",
    "ghp_",
    "gho_",
    "sk-",
    "sk_",
    "xoxb-",
    "xoxp-",
    "eyj",
)
# Sentence punctuation and markup to strip from both ends of a word.
EDGE_PUNCTUATION = "\"'.,;:!?#*$%&|<>"

_CUES = ["", *CUE_WORDS, "key prefix"]
_MIN_KEY_LENGTH = 20


def _char_shape(character: str) -> str:
    if character.isspace():
        return "\n" if character == "\n" else " "
    if character in string.punctuation:
        return character
    if character.isdigit():
        return "d"
    return (
        "X"
        if character.isupper()
        else "x" if unicodedata.category(character)[0] in "LM" else "~"
    )


# Shape lookup table for the Basic Multilingual Plane. Higher code points are clipped to the last entry.
_SHAPES = np.frombuffer(
    "".join(_char_shape(chr(code_point)) for code_point in range(0x10000)).encode(),
    np.uint8,
)


class ShapedLines:
    """Tokens of a batch of texts, split on whitespace and after equals signs. A null text has no tokens.

    ``types`` holds each token's index into ``features``, and ``line_offsets`` groups the tokens into lines. ``starts``
    and ``ends`` are code point offsets into the concatenated texts, where text i begins at ``text_starts[i]``.
    """

    def __init__(self, texts: list[str | None]) -> None:
        self.text_starts = lengths_to_offsets([len(text or "") + 1 for text in texts])
        code_points = np.frombuffer(
            "".join(f"{text or ''}\n" for text in texts).encode("utf-32-le"), "<u4"
        )
        shapes = _SHAPES.take(code_points, mode="clip")
        is_space = shapes <= ord(" ")
        is_boundary = np.ones(len(shapes) + 1, bool)
        is_boundary[1:-1] = (is_space[1:] != is_space[:-1]) | (
            (shapes[:-1] == ord("=")) & (shapes[1:] != ord("="))
        )
        self.starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        self.ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        self.line_offsets = run_boundaries(
            np.searchsorted(np.flatnonzero(shapes == ord("\n")), self.starts)
        )

        encoded_shapes = pc.ascii_rtrim_whitespace(
            self._tokens(shapes)
        ).dictionary_encode()
        types = pa.array(
            integers(encoded_shapes.indices) * len(_CUES) + self._cues(code_points)
        ).dictionary_encode()
        vocab = encoded_shapes.dictionary.to_pylist()
        self.types = types.indices.to_numpy()
        self.features = [
            shape_features(vocab[code // len(_CUES)], _CUES[code % len(_CUES)])
            for code in types.dictionary.to_pylist()
        ]

    def _tokens(self, characters: np.ndarray) -> pa.Array:
        """Split single-byte characters into one string per token, including trailing whitespace."""
        offsets = pa.py_buffer(np.append(self.starts, len(characters)))
        return pa.LargeStringArray.from_buffers(
            len(self.starts), offsets, pa.py_buffer(characters)
        )

    def _cues(self, code_points: np.ndarray) -> np.ndarray:
        words = pc.ascii_lower(
            pc.ascii_trim(
                self._tokens(_fold_to_ascii(code_points)),
                string.whitespace + string.punctuation,
            )
        )
        word_cues = [
            (word, cue_id)
            for cue_id, cue in enumerate(CUE_WORDS.values(), start=1)
            for word in cue.split()
        ]
        ascii_cue_words = [
            _fold_to_ascii(np.array(list(map(ord, word)))).tobytes().decode()
            for word, _ in word_cues
        ]
        match_indices = pc.index_in(words, pa.array(ascii_cue_words, words.type))
        cue_ids = integers(
            pa.array([cue_id for _, cue_id in word_cues]).take(match_indices)
        ).copy()
        long_token_indices = np.flatnonzero(self.ends - self.starts >= _MIN_KEY_LENGTH)
        is_key = np.array(
            [
                word.startswith(KEY_PREFIXES)
                for word in words.take(long_token_indices).to_pylist()
            ],
            bool,
        )
        cue_ids[long_token_indices[is_key]] = len(_CUES) - 1
        return cue_ids


def shape_features(shape: str, cue: str) -> list[str]:
    """Return the model features for a token with the given shape and cue."""
    stripped = shape.strip(EDGE_PUNCTUATION)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    char_classes = "".join(
        char_class for char_class in "Xxd@" if char_class in short_shape
    )
    n_transitions = len(re.findall("[Xx]d|d[Xx]|xX", short_shape))
    features = [
        "token",
        f"outline {short_shape[:10]}",
        f"holds {char_classes}, length {min(len(stripped) // 4, 8)}",
        f"changes {min(n_transitions, 3)}",
        f"first {shape[0]}",
        f"last {shape[-1]}",
    ]
    if "d" in stripped and len(stripped) <= 20:
        features.append(f"exactly {stripped}")
    if cue:
        features += [
            f"cue {cue}",
            f"cue {cue}, first {shape[0]}",
            f"cue {cue}, last {shape[-1]}",
        ]
    return features


def _fold_to_ascii(code_points: np.ndarray) -> np.ndarray:
    """Convert code points to ASCII bytes, replacing non-ASCII values with 0x7F."""
    return np.minimum(code_points, 0x7F).astype(np.uint8)
