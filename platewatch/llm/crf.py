"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) that tags spans of words.

Each line is a sequence with BIO tags: 0 is outside all spans; 2k + 1 and 2k + 2 begin and continue a span of kind k.
Each time step is vectorized across all lines of a batch, so Python loops run over positions rather than tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from platewatch.llm.batches import lengths_to_offsets, parent_indices, concat_ranges
from platewatch.llm.word_shapes import EDGE_PUNCTUATION, ShapedLines

# A token's tag depends on the features of the tokens at these relative offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_PADDING_FEATURES = ["beyond the line"]
_FORBIDDEN_SCORE = -1e4


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class PackedSequences:
    """Lines packed in time-major order: all first tokens, longest line first, then all second tokens, and so on."""

    def __init__(self, lines: ShapedLines) -> None:
        lengths = np.diff(lines.line_offsets)
        sorted_indices = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths, minlength=2)[:0:-1])[::-1]
        line_indices = sorted_indices[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        positions = parent_indices(batch_sizes)
        self.tokens = lines.line_offsets[line_indices] + positions

        steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]
        self.first_words = steps[0]
        # (previous, current) token slices for each later time step, limited to the lines that reach that step.
        self.moves = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(steps)
        ]

        self.features = [*lines.features, _PADDING_FEATURES]
        self.neighbours = []
        remaining = lengths[line_indices] - positions
        for offset in CONTEXT_OFFSETS:
            is_in_line = (positions >= -offset) & (offset < remaining)
            types = lines.types.take(self.tokens + offset, mode="clip")
            self.neighbours.append(np.where(is_in_line, types, len(lines.features)))


class SpanTagger:
    """A CRF span tagger fitted to a small set of annotated texts by maximum likelihood with an L2 penalty."""

    def __init__(
        self,
        texts: list[str | None],
        spans: Sequence[Sequence[Span]],
        l2_penalty: float = 0.1,
    ) -> None:
        lines = ShapedLines(texts)
        self.kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        feature_names = sorted(
            {
                name
                for features in [*lines.features, _PADDING_FEATURES]
                for name in features
            }
        )
        self._columns = {name: column for column, name in enumerate(feature_names)}

        tags = np.arange(2 * len(self.kinds) + 1)
        is_inside_tag = (tags > 0) & (tags % 2 == 0)
        same_kind = (tags[:, None] + 1) // 2 == tags // 2
        self._transitions = np.where(is_inside_tag & ~same_kind, _FORBIDDEN_SCORE, 0)
        self._weights = np.zeros((len(CONTEXT_OFFSETS), len(feature_names), len(tags)))
        if self.kinds and len(lines.starts):
            self._train(PackedSequences(lines), self._tags_of(lines, spans), l2_penalty)

    def tag(self, texts: list[str | None]) -> list[list[Span]]:
        """Return the spans in each text's most likely tag sequence, stripped of surrounding punctuation."""
        lines = ShapedLines(texts)
        spans = [[] for _ in texts]
        tags = self._decode(PackedSequences(lines))
        first_tokens = np.flatnonzero(tags % 2)
        boundaries = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
        last_tokens = boundaries[np.searchsorted(boundaries, first_tokens) + 1] - 1
        text_indices = (
            np.searchsorted(lines.text_starts, lines.starts[first_tokens], side="right")
            - 1
        )
        starts, ends = (
            np.stack([lines.starts[first_tokens], lines.ends[last_tokens]])
            - lines.text_starts[text_indices]
        ).tolist()
        for text_idx, tag, start, end in zip(
            text_indices, tags[first_tokens], starts, ends
        ):
            span_text = texts[text_idx][start:end]
            if stripped := span_text.strip(EDGE_PUNCTUATION):
                start += span_text.index(stripped)
                spans[text_idx].append(
                    Span(self.kinds[tag // 2], start, start + len(stripped))
                )
        return spans

    def _tags_of(
        self, lines: ShapedLines, spans: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        tags = np.zeros(len(lines.starts), int)
        for (text_start, text_end), text_spans in zip(
            pairwise(lines.text_starts), spans
        ):
            for kind, start, end in text_spans:
                first_token = np.searchsorted(
                    lines.ends, text_start + start, side="right"
                )
                span_tags = tags[
                    first_token : np.searchsorted(
                        lines.starts, min(text_start + end, text_end)
                    )
                ]
                span_tags[:] = 2 * self.kinds.index(kind) + 2
                span_tags[:1] -= 1
        return tags

    def _feature_cells(
        self, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero (token type, feature) indices of the design matrix, skipping unknown features."""
        coords = [
            (row, self._columns.get(name, -1))
            for row, names in enumerate(sequences.features)
            for name in names
        ]
        rows, columns = np.array(coords).T
        return rows[columns >= 0], columns[columns >= 0]

    def _decode(self, sequences: PackedSequences) -> np.ndarray:
        rows, columns = self._feature_cells(sequences)
        score_tables = np.zeros(
            (len(CONTEXT_OFFSETS), len(sequences.features), len(self._transitions)),
            np.float32,
        )
        np.add.at(score_tables, (slice(None), rows), self._weights[:, columns])
        return viterbi(
            _compute_emissions(score_tables, sequences),
            self._transitions.astype(np.float32),
            sequences,
        )

    def _train(
        self, sequences: PackedSequences, tags: np.ndarray, l2_penalty: float
    ) -> None:
        design = np.zeros((len(sequences.features), len(self._columns)))
        design[self._feature_cells(sequences)] = 1
        one_hot_tags = np.eye(len(self._transitions))[tags[sequences.tokens]]
        constraints = self._transitions
        n_tags = len(self._transitions)
        observed_counts = sum(
            (
                one_hot_tags[prev].T @ one_hot_tags[curr]
                for prev, curr in sequences.moves
            ),
            np.zeros_like(constraints),
        )
        observed_counts[0] += one_hot_tags[sequences.first_words].sum(axis=0)
        flat_indices = [
            (types[:, None] * n_tags + np.arange(n_tags)).ravel()
            for types in sequences.neighbours
        ]

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights, transitions = np.split(parameters, [self._weights.size])
            return (
                weights.reshape(self._weights.shape),
                transitions.reshape(constraints.shape) + constraints,
            )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(parameters)
            emissions = _compute_emissions(design @ weights, sequences)
            log_partition, marginals, expected_counts = forward_backward(
                emissions, transitions, sequences
            )
            loss = (
                log_partition
                - np.vdot(emissions, one_hot_tags)
                - np.vdot(transitions, observed_counts)
            )
            errors = (marginals - one_hot_tags).ravel()
            errors_by_type = np.array(
                [
                    np.bincount(indices, errors, len(design) * n_tags).reshape(
                        -1, n_tags
                    )
                    for indices in flat_indices
                ]
            )
            gradient = np.append(
                design.T @ errors_by_type, expected_counts - observed_counts
            )
            return (
                loss + l2_penalty * parameters @ parameters / 2,
                gradient + l2_penalty * parameters,
            )

        solution = _minimise_lbfgs(
            loss_and_gradient, np.zeros(self._weights.size + constraints.size)
        )
        self._weights, self._transitions = unpack(solution)


def _compute_emissions(
    score_tables: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Compute the emission score for each token and tag from the scores per context offset and token type."""
    scores = np.zeros(
        (len(sequences.tokens), score_tables.shape[2]), score_tables.dtype
    )
    for table, types in zip(score_tables, sequences.neighbours):
        scores += table.take(types, axis=0)
    return scores


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Return the most likely tag sequence, in text order. Each line starts with a transition from tag 0."""
    # Put tags on the first axis so that each operation is vectorized across lines.
    scores = emissions.T.copy()
    scores[:, sequences.first_words] += transitions[0][:, None]
    for prev, curr in sequences.moves:
        best_incoming = (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
        # Only score differences matter, so subtract a baseline to preserve precision on long lines.
        scores[:, curr] += best_incoming - best_incoming[0]
    tags = scores.argmax(axis=0)
    for prev, curr in reversed(sequences.moves):
        tags[prev] = (scores[:, prev] + transitions[:, tags[curr]]).argmax(axis=0)
    unpacked_tags = np.empty_like(tags)
    unpacked_tags[sequences.tokens] = tags
    return unpacked_tags


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, the tag marginals for each token and the expected transition counts."""
    max_emissions = emissions.max(axis=1, keepdims=True)
    potentials = np.exp(emissions - max_emissions) + 1e-100
    exp_transitions = np.exp(transitions)
    forward = potentials * exp_transitions[0]
    backward = np.ones_like(potentials)
    scales = np.empty_like(max_emissions)
    for prev, curr in [(None, sequences.first_words), *sequences.moves]:
        if prev:
            forward[curr] = forward[prev] @ exp_transitions * potentials[curr]
        scales[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= scales[curr]
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(sequences.moves):
        weighted_backward = backward[curr] * potentials[curr] / scales[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected_counts += forward[prev].T @ weighted_backward * exp_transitions
    marginals = forward * backward
    expected_counts[0] += marginals[sequences.first_words].sum(axis=0)
    return np.log(scales).sum() + max_emissions.sum(), marginals, expected_counts


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a convex ``objective`` returning (value, gradient), using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(x), []
    for _ in range(200):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / (1 + np.linalg.norm(gradient)), gradient)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff + 1e-30)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if gradient @ direction < 1e-3 * value:
            break
        while (
            not (trial := objective(x - direction))[0]
            <= value - 1e-4 * gradient @ direction
        ):
            direction /= 2
        history = [*history[-9:], (-direction, trial[1] - gradient)]
        x, (value, gradient) = x - direction, trial
    return x
