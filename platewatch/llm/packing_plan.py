"""Sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are integer units from 1 to the sequence capacity. Chunks of the same size are interchangeable and identified
only by rank, so the size of the plan depends on the capacity but not on the number of chunks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of ``pieces`` consecutively ranked chunks of one size to as many consecutive sequences.

    Each chunk contributes ``take`` units, starting at offset ``skip`` in the chunk and ``slot`` in its sequence.
    """

    size: int
    first_rank: int
    pieces: int
    first_sequence: int
    slot: int
    skip: int
    take: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_depth: int, max_padding: float
) -> list[Placement]:
    """Place every chunk in a ``{size: count}`` histogram, with a padding ratio of at most about ``max_padding``."""
    placements, placed, n_sequences = [], Counter(), 0
    for pattern, target_repeats in solve_repeat_counts(
        histogram, capacity, max_depth
    ).items():
        # The least-squares solution may need more chunks than exist; cap the repeats to avoid padding in their place.
        limits = [
            (histogram.get(size, 0) - placed[size]) // count
            for size, count in Counter(pattern).items()
        ]
        if repeats := min(target_repeats, *limits):
            for index, size in enumerate(pattern):
                placements.append(
                    Placement(
                        size,
                        placed[size],
                        repeats,
                        n_sequences,
                        sum(pattern[:index]),
                        0,
                        size,
                    )
                )
                placed[size] += repeats
            n_sequences += repeats
    total_units = sum(size * count for size, count in histogram.items())
    spare_sequences = range(
        n_sequences, math.ceil(total_units / capacity / (1 - max_padding))
    )
    residuals = {
        size: range(placed[size], count)
        for size, count in histogram.items()
        if count > placed[size]
    }
    return placements + list(_pack_greedily(residuals, spare_sequences, capacity))


def solve_repeat_counts(
    histogram: Mapping[int, int], capacity: int, max_depth: int
) -> dict[tuple[int, ...], int]:
    """Fit repeat counts to the histogram for each pattern of up to ``max_depth`` sizes that fills a sequence."""
    patterns = list(integer_partitions(capacity, max_depth, capacity))
    packing_matrix = np.zeros((capacity, len(patterns)))
    for column, pattern in enumerate(patterns):
        for size in pattern:
            packing_matrix[size - 1, column] += 1
    target_counts = np.array(
        [histogram.get(size, 0) for size in range(1, capacity + 1)], float
    )
    repeat_counts = np.rint(nonnegative_least_squares(packing_matrix, target_counts))
    return {
        patterns[column]: int(repeat_counts[column])
        for column in np.flatnonzero(repeat_counts)
    }


def integer_partitions(
    total: int, max_parts: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of up to ``max_parts`` sizes, each at most ``max_size``, summing to ``total``."""
    if total == 0:
        yield ()
    elif max_parts:
        for size in range(min(total, max_size), math.ceil(total / max_parts) - 1, -1):
            yield from (
                (size, *rest)
                for rest in integer_partitions(total - size, max_parts - 1, size)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``|matrix @ x - target|``, using the Lawson-Hanson active-set method."""
    tolerance = 1e-10 * max(np.abs(target).max(), 1)
    passive_set = np.zeros(0, int)
    values = np.zeros(0)
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, passive_set] @ values) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        values = np.append(values, 0.0)
        while True:
            columns = matrix[:, passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if not (is_negative := unconstrained < 0).any():
                break
            # Step towards the unconstrained solution until a value reaches zero, then drop it from the passive set.
            step = (values[is_negative] / (values - unconstrained)[is_negative]).min()
            values = values + step * (unconstrained - values)
            keep_mask = ~is_negative | (values > tolerance)
            passive_set = passive_set[keep_mask]
            values = values[keep_mask]
        values = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = values
    return solution


def _pack_greedily(
    residuals: Mapping[int, range], sequences: range, capacity: int
) -> Iterator[Placement]:
    """Pack runs of residual chunks by best-fit decreasing. A chunk is split only when it fits in no gap."""
    gaps = {capacity: [sequences]}
    pending = [
        (-size, size, ranks.start, len(ranks), 0) for size, ranks in residuals.items()
    ]
    heapq.heapify(pending)
    while pending:
        _, size, rank, n_chunks, skip = heapq.heappop(pending)
        remaining = size - skip
        gap_size = min((gap for gap in gaps if gap >= remaining), default=max(gaps))
        candidates = gaps[gap_size].pop()
        assigned = candidates[:n_chunks]
        take = min(remaining, gap_size)
        yield Placement(
            size, rank, len(assigned), assigned.start, capacity - gap_size, skip, take
        )
        if len(candidates) > n_chunks:
            gaps[gap_size].append(candidates[n_chunks:])
        elif not gaps[gap_size]:
            del gaps[gap_size]
        if gap_size > take:
            gaps.setdefault(gap_size - take, []).append(assigned)
        if n_chunks > len(assigned):
            heapq.heappush(
                pending,
                (
                    -remaining,
                    size,
                    rank + len(assigned),
                    n_chunks - len(assigned),
                    skip,
                ),
            )
        if remaining > take:
            heapq.heappush(
                pending, (take - remaining, size, rank, len(assigned), skip + take)
            )
