"""Plan sequence packing from the length histogram alone, so the cost is independent of corpus size.

Implements non-negative least squares histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Long sequences have too many exact patterns to enumerate, so patterns are enumerated over
classes of similar length, and each repeat is then filled with lengths that sum exactly to the sequence length. The
remaining pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_LENGTH_CLASSES = 64
MAX_PATTERN_PIECES = 4


class Layout(NamedTuple):
    """A group of ``n_sequences`` sequences with identical ``runs``, given as ``(length, piece count)`` pairs."""

    n_sequences: int
    runs: tuple[tuple[int, int], ...]
    from_pattern: bool = False


def plan_layouts(
    histogram: np.ndarray, max_pieces: int = MAX_PATTERN_PIECES
) -> list[Layout]:
    """Return layouts that pack exactly ``histogram[n]`` pieces of length ``n``; the last index is the capacity."""
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    n_classes = min(N_LENGTH_CLASSES, capacity)
    classes = (2 * n_classes * np.arange(capacity + 1) + capacity) // (2 * capacity)
    patterns = list(_enumerate_patterns(n_classes, n_classes, max_pieces))
    usage = np.array(
        [np.bincount(pattern, minlength=n_classes + 1) for pattern in patterns]
    ).T

    # Weight residuals by token count, since short leftover pieces are easy to place.
    weights = np.arange(n_classes + 1)
    repeats = np.rint(
        non_negative_least_squares(
            usage * weights[:, None], np.bincount(classes, remaining) * weights
        )
    )

    layouts = []
    for pattern_idx in np.flatnonzero(repeats):
        slots = [
            np.flatnonzero(classes == length_class)
            for length_class in patterns[pattern_idx]
        ]
        layouts += _fill_pattern(slots, int(repeats[pattern_idx]), remaining)
    return layouts + _best_fit_decreasing(remaining)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method. At most ``len(matrix)`` solution entries are positive."""
    matrix = matrix.astype(float)
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * np.abs(matrix.T @ target).max()
    for _ in range(20 * len(matrix)):
        neg_gradient = np.where(active, 0, matrix.T @ (target - matrix @ solution))
        if neg_gradient.max() <= tolerance:
            break
        active[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(solution)
            candidate[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[
                0
            ]
            negative = np.flatnonzero(candidate < 0)
            if not len(negative):
                break
            step_sizes = solution[negative] / (solution[negative] - candidate[negative])
            solution += step_sizes.min() * (candidate - solution)
            active[negative[step_sizes.argmin()]] = False
        solution = candidate
    return solution


def _enumerate_patterns(
    capacity: int, max_class: int, n_pieces: int
) -> Iterator[tuple[int, ...]]:
    """Yield every combination of at most ``n_pieces`` length classes that sums to ``capacity``, in descending order."""
    if capacity == 0:
        yield ()
    elif capacity <= max_class * n_pieces:
        for first in range(min(capacity, max_class), 0, -1):
            yield from (
                (first, *rest)
                for rest in _enumerate_patterns(capacity - first, first, n_pieces - 1)
            )


def _fill_pattern(
    slots: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Yield layouts for up to ``repeats`` full sequences, subtracting their pieces from ``remaining`` in place.

    Each slot lists the lengths in its length class.
    """
    while repeats and (lengths := _find_exact_fill(slots, remaining)):
        runs = Counter(lengths)
        count = min(
            repeats,
            *(int(remaining[length]) // n_pieces for length, n_pieces in runs.items()),
        )
        np.subtract.at(remaining, lengths, count)
        repeats -= count
        yield Layout(count, tuple(runs.items()), from_pattern=True)


def _find_exact_fill(slots: list[np.ndarray], remaining: np.ndarray) -> list[int]:
    """Greedily pick one length per slot to fill a sequence exactly, or return an empty list on failure.

    Slots prefer the lengths with the most pieces available, except the last, which must match the free space.
    """
    available = remaining.copy()
    free_space = len(remaining) - 1
    lengths = []
    for next_slot_number, slot in enumerate(slots[:-1], start=2):
        candidates = slot[slot < free_space]
        counts = available[candidates]
        if next_slot_number == len(slots):
            counts = np.minimum(counts, available[free_space - candidates]) // (
                1 + (2 * candidates == free_space)
            )
        if not counts.any():
            return []
        lengths.append(int(candidates[counts.argmax()]))
        available[lengths[-1]] -= 1
        free_space -= lengths[-1]
    return [*lengths, free_space] if available[free_space] else []


def _best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack pieces with best-fit decreasing, tracking groups of identical sequences sorted by free space."""
    groups = [(len(histogram) - 1, int(histogram.sum()), ())]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pending = int(histogram[length])
        while n_pending:
            free_space, count, runs = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, n_pending)
            n_filled = min(count, n_pending // per_sequence)
            insort(
                groups,
                (
                    free_space - length * per_sequence,
                    n_filled,
                    (*runs, (length, per_sequence)),
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, count - n_filled, runs))
            n_pending -= n_filled * per_sequence
    return [Layout(count, runs) for _, count, runs in groups if runs]
