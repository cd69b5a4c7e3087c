"""Plan which chunk lengths to pack into a window, and how often (Krell et al., 2021).

Planning uses only the histogram of chunk lengths, so plan size and runtime depend on the window
size rather than the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many buckets to keep the least-squares problem small.
LENGTH_CLASSES = 256


class Layout(NamedTuple):
    """A packing pattern of ordered chunk ``lengths``, used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts that pack every chunk in the length ``histogram`` exactly once.

    Non-negative least squares gives a repeat count for each combination of up to three length
    buckets that fills the window. The counts are rounded and allocated while chunks are available.
    Remaining chunks are packed greedily, with no limit on the number of chunks per window.
    """
    remaining = +Counter(histogram)
    bucket_width = -(-window // LENGTH_CLASSES)
    layouts = []
    for buckets, repeats in _fit_combinations(
        remaining, bucket_width, window // bucket_width
    ):
        while repeats and (
            lengths := _available_lengths(remaining, buckets, bucket_width)
        ):
            layouts.append(_allocate_layout(remaining, lengths, repeats))
            repeats -= layouts[-1].repeats
    while remaining:
        layouts.append(
            _allocate_layout(
                remaining, _fill_window_greedily(remaining, window), remaining.total()
            )
        )
    return layouts


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``||matrix @ x - target||`` (Lawson-Hanson algorithm).

    The solution has no more positive entries than the matrix has rows, so rounding error is small.
    """
    solution = np.zeros(matrix.shape[1])
    tolerance = 1e-10 * np.abs(target).max(initial=0)
    free = np.zeros(0, int)
    best_error = np.inf
    while (
        error := np.linalg.norm(residual := target - matrix[:, free] @ solution[free])
    ) < best_error:
        best_error, gradient = error, residual @ matrix
        gradient[free] = 0
        if gradient.max() <= tolerance:
            break
        free = np.append(free, gradient.argmax())
        while (trial := _least_squares(matrix[:, free], target)).min(initial=1) <= 0:
            current = solution[free]
            blocking = np.flatnonzero(trial <= 0)
            step_sizes = current[blocking] / np.maximum(
                current[blocking] - trial[blocking], np.finfo(float).tiny
            )
            solution[free] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[free[blocking[step_sizes.argmin()]]] = 0
            free = free[solution[free] > 0]
        solution[free] = trial
    return solution


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrix.T @ matrix, target @ matrix)


def _fit_combinations(
    histogram: Counter[int], bucket_width: int, capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    combinations = [
        tuple(size for size in (capacity - middle - smallest, middle, smallest) if size)
        for smallest in range(capacity // 3 + 1)
        for middle in range(smallest, (capacity - smallest) // 2 + 1)
    ]
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=capacity + 1) for sizes in combinations]
    ).T
    bucket_counts = np.zeros(capacity + 2)
    for length, count in histogram.items():
        bucket_counts[-(-length // bucket_width)] += count
    # A long leftover chunk costs more padding than a short one, so give it more weight.
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], bucket_counts[:-1] * weights
        )
    )
    return [
        (combinations[index], int(repeats[index])) for index in np.flatnonzero(repeats)
    ]


def _available_lengths(
    remaining: Counter[int], buckets: tuple[int, ...], bucket_width: int
) -> list[int]:
    """Return the longest available length per bucket, or an empty list if any is exhausted."""
    lengths: list[int] = []
    for bucket in buckets:
        candidates = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
        length = next(
            (size for size in candidates if remaining[size] > lengths.count(size)), None
        )
        if length is None:
            return []
        lengths.append(length)
    return lengths


def _fill_window_greedily(remaining: Counter[int], capacity: int) -> list[int]:
    """Fill one window by repeatedly selecting the longest chunk that fits."""
    available, lengths = sorted(remaining), []
    while n_fitting := bisect_right(available, capacity):
        length = available.pop(n_fitting - 1)
        count = min(remaining[length], capacity // length)
        lengths += [length] * count
        capacity -= length * count
    return lengths


def _allocate_layout(
    remaining: Counter[int], lengths: list[int], max_repeats: int
) -> Layout:
    """Allocate up to ``max_repeats`` sequences, deducting their chunks from ``remaining``."""
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    for length, count in required.items():
        remaining[length] -= count * repeats
        if not remaining[length]:
            del remaining[length]
    return Layout(tuple(sorted(lengths, reverse=True)), repeats)
