"""Select packing patterns for a length histogram using non-negative least squares (NNLS).

Lengths are binned into at most ``LENGTH_CLASSES`` classes. All ways to fill a sequence with a few
classes are enumerated, and their repeat counts are fitted to the histogram (Krell et al., 2021).
The counts are rounded down, classes are mapped back to actual lengths, and the remaining pieces are
packed with best-fit decreasing. The cost depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

LENGTH_CLASSES = 256

# The contents of one sequence, run-length encoded as (piece length, piece count) pairs.
PackingPattern = tuple[tuple[int, int], ...]


def _integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending partitions of ``total``, zero-padded to ``num_parts`` parts."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        for rest in _integer_partitions(total - first, num_parts - 1, first):
            yield (first, *rest)


def fit_repeats(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to ``demand`` using weighted non-negative least squares.

    Each pattern is a row of indices into ``demand``. Uses the Lawson-Hanson active-set method,
    whose solutions have no more patterns than there are classes, which keeps rounding loss small.
    """
    target = weights * demand
    tolerance = 1e-9 * max(target.max(), 1.0)
    active, repeats = np.zeros(0, int), np.zeros(0)
    basis = np.zeros((len(demand), 0))
    for _ in range(5 * len(demand)):
        gain = (weights * (target - basis @ repeats))[patterns].sum(axis=1)
        gain[active] = 0
        if gain[best := gain.argmax()] <= tolerance:
            break
        column = weights * np.bincount(patterns[best], minlength=len(demand))
        active = np.append(active, best)
        repeats = np.append(repeats, 0.0)
        basis = np.column_stack([basis, column])
        while True:
            gram_matrix = basis.T @ basis + 1e-12 * np.eye(len(active))
            unconstrained = np.linalg.solve(gram_matrix, basis.T @ target)
            if not len(negative := np.flatnonzero(unconstrained < 0)):
                break
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask].clip(0)
            basis = basis[:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(patterns))


def _allocate_patterns(
    length_options: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Iterator[tuple[PackingPattern, int]]:
    """Allocate up to ``repeats`` sequences, using one length from each of ``length_options``.

    Decrements the ``remaining`` histogram in place. The fullest combination is allocated first, and
    sequences with no feasible combination are skipped.
    """
    candidates = np.stack(np.meshgrid(*length_options), axis=-1).reshape(
        -1, len(length_options)
    )
    candidates = candidates[candidates.sum(axis=1) < len(remaining)]
    multiplicities = (candidates[:, :, None] == candidates[:, None, :]).sum(axis=2)
    while (
        repeats
        and (available := (remaining[candidates] // multiplicities).min(axis=1)).any()
    ):
        best = np.lexsort((available, candidates.sum(axis=1) * (available > 0)))[-1]
        allocated = min(repeats, int(available[best]))
        np.subtract.at(remaining, candidates[best], allocated)
        repeats -= allocated
        yield tuple(Counter(candidates[best].tolist()).items()), allocated


def fit_patterns(remaining: np.ndarray, depth: int) -> list[tuple[PackingPattern, int]]:
    """Fit patterns of up to ``depth`` pieces and their repeats, consuming ``remaining`` in place."""
    capacity = len(remaining) - 1
    num_classes = min(LENGTH_CLASSES, capacity)
    length_to_class = (
        np.arange(capacity + 1) * num_classes + capacity // 2
    ) // capacity
    candidates = np.array(list(_integer_partitions(num_classes, depth, num_classes)))
    demand = np.bincount(length_to_class, remaining, num_classes + 1)
    # Weight residuals by token count, since short pieces are easy to pack afterwards.
    fitted = fit_repeats(
        candidates, demand, weights=np.arange(num_classes + 1) / num_classes
    )
    repeats = np.floor(fitted + 1e-6).astype(np.int64)
    return list(
        chain.from_iterable(
            _allocate_patterns(
                [np.flatnonzero(length_to_class == c) for c in pattern if c],
                int(count),
                remaining,
            )
            for pattern, count in zip(candidates[repeats > 0], repeats[repeats > 0])
        )
    )


def pack_best_fit(
    remaining: np.ndarray, initial_plan: list[tuple[PackingPattern, int]]
) -> list[tuple[PackingPattern, int]]:
    """Add the pieces counted in ``remaining`` to ``initial_plan`` using best-fit decreasing.

    Identical sequences are processed as one group, which is split when only some receive a piece.
    """
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(a * b for a, b in runs), runs, n) for runs, n in initial_plan
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pieces = int(remaining[length])
        while num_pieces:
            index = bisect.bisect_left(groups, (length,))
            free_space, runs, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), num_pieces)
            )
            pieces_per_sequence = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // pieces_per_sequence)
            bisect.insort(
                groups,
                (
                    free_space - pieces_per_sequence * length,
                    (*runs, (length, pieces_per_sequence)),
                    num_filled,
                ),
            )
            if runs and num_filled < count:
                bisect.insort(groups, (free_space, runs, count - num_filled))
            num_pieces -= pieces_per_sequence * num_filled
    return [(runs, count) for _, runs, count in groups]


def plan_patterns(
    histogram: np.ndarray, depth: int = 3
) -> list[tuple[PackingPattern, int]]:
    """Return patterns and repeat counts that exactly cover the pieces in a length histogram.

    The histogram is indexed by length, from 0 to the sequence capacity.
    """
    remaining = histogram.astype(np.int64)
    return pack_best_fit(remaining, fit_patterns(remaining, depth))
