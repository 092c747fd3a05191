"""Which lengths to put together so that few sequences hold them all.

A configuration is a set of lengths that fits in one sequence. The linear program over all
configurations asks for the fewest that cover the histogram of lengths. It is solved by
multiplicative weights: every length has a price, a knapsack finds the best configurations at these
prices, and lengths that they cover too rarely become dearer. The average of the rounds is rounded
down, the program is solved again for what is left, and the last lengths are placed by best fit.

The work depends on the sequence length and hardly on the number of items: equal lengths are
placed together.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

ROUNDS = 6
STEP = 0.3
LAST_SHARE = 0.2
LEAST_STEP = 0.99


def configurations(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Configurations (lengths, the largest first) and how often to use each, so that every item of the
    histogram has exactly one place. ``counts[n]`` items have length n; the last index is the limit."""
    left = counts.astype(np.int64).copy()
    limit = len(left) - 1
    left[0] = 0
    used = [((limit,), int(left[limit]))] if left[limit] else []
    left[limit] = 0
    last, before = LAST_SHARE * left.sum(), np.inf
    while last < left.sum() < LEAST_STEP * before:
        before = left.sum()
        for lengths, share in _solve(left, limit):
            own, times = np.unique(lengths, return_counts=True)
            whole = min(max(1, int(share)), int((left[own] // times).min()))
            if whole:
                left[own] -= times * whole
                used.append((lengths, whole))
    return used + _best_fit(left, limit)


def _solve(left: np.ndarray, limit: int) -> list[tuple[tuple[int, ...], float]]:
    """Full configurations and their share in the solution. Those of few items come first, so
    that short lengths stay for closing gaps."""
    have = np.flatnonzero(left)
    prices = np.where(left > 0, np.arange(limit + 1) / limit, -1.0)
    solution: dict[tuple[int, ...], float] = defaultdict(float)
    for done in range(ROUNDS):
        found = _best_configurations(have, prices, limit)
        share = left[have] * have / found.sum(axis=1)
        covered = np.bincount(found.ravel(), np.repeat(share, found.shape[1]), limit + 1)
        for lengths, x in zip(np.sort(found, axis=1)[:, ::-1].tolist(), (share / ROUNDS).tolist(), strict=True):
            if sum(lengths) == limit:
                solution[tuple(n for n in lengths if n)] += x
        prices[have] *= np.exp(-STEP * (np.clip(covered[have] / left[have], 0, 3) - 1) / (1 + STEP * done))
    return sorted(solution.items(), key=lambda s: (len(s[0]), -s[1], s[0]))


def _best_configurations(have: np.ndarray, prices: np.ndarray, limit: int) -> np.ndarray:
    """For each length, the dearest configuration that holds it, as a row padded with zeros.

    The knapsack's value for every room up to the limit comes from smaller rooms. Of equal values,
    the one with the largest length is taken, so that short lengths stay for closing gaps."""
    value, pick, from_largest = np.zeros(limit + 1), np.zeros(limit + 1, np.int64), prices[::-1].copy()
    for room in range(1, limit + 1):
        choices = from_largest[limit - room : limit] + value[:room]
        best = int(choices.argmax())
        value[room] = value[room - 1]
        if choices[best] > value[room] + 1e-12:
            value[room], pick[room] = choices[best], room - best
    useful = np.maximum.accumulate(np.where(pick > 0, np.arange(limit + 1), 0))
    rows, room = [have], useful[limit - have]
    while (chosen := pick[room]).any():
        rows.append(chosen)
        room = useful[room - chosen]
    return np.array(rows).T


def _best_fit(left: np.ndarray, limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Place what is left, the longest first, each where the least room stays."""
    open_bins: dict[int, Counter] = defaultdict(Counter)  # room -> lengths -> how many such bins
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in sorted(r for r in open_bins if r >= length):
            while room >= length and count and open_bins[room]:
                lengths, bins = open_bins[room].popitem()
                fit = min(room // length, max(1, count // bins))
                filled = min(bins, count // fit)
                if filled < bins:
                    open_bins[room][lengths] += bins - filled
                open_bins[room - fit * length][lengths + (length,) * fit] += filled
                count -= fit * filled
        each = limit // length
        for size, bins in ((each, count // each), (count % each, 1)):
            if size and bins:
                open_bins[limit - size * length][(length,) * size] += bins
    return [(lengths, bins) for group in open_bins.values() for lengths, bins in group.items()]
