"""The cutting-stock problem by column generation: few bins of one capacity for many items of few widths."""

from __future__ import annotations

import numpy as np

#: A pattern is how often each width appears in a bin; it comes with the number of bins that follow it.
Pattern = tuple[dict[int, int], int]


def _dearest(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The filling of a bin with the highest total price, by dynamic programming over the room used."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(widths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fits[room]:
            values = prices[:fits[room]] + best[room - widths[:fits[room]]]
            k = int(values.argmax())
            if values[k] > best[room] + 1e-12:
                best[room], taken[room] = values[k], k
    counts, room = np.zeros(len(widths)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= widths[taken[room]]
    return float(best[capacity]), counts


def _fractional(widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how many bins follow each, not yet whole, within ``gap`` of the fewest bins."""
    most = capacity // widths
    columns, inverse, bins = np.diag(most.astype(float)), np.diag(1.0 / most), demand / most
    for _ in range(50 * len(widths)):
        value, counts = _dearest(widths, inverse.sum(axis=0), capacity)
        if value <= 1 + gap:
            break
        change = inverse @ counts
        steps = np.where(change > 1e-9, bins / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        bins = np.maximum(bins - steps[out] * change, 0)
        bins[out] = steps[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = counts
    return columns, bins


def cutting_patterns(demand: dict[int, int], capacity: int, gap: float = 5e-4) -> list[Pattern]:
    """Patterns that together hold every item exactly once, using close to the fewest bins.

    ``demand`` gives the number of items of each width from 1 to ``capacity``. The linear programme's bins are rounded
    down; the items left over, a few for each width, go into further bins, the widest that fits first.
    """
    widths = np.array(sorted(w for w, n in demand.items() if n), dtype=np.int64)
    if not len(widths):
        return []
    left = np.array([demand[w] for w in widths.tolist()], dtype=np.int64)
    columns, bins = _fractional(widths, left.astype(float), capacity, gap)
    patterns = []
    for counts, times in zip(columns.T.astype(np.int64), np.floor(bins + 1e-6).astype(np.int64).tolist(), strict=True):
        used = counts > 0
        times = min(times, int((left[used] // counts[used]).min()))
        if times:
            left -= counts * times
            patterns.append((dict(zip(widths[used].tolist(), counts[used].tolist(), strict=True)), times))
    while left.any():
        room, counts = capacity, {}
        for k in range(len(widths) - 1, -1, -1):
            if n := min(int(left[k]), room // int(widths[k])):
                counts[int(widths[k])] = n
                left[k] -= n
                room -= n * int(widths[k])
        patterns.append((counts, 1))
    return patterns
