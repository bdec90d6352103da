"""Change points of a series: the cut into segments with steady values that costs
least, where every further segment has its price.
"""

from __future__ import annotations

import numpy as np


def noise_price(values: np.ndarray) -> float:
    """Price of a segment: 2 ln(n) times the variance around a level that may shift,
    taken from the differences of neighbours."""
    if len(values) < 2:
        return 0.0
    return float(np.log(len(values)) * np.mean(np.diff(values) ** 2))


def cheapest_segments(values: np.ndarray, price: float) -> list[tuple[int, int]]:
    """Segments ``(first, end)``, end exclusive, with the least sum of squared
    distances from their means plus ``price`` each; on ties, the fewest segments.

    For every end the best start is looked up among all earlier ones, so the time
    grows with the square of the number of values.
    """
    n = len(values)
    centred = np.asarray(values, float) - np.mean(values) if n else np.zeros(0)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    tolerance = 1e-12 * squares[-1]
    cost, count, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        length = end - np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length, 0)
        total = cost[:end] + spread + price
        tied = np.flatnonzero(total <= total.min() + tolerance)
        start[end] = tied[np.argmin(count[tied])]
        cost[end], count[end] = total[start[end]], count[start[end]] + 1
    found = []
    while n:
        found.append((int(start[n]), n))
        n = start[n]
    return found[::-1]
