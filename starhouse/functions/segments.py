"""Cutting a series into segments of constant level."""

from __future__ import annotations

import math

import numpy as np

LEAST_MONTHS = 6


def level_changes(series: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where the level of a series changes: the first places of all segments but the first.

    Of all ways to cut the series into segments of at least ``least`` values, the one with the
    smallest sum of squared differences from the segments' means, plus a price for each cut:
    3 ln(n) times the noise, half the mean squared difference of neighbours and at least 1.
    Found by dynamic programming over the end of the last segment.  Equal sums: fewer cuts,
    then earlier ones.
    """
    n = len(series)
    if n < 2 * least:
        return []
    values = series.astype(float)
    price = 3 * math.log(n) * max(1.0, float(np.mean(np.diff(values) ** 2)) / 2)
    sums, squares = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(values**2))
    best = np.full(n + 1, np.inf)
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        begin = np.arange(0, end - least + 1)
        error = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = error + np.where(begin > 0, best[begin] + price, 0.0)
        lowest = total.min()
        ties = begin[total <= lowest + 1e-9 * (1 + abs(lowest))]
        ways = [cuts[b] + (int(b),) if b else () for b in ties]
        best[end], cuts[end] = lowest, min(ways, key=lambda way: (len(way), way))
    return list(cuts[n])
