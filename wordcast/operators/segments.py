"""Breaks in a series: the cut into stretches that straight lines describe best, at a price for each stretch."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days with a value that a segment has at least.
SHORTEST = 7
SEGMENTS = "state string, first_day date, last_day date, n_days bigint, slope double"


class LineCosts:
    """Squared distance from the best line, for any stretch of the series, from running sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.sums = np.pad(np.cumsum([np.ones(len(x)), x, y, x * x, x * y, y * y], axis=1), ((0, 0), (1, 0)))

    def _moments(self, start: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
        n, x, y, xx, xy, yy = self.sums[:, end, None] - self.sums[:, start]
        return xx - x * x / n, xy - x * y / n, yy - y * y / n

    def cost(self, start: np.ndarray, end: int) -> np.ndarray:
        xx, xy, yy = self._moments(start, end)
        return np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros(len(xx)), where=xx > 0), 0.0)

    def slope(self, start: int, end: int) -> float | None:
        xx, xy, _ = self._moments(np.array([start]), end)
        return float(xy[0] / xx[0]) if end - start > 1 else None


def best_cuts(x: np.ndarray, y: np.ndarray, price: float, prune: bool = True) -> list[int]:
    """Where the segments of the cheapest cut begin; of equal ones, the cut with the fewest segments.

    A start that is already dearer than a cut right at the present end, without the price of a further segment, can
    never win again and is dropped."""
    n, costs = len(x), LineCosts(x, y)
    if n < 2 * SHORTEST:
        return [0]
    tolerance = 1e-12 * float(((y - y.mean()) ** 2).sum())
    total, pieces, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0.0
    starts, dropped = np.array([0]), {}
    for end in range(SHORTEST, n + 1):
        if end - SHORTEST >= SHORTEST:
            starts = np.append(starts, end - SHORTEST)
        starts = starts[~np.isin(starts, dropped.pop(end, []))]
        sums = total[starts] + costs.cost(starts, end)
        equal = np.flatnonzero(sums <= sums.min() + price * 1e-12 + tolerance)
        chosen = equal[pieces[starts[equal]].argmin()]
        total[end], pieces[end], before[end] = sums[chosen] + price, pieces[starts[chosen]] + 1, starts[chosen]
        if prune:
            # The cut at this end can serve from SHORTEST days on, so only then do its losers go.
            dropped[end + SHORTEST] = starts[sums > total[end] + tolerance]
    cuts = [before[n]]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [int(c) for c in reversed(cuts)]


def _segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day")
    x = (pd.to_datetime(rows["day"]) - pd.to_datetime(rows["day"].iloc[0])).dt.days.to_numpy(float)
    y = rows["value"].to_numpy(float) - float(rows["value"].iloc[0])
    unit = np.abs(y).max(initial=0) or 1.0  # so that no result depends on the scale of the values
    noise = (np.diff(y / unit) ** 2).mean() / 2 if len(y) > 1 else 0.0
    cuts = best_cuts(x, y / unit, 3 * np.log(len(y)) * noise)
    costs, day = LineCosts(x, y / unit), rows["day"].to_numpy()
    found = [(rows["state"].iloc[0], day[a], day[b - 1], b - a, costs.slope(a, b)) for a, b in zip(cuts, [*cuts[1:], len(y)])]
    table = pd.DataFrame(found, columns=["state", "first_day", "last_day", "n_days", "slope"])
    return table.assign(slope=table["slope"].astype(float) * unit)


def series_breaks(series: DataFrame) -> DataFrame:
    """``(state, first_day, last_day, n_days, slope)`` from ``series (state, day, value)``, one row per segment.

    A segment costs its squared distance from a line over the calendar, and 3 ln(n) times half the mean squared step
    between neighbouring values. A region's series has one row per day and is cut in one task. Null values are left
    out; a series of fewer than two of the shortest segments stays whole."""
    return series.where("value is not null").groupBy("state").applyInPandas(_segments, SEGMENTS)
