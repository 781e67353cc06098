"""Trending words: recent use against usual use, both as sums that fade with the days.

A sum of faded counts follows from the one at the word's last day before: it has faded since, and the new count comes on
top. Such a chain is resolved in a few steps that double the distance each time, for all words of a batch at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days after which a count has faded to half, for recent and for usual use.
RECENT, USUAL = 1, 14


def faded_sums(n: np.ndarray, days: np.ndarray, first: np.ndarray, half: int) -> np.ndarray:
    """The sum of each word's counts up to each row, halved every ``half`` days; ``first`` marks a word's first row."""
    sums, left = n.astype(float), np.r_[0.0, 2.0 ** -(np.diff(days).clip(0) / half)]
    left[first] = 0.0
    step = 1
    while step < len(sums) and left.any():
        sums[step:] += left[step:] * sums[:-step]
        left[step:] *= left[:-step].copy()
        step *= 2
    return sums


def _heat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by word and day. What a batch's last word adds up to is carried to the next batch."""
    carried = None
    for batch in batches:
        if not len(batch):
            continue
        term, n, day = batch["term"].to_numpy(zero_copy_only=False), batch["n"].to_numpy(), batch["number"].to_numpy().astype(np.int64)
        first = np.r_[True, term[1:] != term[:-1]]
        sums = [faded_sums(n, day, first, half) for half in (RECENT, USUAL)]
        if carried and carried[0] == term[0]:
            own = slice(0, int(np.flatnonzero(np.r_[first[1:], True])[0]) + 1)
            for total, half, before in zip(sums, (RECENT, USUAL), carried[2:]):
                total[own] += before * 2.0 ** -((day[own] - carried[1]) / half)
        carried = (term[-1], day[-1], sums[0][-1], sums[1][-1])
        recent, usual = (total * (1 - 2.0 ** (-1 / half)) for total, half in zip(sums, (RECENT, USUAL)))
        columns = [batch["day"], batch["term"], batch["n"], pa.array(recent), pa.array(usual), pa.array((recent - usual) / np.sqrt(usual + 1))]
        yield pa.RecordBatch.from_arrays(columns, ["day", "term", "n", "recent", "usual", "heat"])


def word_heat(counts: DataFrame) -> DataFrame:
    """``(day, term, n, recent, usual, heat)`` from ``counts (day, term, n)``, one row for each.

    Recent use halves every day, usual use every two weeks, so that steady use gives the same in both. ``heat`` is their
    difference in units of its expected size."""
    ordered = counts.select("day", "term", "n", F.unix_date("day").alias("number")).repartition("term").sortWithinPartitions("term", "day")
    return ordered.mapInArrow(_heat, "day date, term string, n long, recent double, usual double, heat double")
