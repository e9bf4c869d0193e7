"""Stretches of text that repeat with a fixed period, such as a phrase that a generator got stuck on.

Found by seeds and extension.  A stretch of at least four periods overlaps itself, moved by one period,
by three periods or more.  So for periods below ``2 * p`` it holds an overlapping pair of equal
seeds of ``2 * p`` words, and two seeds in a row are exactly one smallest period apart.  Seeds of 2, 4, 8, ... words are
numbered from pairs of shorter ones, and a text in which no seed repeats is done.  Each pair is extended both ways along its
lag; a table of how far each lag is covered keeps a stretch from being extended again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

#: A run has at least so many periods, and at least so many words.
PERIODS, WORDS = 4, 6


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All longest stretches (start, length, smallest period) of at least four periods and six words, by start and period.

    ``words`` has a number for each word, equal for equal words.
    """
    runs, seeds, size = [], words, 1
    while len(seeds) > size:
        # Number the seeds of twice the length; each starts with one seed and ends with another.
        first, second = seeds[:-size], seeds[size:]
        size *= 2
        order = np.lexsort((second, first))
        fresh = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
        if fresh.all():
            break
        seeds = np.empty_like(first)
        seeds[order] = np.concatenate([[0], np.cumsum(fresh)])
        # Equal seeds stay in order of place, so neighbours are occurrences in a row.
        lag = np.diff(order)
        pair = np.flatnonzero(~fresh & (lag >= size // 2) & (lag < size))
        if len(pair):
            runs += extend(words, order[pair], lag[pair], size)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def extend(words: np.ndarray, places: np.ndarray, lags: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """The runs around pairs of equal seeds of ``size`` words at ``places`` and one lag later."""
    covered: dict[int, int] = {}
    runs = []
    for i in np.argsort(places, kind="stable"):
        at, lag = int(places[i]), int(lags[i])
        if at < covered.get(lag, 0):
            continue
        start = at - matching(words[:at][::-1], words[: at + lag][::-1])
        end = at + size + matching(words[at + size :], words[at + size + lag :])
        covered[lag] = end
        if end + lag - start >= max(WORDS, PERIODS * lag):
            runs.append((start, end + lag - start, lag))
    return runs


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal before the first difference, looked at in growing steps."""
    at, step, n = 0, 16, min(len(a), len(b))
    while at < n:
        differ = a[at : min(n, at + step)] != b[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return n


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: each run keeps its first period."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0)]


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text without their repeats.

    Returns doc_id, runs (array of start, length and period, in words) and collapsed (the words left, joined by a space).
    Words end at ASCII white space.  Null and empty texts have no runs and collapse to an empty text;
    repeated rows are returned as often as given; an empty table gives an empty result; other columns are ignored.
    """

    @pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def runs(text: pd.Series) -> pd.DataFrame:
        out = []
        for t in text:
            words = (t or "").encode().split()
            names: dict[bytes, int] = {}
            found = periodic_runs(np.array([names.setdefault(w, len(names)) for w in words], np.int64))
            kept = collapse(words, found) if found else words
            out.append(([dict(zip(("start", "length", "period"), run, strict=True)) for run in found], b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    return docs.select("doc_id", runs("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
