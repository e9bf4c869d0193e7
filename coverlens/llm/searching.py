"""Searching all rows for many questions at once: what the vector searches share.

Questions and rows are both dealt over parts of bounded size, and each pair of parts meets in one task.  So no
task grows with the table, and neither side is ever sent whole to all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers (vectors times their length) that models are fitted to at most, and that one side of a task holds at most.
SAMPLE, NUMBERS = 1_500_000, 2_000_000


def usable(vector: str, zero: bool = True) -> Column:
    """Whether a vector is present, not empty and all its numbers are finite (and, unless ``zero``, not all are 0)."""
    fine = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))
    )
    return fine if zero else fine & F.exists(vector, lambda v: v != 0)


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def rows_per_part(rows: int, width: int) -> int:
    """Rows that meet in one task: more as the table grows, so that fewer copies of it are made, up to what memory holds."""
    return int(max(1, min(max(2048, 16 * rows**0.5), NUMBERS // max(1, width))))


def meet(asking: DataFrame, asked: DataFrame, keys: list[str], name: str = "vec_id") -> DataFrame:
    """Both sides in one table, in which each part of the questions meets each part of the rows of its ``keys``.

    Both have columns ``ask_parts`` and ``row_parts``, the numbers of parts of their keys.  The result has
    column ``asks`` and should be grouped by ``keys``, ``ask_part`` and ``row_part``.
    """
    def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (
            side.withColumn(own, F.pmod(F.xxhash64(name), F.col(f"{own}s")))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s").cast("long") - 1)))
            .withColumn("asks", F.lit(asks)).drop("ask_parts", "row_parts")
        )

    both = dealt(asking, "ask_part", "row_part", True).unionByName(dealt(asked, "row_part", "ask_part", False), allowMissingColumns=True)
    return both.select(*keys, "ask_part", "row_part", *[c for c in both.columns if c not in (*keys, "ask_part", "row_part")])


def first_rows(found: DataFrame, question: list[str], k: int, name: str, score: str = "score") -> DataFrame:
    """The ``k`` rows of each question with the highest scores, ties to the smaller name, numbered in ``rank`` from 1."""
    order = Window.partitionBy(*question).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class BestRows:
    """The ``k`` highest scores of each slot, ties to the smaller name, while candidates arrive in blocks."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.slot, self.name, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        #: The last row of each full list: what scores less can't enter it any more.
        self.floor, self.last = np.full(slots, -np.inf), np.full(slots, np.iinfo(np.int64).max)

    def promising(self, slots: np.ndarray, names: np.ndarray, scores: np.ndarray, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``scores`` (a row for each slot, -inf where a name is barred) that may enter a list.

        True scores may differ from the given ones by ``slack``.
        """
        floor = self.floor[slots]
        if scores.shape[1] > self.k and len(fresh := np.flatnonzero(np.isneginf(floor))):
            floor[fresh] = np.partition(scores[fresh], -self.k, axis=1)[:, -self.k]
        at, column = np.nonzero((scores >= floor[:, None] - slack) & ~np.isneginf(scores))
        held = slots[at]
        keep = (scores[at, column] > self.floor[held] + slack) | (names[column] < self.last[held])
        return at[keep], column[keep]

    def merge(self, slot: np.ndarray, name: np.ndarray, score: np.ndarray) -> None:
        if not len(slot):
            return
        slot, name, score = np.concatenate([self.slot, slot]), np.concatenate([self.name, name]), np.concatenate([self.score, score])
        order = np.lexsort((name, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = place < self.k
        self.slot, self.name, self.score = slot[keep], name[order][keep], score[order][keep]
        full = place[keep] == self.k - 1
        self.floor[self.slot[full]], self.last[self.slot[full]] = self.score[full], self.name[full]
