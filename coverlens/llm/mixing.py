"""A training order that mixes sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks, one to a slot.  In the ideal order all sources flow at once, each
at its share of the weights, and when one runs out the others keep their weights among themselves.
A block may not start before the slot in which its source's flow reaches it, and must be placed by
the slot in which the flow has passed it.  Placing the released block with the earliest deadline
first meets all deadlines, so at no point does a source differ from its flow by a whole block.

Releases and deadlines are worked out in whole numbers from the exact weights, so the order keeps to them
at any length.  One task deals the slots, at the cost of a few heap steps for each block.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.llm.common import number_within
from coverlens.session import materialize

#: Slots that the scheduling task hands on at once.
SLOTS_PER_BATCH = 100_000


def tempered_weights(sizes: dict[str, int], power: float = 0.7) -> dict[str, float]:
    """Weights by size to a power below 1, which gives small sources more than their share of documents."""
    return {k: n**power for k, n in sizes.items()}


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the same proportions."""
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    return [int(w * scale) for w in exact]


def schedule(counts: list[int], weights: list[int] | None = None) -> Iterator[tuple[int, int, int, int]]:
    """One block for each slot, by earliest deadline: (source, its block, release, deadline).

    ``counts`` has the blocks of each source, which are also the weights if none are given.
    Sources of weight 0 follow after all others, in equal shares.
    """
    weights = weights or counts
    first = [i for i, c in enumerate(counts) if c and weights[i]]
    rest = [i for i, c in enumerate(counts) if c and not weights[i]]
    yield from _flow(counts, weights, first, 0)
    yield from _flow(counts, [1] * len(counts), rest, sum(counts[i] for i in first))


def _flow(counts: list[int], weights: list[int], sources: list[int], start: int) -> Iterator[tuple[int, int, int, int]]:
    # Sources run out in this order.  Up to each end, the slots of those that ran out before and the weight of the others.
    ends = sorted(sources, key=lambda i: Fraction(counts[i], weights[i]))
    gone, live = [start], [sum(weights[i] for i in sources)]
    for i in ends:
        gone.append(gone[-1] + counts[i])
        live.append(live[-1] - weights[i])
    part = dict.fromkeys(sources, 0)

    def reached(i: int, k: int) -> tuple[int, int]:
        """The time at which the flow of source i reaches its block k, rounded down and up."""
        def still_there(j: int) -> bool:
            return k * weights[j] <= counts[j] * weights[i]

        if not still_there(ends[part[i]]):
            part[i] = bisect_left(ends, True, part[i], key=still_there)
        at = part[i]
        slots, more = divmod(k * live[at], weights[i])
        return gone[at] + slots, gone[at] + slots + (more > 0)

    # Each block is (release, source, number); its deadline is worked out with the next block's release.
    released = [(start, i, 0) for i in sources]
    due: list[tuple[int, int, int, int, int]] = []
    for slot in range(start, gone[-1]):
        while released and released[0][0] <= slot:
            release, i, k = heapq.heappop(released)
            following, deadline = reached(i, k + 1)
            heapq.heappush(due, (deadline, i, k, release, following))
        deadline, i, k, release, following = heapq.heappop(due)
        yield i, k, release, deadline
        if k + 1 < counts[i]:
            heapq.heappush(released, (following, i, k + 1))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", block: int = 16
) -> DataFrame:
    """Place every document in a training order that mixes sources to their weights.

    Returns doc_id, source, block (number within the source), slot, release, deadline (of the block, in
    slots) and position (of the document; whole order, with gaps after a source's last block).
    ``weights`` gives target weights by source; by default they are tempered by size, and a source
    left out gets the smallest weight given.
    Null sources count as one source; repeated rows are placed one by one; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select("doc_id", F.col(source).alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_key")))
    sizes = {r["_key"]: r["count"] for r in rows.groupBy("_key").count().collect()}
    if weights is None:
        target = tempered_weights(sizes)
    else:
        target = {k: weights.get(k[1:] if k else None, min(weights.values())) for k in sizes}
    keys = sorted(sizes)
    blocks, shares = [-(-sizes[k] // block) for k in keys], whole_weights([target[k] for k in keys])

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            placed, slot = schedule(blocks, shares), 0
            while part := list(islice(placed, SLOTS_PER_BATCH)):
                batch = pd.DataFrame(part, columns=["_key", "block", "release", "deadline"])
                yield batch.assign(_key=[keys[i] for i in batch["_key"]], slot=range(slot, slot + len(part)))
                slot += len(part)

    # Spark takes the slots for a single row, and without the hint it would send them all to every task.
    order = spark.range(0, 1, 1, 1).mapInPandas(slots, "_key string, block long, release long, deadline long, slot long").hint("merge")
    numbered = number_within(rows, "_key", ["doc_id"], "_number", sum(sizes.values()))
    return (
        numbered.withColumn("block", F.floor(F.col("_number") / block)).join(order, ["_key", "block"])
        .select("doc_id", "source", "block", "slot", "release", "deadline", (F.col("slot") * block + F.col("_number") % block).alias("position"))
    )


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, place: str | None = None) -> DataFrame:
    """All documents, sorted into the mixed order, with their columns unchanged.

    With ``place`` they aren't sorted, but get their position in a column of that name (replacing one that is there),
    which keeps the order when rows are dealt anew.  Null sources count as one source; rows with one id
    stay together; an empty table gives an empty result.
    """
    order = mix_sources(docs, weights).groupBy("doc_id").agg(F.min("position").alias("position"))
    placed = docs.alias("d").join(order.alias("o"), F.col("d.doc_id") == F.col("o.doc_id"))
    if place:
        return placed.select(*[F.col(f"d.`{c}`") for c in docs.columns if c != place], F.col("o.position").alias(place))
    return placed.orderBy("o.position").select("d.*")
