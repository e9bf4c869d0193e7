"""Helpers that several corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.session import materialize

#: Rows that one task numbers at most, on average, in ``number_within``.
ROWS_PER_BUCKET = 50_000


def number_within(
    df: DataFrame, group: str, ids: list[str], out: str, rows: int, place: str | None = None, per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Number the rows of each group from 0 in column ``out``, by ``place`` or else in an order mixed by hash.

    ``df`` should be a written (materialized) table with ``rows`` rows, because it is read twice.
    A group is dealt over buckets, each bucket is numbered on its own, and the sizes of the
    buckets before it are added.  So a group that holds most rows never meets in one task.  Buckets
    are ranges of ``place``, whole numbers from 0 that should be spread evenly, or else of hashes.
    """
    buckets = max(1, math.ceil(rows / per_bucket))
    if place:
        width = math.ceil(((df.agg(F.max(place)).first()[0] or 0) + 1) / buckets)
        bucket, order = F.floor(F.col(place) / width), [F.col(place), *ids]
    else:
        bucket, order = F.pmod(F.xxhash64(*ids), F.lit(buckets)), [F.xxhash64(F.lit(1), *ids), *ids]
    dealt = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(out, (F.col("_row") + F.col("_start")).cast("long"))
        .drop("_bucket", "_row", "_start")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph as rows (node, component), the component being its smallest node.

    ``links`` has long columns ``a`` and ``b``.  Each pass points every node at its smallest
    neighbour, follows the pointers twice, and contracts the graph, so the links left shrink
    quickly and stay distributed.  Only nodes that occur in ``links`` are returned.
    """
    left = materialize(_both_ways(links))
    nodes = left.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not left.isEmpty():
        parent = left.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("p"))
        for _ in range(2):
            up = parent.select(F.col("n").alias("p"), F.col("p").alias("pp"))
            parent = parent.join(up, "p").select("n", F.col("pp").alias("p"))
        parent = materialize(parent)
        nodes = materialize(
            nodes.join(parent, nodes["component"] == parent["n"], "left")
            .select("node", F.coalesce("p", "component").alias("component"))
        )
        at_a = parent.select(F.col("n").alias("a"), F.col("p").alias("pa"))
        at_b = parent.select(F.col("n").alias("b"), F.col("p").alias("pb"))
        left = materialize(_both_ways(left.join(at_a, "a").join(at_b, "b").select(F.col("pa").alias("a"), F.col("pb").alias("b"))))
    return nodes


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return links.where("a <> b").select(ends.alias("e")).select("e.a", "e.b").distinct()


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
