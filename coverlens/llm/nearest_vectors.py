"""Approximate nearest neighbours by stable projections in a kd-tree.

Vectors are projected to a few dimensions with normal (2-stable) random numbers, so a squared distance in
the projection is the true one times a chi-square variable.  A kd-tree cuts the projected space into regions, and a tree
of each region's own cuts it into leaves.  A query meets its own region first, then the others, always the nearest leaf
next, and checks the original vectors there.  It stops when the next leaf is so far that, by the
chi-square distribution, a vector nearer than its worst answer so far would hardly be projected that far.

Inner products become distances by one more dimension that brings all rows, but not the query, to equal length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coverlens.llm.searching import SAMPLE, BestRows, first_rows, matrix, meet, rows_per_part, usable
from coverlens.session import materialize

#: Projected dimensions (an even number), rows in a leaf, and the chance that the stopping test must leave a nearer vector of being seen.
DIMENSIONS, LEAF, CONFIDENCE = 8, 256, 0.95


def chi_square_quantile(share: float, dimensions: int = DIMENSIONS) -> float:
    """The value below which a chi-square variable of an even number of dimensions lies with probability ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid) < share else (low, mid)
    return high


def cut(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """A kd-tree's leaves as positions in ``points``: halved at the median of the widest dimension until few enough are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        at = todo.pop()
        if len(at) <= leaf:
            leaves.append(at)
            continue
        axis = np.ptp(points[at], axis=0).argmax()
        order = at[np.argpartition(points[at, axis], len(at) // 2)]
        todo += [order[: len(at) // 2], order[len(at) // 2 :]]
    return leaves


class Regions:
    """The upper levels of the kd-tree: every point of the projected space lies in one region."""

    def __init__(self, points: np.ndarray, regions: int):
        self.levels = max(0, math.ceil(math.log2(max(1, min(regions, len(points))))))
        self.axis, self.at = np.zeros(2**self.levels, int), np.zeros(2**self.levels)
        self.low, self.high = (np.full((2 ** (self.levels + 1), points.shape[1]), far) for far in (-np.inf, np.inf))
        held = {1: points}
        for node in range(1, 2**self.levels):
            own = held.pop(node)
            self.axis[node] = axis = np.ptp(own, axis=0).argmax() if len(own) else 0
            self.at[node] = at = np.median(own[:, axis]) if len(own) else 0.0
            for child, part in ((2 * node, own[own[:, axis] < at]), (2 * node + 1, own[own[:, axis] >= at])):
                self.low[child], self.high[child], held[child] = self.low[node], self.high[node], part
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = at

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.at[node])
        return node - 2**self.levels

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each region."""
        return box_distances(points, self.low[2**self.levels :], self.high[2**self.levels :])


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    out = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        out += np.maximum(0, np.maximum(low[:, axis] - p, p - high[:, axis])) ** 2
    return out


def search(asking: pd.DataFrame, rows: pd.DataFrame, k: int, longest: float, reach: float) -> pd.DataFrame:
    """The rows with the largest inner products that the queries find in (a part of) one region, leaf by leaf."""
    x, y = matrix(asking["embedding"]), matrix(rows["embedding"])
    own, names, length = asking["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), np.sqrt((x**2).sum(1))
    points, best = matrix(rows["point"]), BestRows(len(x), k)
    best.floor[:] = asking["floor"]
    leaves = cut(points, LEAF)
    low, high = (np.stack([f(points[at], axis=0) for at in leaves]) for f in (np.min, np.max))
    far = box_distances(matrix(asking["point"]), low, high)
    order, slack = far.argsort(1, kind="stable"), 1e-12 * length.max() * longest
    going = np.arange(len(x))
    for turn in range(len(leaves)):
        # The squared distance of the worst answer so far; unbounded until there are k.
        worst = 2 - 2 * best.floor[going] / (length[going] * longest)
        going = going[far[going, order[going, turn]] <= reach * worst]
        if not len(going):
            break
        found, leaf = [], order[going, turn]
        for at in np.unique(leaf):
            ask, held = going[leaf == at], leaves[at]
            score = x[ask] @ y[held].T
            score[own[ask][:, None] == names[held]] = -np.inf
            i, j = best.promising(ask, names[held], score, slack)
            # Summed pair by pair, so that equal vectors get equal scores.
            found.append((ask[i], names[held[j]], np.einsum("ij,ij->i", x[ask[i]], y[held[j]])))
        best.merge(*map(np.concatenate, zip(*found, strict=True)))
    return pd.DataFrame({"query_id": own[best.slot], "vec_id": best.name, "score": best.score})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = CONFIDENCE, seed: int = 11) -> DataFrame:
    """For each query, the ``k`` other rows found with the largest inner product, in double precision.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id.  Some neighbours may be missed; ``confidence`` sets how rarely.

    Vectors that are null, empty, zero or hold null or non-finite numbers take no part, and vectors of different length never
    meet.  Repeated rows count one by one, but a repeated query asks once, and no row with its vec_id answers
    it.  An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.where(usable("embedding", zero=False)).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("query"), F.size("embedding").alias("width")
    )
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    sizes = rows.groupBy("width").agg(
        F.count("*").alias("n"), F.count_if("query").alias("asking"), F.sqrt(F.max(squares)).alias("longest")
    ).where("asking > 0").collect()
    rng = np.random.default_rng(seed)
    stable = {s["width"]: rng.normal(size=(s["width"] + 1, DIMENSIONS)) for s in sizes}
    longest, trees = {s["width"]: s["longest"] for s in sizes}, {}

    def project(x: np.ndarray, query: np.ndarray) -> np.ndarray:
        width = x.shape[1]
        length = np.sqrt((x**2).sum(1))
        missing = np.sqrt(np.maximum(0, 1 - (length / longest[width]) ** 2))
        scaled = x / np.where(query, length, longest[width])[:, None]
        return np.column_stack([scaled, np.where(query, 0, missing)]) @ stable[width]

    for s in sizes:
        some = rows.where(F.col("width") == s["width"]).select("embedding").orderBy(F.xxhash64("vec_id")).limit(max(1, SAMPLE // s["width"]))
        x = matrix(some.toPandas()["embedding"])
        trees[s["width"]] = Regions(project(x, np.zeros(len(x), bool)), -(-s["n"] // rows_per_part(s["n"], s["width"])))

    def by_width(embedding: pd.Series, give) -> pd.Series:
        out, width = pd.Series([None] * len(embedding), index=embedding.index, dtype=object), embedding.map(len)
        for w in width.unique():
            at = embedding.index[width == w]
            out[at] = pd.Series(list(give(w, at)), index=at)
        return out

    @pandas_udf("array<double>")
    def projected(embedding: pd.Series, query: pd.Series) -> pd.Series:
        return by_width(embedding, lambda w, at: project(matrix(embedding[at]), query[at].to_numpy()))

    @pandas_udf("int")
    def region_of(embedding: pd.Series, point: pd.Series) -> pd.Series:
        return by_width(embedding, lambda w, at: trees[w].of(matrix(point[at])))

    reach = chi_square_quantile(confidence)

    @pandas_udf("array<int>")
    def regions_left(embedding: pd.Series, point: pd.Series, region: pd.Series, floor: pd.Series) -> pd.Series:
        """The other regions in which a better answer than those of the query's own region is to be expected."""
        def give(w: int, at: pd.Index):
            far, length = trees[w].distances(matrix(point[at])), np.sqrt((matrix(embedding[at]) ** 2).sum(1))
            near = far <= (reach * (2 - 2 * floor[at].to_numpy() / (length * longest[w])))[:, None]
            near[np.arange(len(near)), region[at]] = False
            return [np.flatnonzero(n) for n in near]

        return by_width(embedding, give)

    known = rows.join(F.broadcast(vectors.sparkSession.createDataFrame([(s["width"],) for s in sizes], "width int")), "width")
    placed = materialize(known.withColumn("point", projected("embedding", F.lit(False))).withColumn("region", region_of("embedding", "point")))
    asking = placed.where("query").dropDuplicates(["vec_id"]).withColumn("point", projected("embedding", F.lit(True)))
    asking = materialize(asking.withColumn("region", region_of("embedding", "point")).withColumn("floor", F.lit(float("-inf"))))
    most = {s["width"]: rows_per_part(s["n"], s["width"]) for s in sizes}
    limit = F.create_map(*[F.lit(v) for pair in most.items() for v in pair])[F.col("width")] if most else F.lit(1)
    row_parts = materialize(placed.groupBy("width", "region").agg(F.count("*").alias("n")).withColumn("row_parts", F.ceil(F.col("n") / limit)).drop("n"))

    def answers(asking: DataFrame) -> DataFrame:
        """What the queries find in the region that each row of ``asking`` names."""
        keys = ["width", "region", "ask_part", "row_part"]
        parts = asking.groupBy("width", "region").agg(F.count("*").alias("n")).withColumn("ask_parts", F.ceil(F.col("n") / limit)).drop("n").join(row_parts, ["width", "region"])

        def pairs(group: pd.DataFrame) -> pd.DataFrame:
            ask, held = group[group["asks"]], group[~group["asks"]]
            if not len(ask) or not len(held):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            return search(ask.reset_index(drop=True), held, k, longest[int(group["width"].iloc[0])], reach)

        together = meet(asking.join(parts, ["width", "region"]), placed.join(parts, ["width", "region"]), ["width", "region"]).drop("query")
        tasks = sum(2 * -(-s["n"] // most[s["width"]]) for s in sizes)
        found = together.repartition(max(1, 2 * tasks), *keys).groupBy(*keys).applyInPandas(pairs, "query_id long, vec_id long, score double")
        return materialize(first_rows(found, ["query_id"], k, "vec_id").drop("rank"))

    first = answers(asking)
    floors = first.groupBy("query_id").agg(F.min("score").alias("worst"), F.count("*").alias("n")).where(F.col("n") == k)
    going = asking.join(floors.select(F.col("query_id").alias("vec_id"), "worst"), "vec_id", "left").withColumn("floor", F.coalesce("worst", "floor")).drop("worst")
    going = going.withColumn("region", F.explode(regions_left("embedding", "point", "region", "floor")))
    result = first_rows(first.unionByName(answers(going)), ["query_id"], k, "vec_id")
    return result.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
