"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of codewords form a grid of cells far
finer than either codebook.  A vector is stored in the cell of its nearest codewords.  It looks for
partners in the cells around it, in order of distance (multi-sequence traversal), up to a margin at which
enough partners planted just at the threshold are found.  What the visited cells hold is verified
with exact cosines, so some links may be missed, but none is made up.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coverlens.llm.common import connected_components
from coverlens.session import materialize

#: Numbers (vectors times their length) that the codebooks are fitted to at most; every vector is indexed.
SAMPLE = 1_500_000
#: Vectors of one label that a cell holds on average, codewords of a codebook at most, and vectors of each side compared at once.
PER_CELL, CODEWORDS, PART = 128, 4096, 2048
#: Share of partners planted at the threshold that a vector's visited cells hold.
RECALL = 0.95


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def squared_distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ words.T + (words**2).sum(1))


def fit_codebook(x: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Codewords by Lloyd's algorithm from random rows."""
    words = x[np.random.default_rng(seed).permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        near = squared_distances(x, words).argmin(1)
        held = np.bincount(near, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, near, x)
        words[held > 0] = sums[held > 0] / held[held > 0, None]
    return words


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All cells in order of the sum of their two distances, without computing the whole grid."""
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    queue, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while queue:
        far, i, j = heapq.heappop(queue)
        yield far, int(a[i]), int(b[j])
        for n in ((i + 1, j), (i, j + 1)):
            if n[0] < len(a) and n[1] < len(b) and n not in seen:
                seen.add(n)
                heapq.heappush(queue, (first[a[n[0]]] + second[b[n[1]]], *n))


@dataclass
class Grid:
    """Two codebooks, and how much farther than its own cell a vector looks."""

    books: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    def halves(self, x: np.ndarray) -> list[np.ndarray]:
        cut = self.books[0].shape[1]
        return [squared_distances(x[:, :cut], self.books[0]), squared_distances(x[:, cut:], self.books[1])]

    def cells(self, x: np.ndarray) -> list[list[int]]:
        """Each vector's own cell, followed by the others that it looks into."""
        out = []
        for first, second in zip(*self.halves(x), strict=True):
            found, limit = [], math.inf
            for far, i, j in nearest_cells(first, second):
                if far > limit:
                    break
                if not found:
                    limit = far + self.margin
                found.append(i * len(self.books[1]) + j)
            out.append(found)
        return out


def fit_grid(x: np.ndarray, cells: int, threshold: float, recall: float = RECALL, seed: int = 7) -> Grid:
    """A grid of about ``cells`` cells, whose margin finds the share ``recall`` of partners with a cosine of ``threshold``."""
    size, half = max(1, min(CODEWORDS, len(x), math.ceil(cells**0.5))), max(1, x.shape[1] // 2)
    grid = Grid((fit_codebook(x[:, :half], size), fit_codebook(x[:, half:], size)))
    rng = np.random.default_rng(seed)
    looking = x[rng.permutation(len(x))[:2000]]
    aside = rng.normal(size=looking.shape)
    aside -= (aside * looking).sum(1, keepdims=True) * looking
    aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), 1e-300)
    partners = grid.halves(threshold * looking + math.sqrt(max(0, 1 - threshold**2)) * aside)
    extra = sum(d[np.arange(len(d)), p.argmin(1)] - d.min(1) for d, p in zip(grid.halves(looking), partners, strict=True))
    grid.margin = float(np.quantile(extra, recall)) + 1e-12
    return grid


def fit_grids(distinct: DataFrame, threshold: float) -> dict[int, Grid]:
    """A grid for each length that more vectors have than are compared at once; the others need no index."""
    grids = {}
    sizes = distinct.groupBy(F.size("embedding").alias("width"), "label").count()
    for width, n in sizes.groupBy("width").agg(F.max("count")).where(F.col("max(count)") > PART // 2).collect():
        rows = distinct.where(F.size("embedding") == width).select("embedding").orderBy(F.xxhash64("node", F.lit(3)))
        sample = unit(rows.limit(max(1, SAMPLE // width)).toPandas()["embedding"])
        grids[width] = fit_grid(sample, math.ceil(n / PER_CELL), threshold)
    return grids


def visited(vectors: DataFrame, grids: dict[int, Grid]) -> DataFrame:
    """The vectors with a column ``cells``: their own cell and then the others that they look into."""

    @pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(embedding), index=embedding.index)
        width = embedding.map(len)
        for w in set(width) & set(grids):
            at = embedding.index[width == w]
            out[at] = pd.Series(grids[w].cells(unit(embedding[at])), index=at)
        return out

    return vectors.withColumn("cells", cells("embedding"))


def compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the looking and the stored vectors of (a part of) one cell.

    Returns (a, b, links): the links of ``a`` that are counted here, and a node that it is connected to.  A link is
    counted for the vector that looks, and for the stored one only if that one doesn't look back.
    """
    look, held = group[group["looks"]], group[~group["looks"]]
    if not len(look) or not len(held):
        return pd.DataFrame({"a": [], "b": [], "links": []})
    mine, names = look["node"].to_numpy(), held["node"].to_numpy()
    near = (unit(look["embedding"]) @ unit(held["embedding"]).T >= threshold) & (mine[:, None] != names)
    links, back = near @ held["copies"].to_numpy(), np.zeros(len(held), np.int64)
    homes, copies = look["cells"].str[0].to_numpy(), look["copies"].to_numpy()
    owner, cells = np.repeat(np.arange(len(held)), held["cells"].map(len)), np.concatenate(held["cells"].to_numpy())
    for home in np.unique(homes[near.any(1)]):
        blind = np.ones(len(held), bool)
        blind[owner[cells == home]] = False
        if blind.any():
            at = homes == home
            back[blind] += copies[at] @ near[at][:, blind]
    # Enough links to keep the connection: every vector of a linked block points at the block's smallest.
    root, best = mine.copy(), names.copy()
    while True:
        low = np.minimum(best, np.where(near, root[:, None], best).min(0))
        up = np.minimum(root, np.where(near, low, root[:, None]).min(1))
        if (up == root).all() and (low == best).all():
            break
        root, best = up, low
    out = pd.DataFrame({"a": np.concatenate([mine, names]), "b": np.concatenate([root, best]), "links": np.concatenate([links, back])})
    return out[(out["links"] > 0) | (out["a"] != out["b"])]


def group_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``threshold``, in double precision.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links) and kept (vec_id is component_id).
    Equal vectors are compared once and counted as often as they occur; vectors of different length never link.
    A vector that is null, zero or holds null or non-finite numbers links with nothing, nor does
    one without label; repeated rows count as vectors of their own; an empty table gives an empty
    result; other columns are ignored.
    """
    good = (
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.exists("embedding", lambda v: v != 0)
        & F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    )
    rows = vectors.select("vec_id", "label", F.when(good, F.col("embedding")).alias("embedding"))
    distinct = materialize(
        rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    placed = materialize(visited(distinct, fit_grids(distinct, threshold)).withColumn("width", F.size("embedding")))
    # Both sides of a full cell are cut into parts, and each two parts are compared in a group of their own.
    cell = ["label", "width", "cell"]
    looking = placed.withColumn("cell", F.explode("cells")).withColumn("looks", F.lit(True))
    stored = placed.withColumn("cell", F.element_at("cells", 1)).withColumn("looks", F.lit(False))
    parts = looking.groupBy(*cell).agg(
        F.ceil(F.count("*") / PART).cast("int").alias("look_parts"),
        F.ceil(F.count_if(F.element_at("cells", 1) == F.col("cell")) / PART).cast("int").alias("held_parts"),
    ).where("held_parts > 0")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("looks"), F.col("look_parts")).otherwise(F.col("held_parts")))
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("looks"), F.col("held_parts")).otherwise(F.col("look_parts")) - 1))
    dealt = looking.unionByName(stored).join(parts, cell).withColumn("own", own).withColumn("other", others).select(
        *cell, "looks", "node", "copies", "embedding", "cells",
        F.when(F.col("looks"), F.col("own")).otherwise(F.col("other")).alias("look_part"),
        F.when(F.col("looks"), F.col("other")).otherwise(F.col("own")).alias("held_part"),
    )
    found = materialize(
        dealt.groupBy(*cell, "look_part", "held_part").applyInPandas(lambda group: compare(group, threshold), "a long, b long, links long")
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(found.select("a", "b"))
    result = (
        distinct.join(links, "node", "left").join(groups, "node", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "node").alias("_group"))
    )
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_group", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
