"""Hard negatives for contrastive training, by angular triangle filtering.

Every vector's angles to a few reference directions are stored.  If a block of vectors has angles from
``low`` to ``high`` to a reference and an anchor has angle ``a``, then by the triangle inequality
the anchor's angle to any of them lies between ``max(a - high, low - a)`` and ``a + high``.  The cosines
of these, times the norms, bound the scores of the whole block.  Only blocks whose bounds overlap the
window of scores that an anchor still looks for are scored, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coverlens.llm.searching import SAMPLE, BestRows, first_rows, matrix, meet, rows_per_part, usable
from coverlens.session import materialize

#: Reference directions, rows in a block, anchors scored at once, and steps to which 1.0 is scaled.
DIRECTIONS, BLOCK, ANCHORS, SCALE = 16, 512, 4096, 256
#: What a stored angle may be off, in radians.
ROUNDING = 1e-6


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * matrix(vectors))


def norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x**2).sum(1))


def fit_directions(x: np.ndarray, k: int = DIRECTIONS, seed: int = 3) -> np.ndarray:
    """Directions of vectors that lie far apart: each is drawn by its squared distance to those before it."""
    unit = x / np.maximum(norms(x), 1e-300)[:, None]
    rng, chosen = np.random.default_rng(seed), [0]
    far = np.full(len(x), np.inf)
    while len(chosen) < min(k, len(x)):
        far = np.minimum(far, np.maximum(0, 2 - 2 * unit @ unit[chosen[-1]]))
        if far.sum() < 1e-9:
            break
        chosen.append(int(rng.choice(len(x), p=far / far.sum())))
    return unit[chosen]


def angles(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    cosines = x @ directions.T / np.maximum(norms(x), 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(asked: np.ndarray, length: np.ndarray, held: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor with any vector of a block, from the angles and norms of both."""
    low, high = held.min(0), held.max(0)
    least = np.clip(np.maximum(asked - high, low - asked).max(1) - 2 * ROUNDING, 0, np.pi)
    most = np.clip((asked + high).min(1) + 2 * ROUNDING, 0, np.pi)
    short, long = lengths.min(), lengths.max()
    top, bottom = np.cos(least), np.cos(most)
    slack = 1 + 1e-9 * length * long
    return length * bottom * np.where(bottom > 0, short, long) - slack, length * top * np.where(top > 0, long, short) + slack


def search(asking: pd.DataFrame, rows: pd.DataFrame, k: int, low: float, high: float) -> pd.DataFrame:
    """The best rows of each anchor: of its own label, or, if it has ``targets``, of other labels within the window of each."""
    asking = asking.reset_index(drop=True)
    against = "targets" in asking
    targets = asking["targets"] if against else [[0]] * len(asking)
    slots = max(map(len, targets))
    target = np.full((len(asking), slots), np.nan)
    for i, scores in enumerate(targets):
        target[i, : len(scores)] = scores
    x, label, own = whole_numbers(asking["embedding"]), asking["label"].to_numpy(), asking["vec_id"].to_numpy()
    asked, length = np.stack(asking["angles"].to_numpy()).astype(np.float64), norms(x)
    best = BestRows(len(asking) * slots, k)
    held = np.stack(rows["angles"].to_numpy()).astype(np.float64)
    near = held.argmin(1)
    order = np.lexsort((held[np.arange(len(held)), near], near))
    cuts = np.flatnonzero(np.diff(near[order])) + 1
    for run in np.split(order, cuts):
        for block in (run[i : i + BLOCK] for i in range(0, len(run), BLOCK)):
            y, names, labels = whole_numbers(rows["embedding"].iloc[block]), rows["vec_id"].to_numpy()[block], rows["label"].to_numpy()[block]
            floor = best.floor.reshape(-1, slots)
            lowest, highest = score_bounds(asked, length, held[block], norms(y))
            if against:
                wanted = ((highest[:, None] >= np.maximum(floor, low * target / 100)) & (100 * lowest[:, None] <= high * target)).any(1)
            else:
                wanted = highest >= floor[:, 0]
            wanted = np.flatnonzero(wanted)
            for at in (wanted[i : i + ANCHORS] for i in range(0, len(wanted), ANCHORS)):
                score = x[at] @ y.T
                same = label[at][:, None] == labels
                score[(same if against else ~same) | (own[at][:, None] == names)] = -np.inf
                found = []
                for slot in range(slots):
                    inside = score
                    if against:
                        goal = target[at, slot][:, None]
                        inside = np.where((low * goal <= 100 * score) & (100 * score <= high * goal), score, -np.inf)
                    i, j = best.promising(at * slots + slot, names, inside)
                    found.append((at[i] * slots + slot, names[j], score[i, j]))
                best.merge(*map(np.concatenate, zip(*found, strict=True)))
    return pd.DataFrame({"anchor_id": own[best.slot // slots], "slot": best.slot % slots, "vec_id": best.name, "score": best.score.astype(np.int64)})


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are not too near.

    ``vectors`` has vec_id, label and embedding.  Numbers are scaled by 256 and rounded down, and a score is their
    inner product.  Negatives score from ``low`` to ``high`` percent of the positive.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; higher scores
    come first, ties by smaller vec_id.

    Rows without label, and vectors that are null, empty or hold null or non-finite numbers take no part.  Vectors of different
    length never meet.  Repeated rows count one by one, but a repeated anchor asks once, and no row with its vec_id is its
    partner.  An empty table gives an empty result; other columns are ignored.  Scores from 2**53 on are rounded.
    """
    rows = vectors.where(F.col("label").isNotNull() & usable("embedding")).select(
        "vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.size("embedding").alias("width")
    )
    sizes = rows.groupBy("width").agg(F.count("*").alias("n"), F.count_if("anchor").alias("asking")).where("asking > 0").collect()
    directions = {}
    for width, _, _ in sizes:
        some = rows.where(F.col("width") == width).select("embedding").orderBy(F.xxhash64("vec_id")).limit(max(1, SAMPLE // width // 8))
        directions[width] = fit_directions(whole_numbers(some.toPandas()["embedding"]))

    @pandas_udf("array<float>")
    def to_directions(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), index=embedding.index, dtype=object)
        width = embedding.map(len)
        for w in width.unique():
            at = embedding.index[width == w]
            out[at] = pd.Series(list(angles(whole_numbers(embedding[at]), directions[w]).astype(np.float32)), index=at)
        return out

    parts = vectors.sparkSession.createDataFrame(
        [(w, -(-n // rows_per_part(n, w)), -(-asking // rows_per_part(n, w))) for w, n, asking in sizes], "width int, row_parts long, ask_parts long"
    )
    tasks = sum(-(-n // rows_per_part(n, w)) * -(-asking // rows_per_part(n, w)) for w, n, asking in sizes)
    placed = materialize(rows.join(F.broadcast(parts), "width").withColumn("angles", to_directions("embedding")))
    asking = placed.where("anchor").dropDuplicates(["vec_id"])

    def nearest(asking: DataFrame, k: int) -> DataFrame:
        keys = ["width", "ask_part", "row_part"]

        def pairs(group: pd.DataFrame) -> pd.DataFrame:
            ask, held = group[group["asks"]], group[~group["asks"]]
            if not len(ask) or not len(held):
                return pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})
            return search(ask, held, k, low, high)

        together = meet(asking, placed, ["width"]).drop("anchor").repartition(max(1, 2 * tasks), *keys)
        found = together.groupBy(*keys).applyInPandas(pairs, "anchor_id long, slot int, vec_id long, score long")
        return first_rows(found, ["anchor_id", "slot"], k, "vec_id")

    chosen = materialize(
        nearest(asking, positives).groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    )
    targets = chosen.select(F.col("anchor_id").alias("vec_id"), F.transform("positives", lambda p: p["score"]).alias("targets"))
    asking = asking.join(targets, "vec_id")
    found = nearest(asking, negatives).join(chosen, "anchor_id").withColumn("positive", F.element_at("positives", F.col("slot") + 1))
    return found.select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
