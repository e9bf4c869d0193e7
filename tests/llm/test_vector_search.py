"""Hard negatives and nearest vectors against brute force over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlens.llm import hard_negatives, nearest_vectors, searching

BAD = [None, [], [float("nan")] * 8, [1.0, None] * 4, [float("inf")] * 8]


@pytest.fixture(params=[2_000_000, 8 * 150], ids=["one part", "many parts"])
def parts(request, monkeypatch):
    monkeypatch.setattr(searching, "NUMBERS", request.param)


def _vectors(n=700, width=8, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * rng.choice([0.2, 1.0], size=(n, 1))
    x[n // 2 : n // 2 + 60] = x[0] + rng.normal(size=(60, width)) * 0.02
    x[-40:] = x[1]  # equal vectors: ties
    return x.astype(np.float32)


def _table(spark, x, labels):
    rows = [(i, [float(v) for v in vector], label, "x", 1) for i, (vector, label) in enumerate(zip(x, labels, strict=True))]
    rows += [(9000 + i, vector, 1, "x", 1) for i, vector in enumerate(BAD)] + [(9100, [1.0, 2.0], 1, "x", 1), (9200, [0.0] * 8, None, "x", 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, width string, region int")


def test_hard_negatives_match_brute_force(spark, parts):
    x = _vectors()
    labels = np.random.default_rng(2).integers(0, 3, len(x))
    got = {}
    for r in hard_negatives.mine_hard_negatives(_table(spark, x, labels.tolist()), F.col("vec_id") % 20 == 0).collect():
        got.setdefault((r.anchor_id, r.positive_id), []).append((r["rank"], r.negative_id, r.positive_score, r.negative_score))
    q = np.floor(256 * x.astype(np.float64)).astype(np.int64)
    want = {}
    for a in range(0, len(x), 20):
        score = q @ q[a]
        mine = sorted((i for i in range(len(x)) if labels[i] == labels[a] and i != a), key=lambda i: (-score[i], i))[:5]
        for p in mine:
            others = [i for i in range(len(x)) if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            others = sorted(others, key=lambda i: (-score[i], i))[:10]
            if others:
                want[a, p] = [(k + 1, i, score[p], score[i]) for k, i in enumerate(others)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_score_bounds_hold():
    rng = np.random.default_rng(4)
    for spread in (0.01, 0.3, 2.0):
        asked, held = rng.normal(size=(30, 5)), rng.normal(size=5) + rng.normal(size=(40, 5)) * spread
        held[0] = 0
        directions = hard_negatives.fit_directions(np.vstack([asked, held]), 6)
        low, high = hard_negatives.score_bounds(
            hard_negatives.angles(asked, directions), hard_negatives.norms(asked), hard_negatives.angles(held, directions), hard_negatives.norms(held)
        )
        score = asked @ held.T
        assert (low <= score.min(1)).all() and (score.max(1) <= high).all()


def test_nearest_vectors_find_nearly_all(spark, parts):
    x = _vectors(seed=5)
    table = _table(spark, x, [1] * len(x))
    rows = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=20).collect()
    exact, hits, total = x.astype(np.float64) @ x.astype(np.float64).T, 0, 0
    for a in range(0, len(x), 10):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == a)
        assert [rank for rank, *_ in mine] == list(range(1, 21))
        assert all(abs(exact[a, i] - s) < 1e-9 for _, i, s in mine)
        assert [(-s, i) for _, i, s in mine] == sorted((-s, i) for _, i, s in mine)
        best = sorted((i for i in range(len(x)) if i != a), key=lambda i: (-round(exact[a, i], 9), i))[:20]
        hits, total = hits + len({i for _, i, _ in mine} & set(best)), total + 20
    assert hits / total >= 0.95


def test_small_and_empty_tables(spark):
    table = _table(spark, _vectors()[:3], [1, 1, 2])
    assert nearest_vectors.nearest_vectors(table, F.col("vec_id") == 0).count() == 2
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_stopping_value():
    # From a table of the chi-square distribution.
    assert abs(nearest_vectors.chi_square_quantile(0.95, 8) - 15.507) < 1e-3
    assert abs(nearest_vectors.chi_square_quantile(0.9, 2) - 4.605) < 1e-3
