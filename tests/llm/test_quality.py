"""Co-training: what the two views exchange, against plain numpy, and tables with few or odd rows."""

import numpy as np
import pandas as pd

from coverlens.llm import quality


def made_up_views(n=600, seed=3):
    """Two made-up views of the same hidden kind, one much clearer than the other, with many equal rows."""
    rng = np.random.default_rng(seed)
    kind = (rng.random(n) < 0.7).astype(float)
    content = np.round(np.column_stack([kind * 4 + rng.normal(size=n), rng.normal(size=n)]), 1)
    page = np.round((kind * 2 + rng.normal(size=n))[:, None], 1)
    return kind, [content, page]


def table(spark, x):
    return spark.createDataFrame(pd.DataFrame({v: [list(map(float, r)) for r in f] for v, f in zip(quality.VIEWS, x, strict=True)})).repartition(5)


def test_exchange_covers_all_rows(spark):
    kind, x = made_up_views()
    views = [quality.fit_view(f[:100], kind[:100]) for f in x]
    free = table(spark, x)
    odds = [np.floor(v.odds(f.astype(np.float32).astype(np.float64)) * quality.PER_UNIT) for v, f in zip(views, x, strict=True)]
    cuts = quality.sure_cuts(free, views, 0.2, 0.7)
    for (low, high), o in zip(cuts, odds, strict=True):
        # The surest fifth, with all ties, unless a row is not sure enough.
        assert low == min(np.sort(o)[int(np.ceil(0.2 * 0.3 * 600)) - 1], -quality.SURE * quality.PER_UNIT - 1)
        assert high == max(np.sort(o)[::-1][int(np.ceil(0.2 * 0.7 * 600)) - 1], quality.SURE * quality.PER_UNIT)
    got = quality.passed_on(free, views, cuts, views)
    for mine, other in ((0, 1), (1, 0)):
        sure = (odds[other] <= cuts[other][0]) | (odds[other] >= cuts[other][1])
        want = views[mine].sums(x[mine][sure], (odds[other][sure] > 0).astype(float))
        assert sure.any() and np.allclose(got[mine], want, rtol=1e-4, atol=1e-3)


def test_unlabelled_rows_teach_the_weaker_view(spark):
    kind, x = made_up_views(3000)
    few = [f[:24] for f in x]
    alone = quality.fit_view(few[1], kind[:24])
    together = quality.co_train(table(spark, [f[24:] for f in x]), few, kind[:24])[1]

    def right(view):
        return ((view.odds(x[1]) > 0) == (kind > 0)).mean()

    assert right(together) >= right(alone) - 0.01 and right(together) > 0.8


def test_steps_never_make_the_fit_worse():
    kind, (x, _) = made_up_views()
    view, last = quality.fit_view(x, (x[:, 0] > 2).astype(float)), -np.inf
    for _ in range(20):  # from a very sure fit to labels that contradict it
        z = np.where(kind > 0, -1, 1) * (view.scaled(x) @ view.weights)
        now = -np.logaddexp(0, z).sum() - (view.weights ** 2).sum() / 2
        assert now >= last - 1e-6
        view, last = view.moved(view.sums(x, kind)), now


def test_few_and_odd_rows(spark):
    ddl = "doc_id long, text string, lang string, source string, _label string, content int, v int"
    long = "word " * 200_000
    docs = spark.createDataFrame([(1, None, None, None, "x", 1, 1), (2, "", "en", "s", "x", 1, 1), (3, long, "en", "s", "x", 1, 1), (3, long, "en", "s", "x", 1, 1)], ddl)
    for labels, want in (([], {1}), ([(1, 0), (2, None), (9, 1)], {0}), ([(3, 1), (3, 0), (1, 1)], {1}), ([(1, 0), (2, 1), (3, 1)], {0, 1})):
        rows = quality.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3] and {r.predicted for r in rows} <= want
        assert len({r.score for r in rows if r.doc_id == 3}) == 1 and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(docs.limit(0), spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")).isEmpty()
