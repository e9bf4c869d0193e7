"""Document quality by co-training two classifiers with different views.

One classifier sees only the text's content: which words it uses, how they repeat, and how many of its
characters are signs, capitals or digits.  The other sees only what is known about the page: language, source,
length and layout.  Each starts from labelled documents.  In every round each labels the unlabelled
documents that it is surest about for the other, chosen among all there are.  At the end both are calibrated
on labelled documents, and the mean of their log-odds, weighted by how well each does, is the score.

Features are computed once for each document and written.  The rounds read only them, and the unlabelled
documents reach the driver as sums: counts by log-odds, gradients and second derivatives.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coverlens.llm.toxicity import held_out
from coverlens.session import materialize

COLUMNS = ["text", "lang", "source"]
SOURCES = 32
VIEWS = ["content", "page"]
#: Words learned at most, and the documents that a word must occur in.
WORDS, SEEN = 50_000, 3
#: Log-odds are counted in steps of this size's inverse, and a label is passed on only beyond this many log-odds.
PER_UNIT, SURE = 50, 2


def content_view(text: str | None, known: dict[str, float]) -> list[float]:
    """What known words speak for, shares of repeated words, equal neighbours, signs, capitals and digits, and lengths of words."""
    text = text or ""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    letters = sum(map(len, words)) or 1
    capitals = sum(map(str.isupper, words))
    plain = sum(map(str.isalpha, words))
    signs = sum(text.count(c) for c in "#$%&*|!@=<>{}[]_~^\\")
    same = sum(a == b for a, b in zip(words, words[1:], strict=False))
    distinct = set(words)
    spoken = [known[w] for w in distinct if w in known]
    return [
        sum(spoken) / (len(spoken) + 1), len(spoken) / max(1, len(distinct)),
        len(distinct) / n, same / n, signs / size * 10, capitals / n, plain / n, letters / n / 10,
        float(text.count("|") > n / 4), np.log1p(text.count(".")) - np.log1p(n), float(not words),
    ]


def page_view(text: str | None, lang: str | None, source: str | None) -> list[float]:
    """Length and layout, language and source; rare sources share a place."""
    text = text or ""
    size, lines = np.log1p(len(text)), text.count("\n") + 1
    place = [0.0] * (SOURCES + 8)
    place[zlib.crc32((source or "").encode()) % SOURCES] = 1.0
    place[SOURCES + zlib.crc32((lang or "").encode()) % 8] = 1.0
    return [size / 10, (size / 10) ** 2, np.log1p(len(text) / lines) / 10, np.log1p(lines) / 10, *place]


def word_leanings(texts: DataFrame) -> dict[str, float]:
    """For the commonest words of labelled texts (text, _label), the log-odds of a good document that holds them."""
    words = texts.select("_label", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("_label").alias("good"), F.count("*").alias("n")).where(F.col("n") >= SEEN)
    good, bad = texts.agg(F.count_if(F.col("_label") == 1), F.count_if(F.col("_label") == 0)).first()
    rows = counts.orderBy(F.desc("n"), "word").limit(WORDS).toPandas()
    odds = np.log((rows["good"] + 0.5) / (good + 1)) - np.log((rows["n"] - rows["good"] + 0.5) / (bad + 1))
    return dict(zip(rows["word"], odds.astype(float), strict=True))


@dataclass
class View:
    """A logistic classifier of one view: the features' means and spreads, and a weight for each and for a constant."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x - self.mean) / self.spread, np.ones((len(x), 1))])

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.scaled(x) @ self.weights, -30, 30)

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Number of rows, gradient of the log-likelihood and a bound on how much it bends, in one vector.

        The bound (Jaakkola and Jordan's) touches the log-likelihood at the present weights, so a step can't make
        it worse, as Newton's can where the labels of a round contradict sure predictions.
        """
        x = self.scaled(x)
        z = x @ self.weights
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        size = np.maximum(abs(z), 1e-6)
        return np.concatenate([[len(x)], x.T @ (y - p), ((x * (np.tanh(size / 2) / size / 2)[:, None]).T @ x).ravel()])

    def moved(self, sums: np.ndarray, ridge: float = 1.0) -> View:
        """The view with the weights that the bound's maximum has."""
        n = len(self.weights)
        slope, bend = sums[1:n + 1] - ridge * self.weights, sums[n + 1:].reshape(n, n) + ridge * np.eye(n)
        return View(self.mean, self.spread, self.weights + np.linalg.solve(bend, slope))


def fit_view(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> View:
    # The floor keeps a source that no labelled document has from weighing much.
    view = View(x.mean(0), np.maximum(x.std(0), 0.05), np.zeros(x.shape[1] + 1))
    for _ in range(100):
        view = view.moved(view.sums(x, y), ridge)
    return view


def features(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.stack(batch[v].to_numpy()).astype(np.float64) for v in VIEWS]


def steps(odds: np.ndarray) -> np.ndarray:
    return np.floor(odds * PER_UNIT).astype(np.int64)


def sure_cuts(free: DataFrame, views: list[View], share: float, good: float) -> list[tuple[int, int]]:
    """For each view, the steps of log-odds from which on (down, up) its surest ``share`` of all rows lies.

    As many of each kind are taken as the labels have, ``good`` being the share of good ones, so that sure mistakes
    can't tip the balance.  Rows that are equally sure are taken together.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, (view, x) in enumerate(zip(views, features(batch), strict=True)):
                step, n = np.unique(steps(view.odds(x)), return_counts=True)
                yield pd.DataFrame({"view": i, "step": step, "n": n})

    counts = free.mapInPandas(count, "view int, step long, n long").groupBy("view", "step").agg(F.sum("n").alias("n")).toPandas()
    cuts = []
    for i in range(len(views)):
        held = counts[counts["view"] == i].sort_values("step")
        step, n = held["step"].to_numpy(), held["n"].to_numpy()
        low = step[np.searchsorted(n.cumsum(), share * (1 - good) * n.sum())] if len(n) else 0
        high = step[::-1][np.searchsorted(n[::-1].cumsum(), share * good * n.sum())] if len(n) else 0
        cuts.append((min(int(low), -SURE * PER_UNIT - 1), max(int(high), SURE * PER_UNIT)))
    return cuts


def passed_on(free: DataFrame, teachers: list[View], cuts: list[tuple[int, int]], pupils: list[View]) -> list[np.ndarray]:
    """The sums of each pupil over all rows that the other view's teacher is sure about, with the teacher's labels."""
    ends = np.cumsum([1 + len(p.weights) + len(p.weights) ** 2 for p in pupils])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ends[-1])
        for batch in batches:
            x, parts = features(batch), []
            for mine, other in ((0, 1), (1, 0)):
                step, (low, high) = steps(teachers[other].odds(x[other])), cuts[other]
                sure = (step <= low) | (step >= high)
                parts.append(pupils[mine].sums(x[mine][sure], (step[sure] >= high).astype(float)))
            total += np.concatenate(parts)
        yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = np.zeros(ends[-1])
    for at, value in free.mapInPandas(add, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    return np.split(sums, ends[:-1])


def co_train(free: DataFrame, known: list[np.ndarray], label: np.ndarray, rounds: int = 5, step: float = 0.05) -> list[View]:
    """Fit both views to the labelled rows ``known`` and to the labels that they exchange over all rows of ``free``.

    In round r each view passes on the surest r * ``step`` of all.  Together these weigh up to half as much as the
    labelled rows, however many they are, so the result doesn't depend on the size of the corpus.
    """
    views = [fit_view(x, label) for x in known]
    for r in range(1, rounds + 1):
        teachers, cuts = views, sure_cuts(free, views, r * step, label.mean())
        for _ in range(3):
            given = passed_on(free, teachers, cuts, views)
            trust = [r / rounds * len(label) / 2 / max(1.0, g[0]) for g in given]
            views = [v.moved(v.sums(x, label) + t * g) for v, x, t, g in zip(views, known, trust, given, strict=True)]
    return views


@dataclass
class Model:
    """Both views, each with a curve that calibrates its log-odds, and their shares in the score."""

    views: list[View]
    curves: list[View]
    shares: np.ndarray

    def log_odds(self, x: list[np.ndarray]) -> list[np.ndarray]:
        return [c.odds(v.odds(f)[:, None]) for v, c, f in zip(self.views, self.curves, x, strict=True)]


def calibrated(views: list[View], x: list[np.ndarray], y: np.ndarray) -> Model:
    curves = [fit_view(v.odds(f)[:, None], y, ridge=0.1) for v, f in zip(views, x, strict=True)]
    model = Model(views, curves, np.full(len(views), 1 / len(views)))
    loss = [np.logaddexp(0, np.where(y > 0, -z, z)).mean() for z in model.log_odds(x)]
    gain = np.maximum(1e-3, np.log(2) - np.array(loss))
    model.shares = gain / gain.sum()
    return model


def with_features(docs: DataFrame, known: dict[str, float]) -> DataFrame:
    """The documents with both views' features in place of their text, language and source."""

    @pandas_udf("content array<float>, page array<float>")
    def views(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, lang, source in batches:
            page = [page_view(*row) for row in zip(text, lang, source, strict=True)]
            yield pd.DataFrame({"content": [content_view(t, known) for t in text], "page": page})

    return docs.withColumn("v", views(*COLUMNS)).select(*[c for c in docs.columns if c not in COLUMNS], "v.*")


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> DataFrame:
    """Score every whole document: doc_id, held_out, content_score, page_score, score (0 to 1) and predicted.

    Labels are learned from up to ``most`` labelled documents, drawn by a hash of the id: a quarter teaches the words, a
    quarter calibrates.  All other documents take part without a label, but for the held-out fifth.
    Null and empty values count as empty; repeated rows are scored alike, and of contradicting labels the
    better one counts; without labels of both kinds every document gets the kind there is (none: good); an
    empty table gives an empty result; other columns are ignored.
    """
    given = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("_label"))
    chosen = materialize(given.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    part = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4))
    texts = docs.select("doc_id", *COLUMNS)
    known = word_leanings(materialize(texts.join(F.broadcast(chosen.where(part == 1)), "doc_id").select("text", "_label")))
    rows = materialize(with_features(texts.join(F.broadcast(chosen), "doc_id", "left"), known))
    sample = rows.where("_label is not null").withColumn("_part", part).dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    y, model = sample["_label"].to_numpy(dtype=float), None
    only = y.mean() if len(y) else 1.0
    if 0 < only < 1:
        x, parts = features(sample), sample["_part"].to_numpy()
        learn, check = parts > 1, parts == 0
        if min(len(set(y[learn])), len(set(y[check]))) < 2:  # too few labels to divide them
            learn = check = parts >= 0
        free = rows.where(F.col("_label").isNull() & ~held_out()).select(*VIEWS)
        model = calibrated(co_train(free, [f[learn] for f in x], y[learn]), [f[check] for f in x], y[check])

    @pandas_udf("content double, page double")
    def odds(content: pd.Series, page: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(VIEWS, model.log_odds(features(pd.DataFrame({"content": content, "page": page}))), strict=True)))

    def curve(z: Column) -> Column:
        return 1 / (1 + F.exp(-z))

    same = F.lit(20.0 if only else -20.0)
    scored = rows.select("doc_id", held_out().alias("held_out"), (odds(*VIEWS) if model else F.struct(same.alias("content"), same.alias("page"))).alias("z"))
    shares = [float(s) for s in model.shares] if model else [0.5, 0.5]
    return scored.select(
        "doc_id", "held_out", curve(F.col("z.content")).alias("content_score"), curve(F.col("z.page")).alias("page_score"),
        curve(shares[0] * F.col("z.content") + shares[1] * F.col("z.page")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
