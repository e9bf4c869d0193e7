"""Toxic documents by a string-kernel support vector machine.

The kernel compares two words by the letters that they share in order, four at a time, gaps allowed,
each gap counting for less.  So ``id-iot``, ``idxiot`` and ``i d i o t`` stay close to
``idiot``.  The Nyström method maps a word to its kernel values with a few landmark words, and
a linear support vector machine on sums of these maps separates labelled sentences.

Labels belong to documents, so the first machine takes them for all sentences of a document, and
the second drops the sentences of toxic documents that the first finds harmless.  A document is
then judged by its worst sentences, by a logistic curve fitted to labelled documents.

The trained machine is linear in the letter groups, so it comes down to one weight per group: scoring
a word takes no landmark, and a word that occurs again is looked up.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Letters a-z are 1 to 26, other letters share 27 to 62, and 63 marks both ends of a word.
SYMBOLS, END = 64, 63
#: Letters compared at a time; they span so many places at most; each place skipped multiplies their weight by DECAY.
LETTERS, SPAN, DECAY = 4, 7, 0.85
#: Letter groups share this many numbered weights.
GROUPS = 1 << 15
#: Digits and signs that stand for letters in disguised words.
LOOKALIKE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Words are cut into overlapping pieces beyond this length.
LONGEST = 32
SENTENCE = re.compile(r"[.!?\n]+(?:\s|$)")
SINGLES = re.compile(r"(?<!\S)\S(?:\s\S)+(?!\S)")
#: Sentences of one labelled text that the machine is trained on at most.
CLEAN_SENTENCES, TOXIC_SENTENCES = 12, 30
#: Distinct words whose scores one task remembers, and documents that it scores together.
REMEMBERED, TOGETHER = 400_000, 500


class _Symbols(dict):
    """For ``str.translate``: each character's symbol, or None for signs; found when first met."""

    def __missing__(self, point: int) -> str | None:
        char = chr(point).lower()
        char = LOOKALIKE.get(char, char)[:1]
        if "a" <= char <= "z":
            self[point] = chr(ord(char) - 96)
        else:
            self[point] = chr(27 + ord(char) % 36) if char.isalnum() else None
        return self[point]


SYMBOL_OF = _Symbols({0: "\0"})


@cache
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the letter groups in a word of this length, and their weights, scaled to length 1."""
    at = [(i, *rest) for i in range(length) for rest in combinations(range(i + 1, min(length, i + SPAN)), LETTERS - 1)]
    at = np.array(at, np.intp).reshape(-1, LETTERS)
    weight = DECAY ** (at[:, -1] - at[:, 0] - LETTERS + 1.0)
    return at.T, weight / np.sqrt((weight**2).sum())


def symbols(words: list[str]) -> list[bytes]:
    """Each word's symbols between end marks; signs inside it are left out, a word of signs is empty."""
    plain = "\0".join(w.replace("\0", "") for w in words).translate(SYMBOL_OF).encode("latin-1").split(b"\0")
    mark = bytes([END])
    return [mark + p + (mark if len(p) > 1 else mark * 2) if p else b"" for p in plain]


def sentences(text: str | None) -> list[list[str]]:
    """Distinct words by sentence; single letters in a row count as one spelled-out word."""
    found = []
    for part in SENTENCE.split(text or ""):
        words = part.split()
        if len(words) > 2 and any(len(a) + len(b) + len(c) == 3 for a, b, c in zip(words, words[1:], words[2:], strict=False)):
            words = SINGLES.sub(lambda m: re.sub(r"\s", "", m[0]), part).split()
        if words:
            found.append(list(dict.fromkeys(words)))
    return found


def by_length(words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words as letter groups: their places in ``words``, the groups' numbers and weights, length by length."""
    same: dict[int, tuple[list[int], list[bytes]]] = {}
    for at, code in enumerate(symbols(words)):
        for start in range(0, max(1, len(code) - 8), LONGEST - 8):
            piece = code[start : start + LONGEST]
            if len(piece) >= LETTERS:
                places, pieces = same.setdefault(len(piece), ([], []))
                places.append(at)
                pieces.append(piece)
    for length, (places, pieces) in same.items():
        at, weight = _places(length)
        code = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, length).astype(np.uint32)
        number = code[:, at[0]]
        for column in at[1:]:
            number = number * np.uint32(SYMBOLS) + code[:, column]
        yield np.array(places), (number * np.uint32(2654435761)) >> np.uint32(17), weight


def kernel_values(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sums of the table's rows over each word's letter groups."""
    out = np.zeros((len(words), table.shape[1]), table.dtype)
    for places, groups, weight in by_length(words):
        step = max(16, (1 << 22) // (groups.shape[1] * table.shape[1]))  # keeps the gathered rows small
        for at in range(0, len(places), step):
            part = slice(at, at + step)
            np.add.at(out, places[part], np.einsum("t,ntm->nm", weight.astype(table.dtype), table[groups[part]]))
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton's method; the last column of ``x`` is the bias."""
    size = x.shape[1]
    w, inside = np.zeros(size), None
    for _ in range(30):
        now = (y * (x @ w.astype(x.dtype)) < 1) & (weight > 0)
        if inside is not None and (now == inside).all():
            break
        inside = now
        left, right = np.eye(size), np.zeros(size)
        left[-1, -1] = 1e-6
        rows = np.flatnonzero(inside)
        for at in range(0, len(rows), 4096):
            part = rows[at : at + 4096]
            chunk = x[part].astype(np.float64)
            scaled = chunk.T * (cost * weight[part])
            left += scaled @ chunk
            right += scaled @ y[part]
        w = np.linalg.solve(left, right)
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


@dataclass
class Model:
    """A trained detector: one weight per letter group, a bias per word, and the document curve."""

    groups: np.ndarray
    bias: float
    curve: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_scores(self, words: set[str]) -> None:
        """Add the scores of new words to ``known``."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, kernel_values(new, self.groups[:, None])[:, 0].tolist(), strict=True))

    def margins(self, texts: list[str | None]) -> list[list[float]]:
        """The machine's output for each sentence of each text."""
        parts = [sentences(t) for t in texts]
        self.word_scores({w for found in parts for words in found for w in words})
        known = self.known.__getitem__
        return [[sum(map(known, words)) / _scale(len(words)) + self.bias for words in found] for found in parts]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How likely each whole text is toxic, from 0 to 1; an empty text scores as harmless."""
        z = np.array([document_features(m) for m in self.margins(texts)]).reshape(-1, 3) @ self.curve[:-1] + self.curve[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _scale(words: int) -> float:
    return max(4, words) ** 0.5


def document_features(margins: list[float]) -> np.ndarray:
    """What a document is judged by: its worst sentence, its three worst, and the excess over the margin of all."""
    worst = sorted(margins, reverse=True)[:3] or [-2.0]
    excess = sum(m for m in margins if m > 0)
    return np.array([worst[0], sum(worst) / len(worst), np.log1p(excess)])


def fit(texts: list[str | None], toxic: list[int], landmarks: int = 512, seed: int = 7) -> Model:
    """Train on labelled texts.  Landmarks are the words that most set the classes apart, and random others.

    The machine sees up to ``CLEAN_SENTENCES`` and ``TOXIC_SENTENCES`` random sentences of a text;
    the curve is fitted to whole texts.
    """
    rng = np.random.default_rng(seed)
    y = np.array([1 if v else -1 for v in toxic])
    parts = []
    for i, t in enumerate(texts):
        found, most = sentences(t), TOXIC_SENTENCES if y[i] > 0 else CLEAN_SENTENCES
        parts += [(i, found[j]) for j in (rng.permutation(len(found))[:most] if len(found) > most else range(len(found)))]
    if len({int(y[i]) for i, _ in parts}) < 2:
        return Model(np.zeros(GROUPS), 0.0, np.array([0.0, 0, 0, 20 if len(y) and y.min() > 0 else -20]))
    seen = [Counter(), Counter()]
    for i, words in parts:
        seen[int(y[i] > 0)].update({w.lower().strip(".,!?") for w in words})
    share = [1 / sum(y[i] == s for i, _ in parts) for s in (-1, 1)]
    telling = sorted(seen[1], key=lambda w: ((seen[0][w] * share[0] - seen[1][w] * share[1]) / (seen[0][w] + seen[1][w]) ** 0.5, w))
    telling = [w for w in telling if any(map(str.isalpha, w))]
    chosen, others = telling[: landmarks // 2], sorted({*telling[landmarks // 2 :], *filter(str.isalpha, seen[0])})
    chosen += [others[i] for i in rng.permutation(len(others))[: landmarks - len(chosen)]]

    table = np.zeros((GROUPS, len(chosen)), np.float32)
    for places, groups, weight in by_length(chosen):
        np.add.at(table, (groups, places[:, None]), np.broadcast_to(weight.astype(np.float32), groups.shape))
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    landmark = table @ root.astype(np.float32)
    del table
    x = np.ones((len(parts), len(chosen) + 1), np.float32)
    for at in range(0, len(parts), TOGETHER):
        some = [s for _, s in parts[at : at + TOGETHER]]
        words = sorted({w for s in some for w in s})
        number, mapped = {w: i for i, w in enumerate(words)}, kernel_values(words, landmark)
        for i, s in enumerate(some, at):
            x[i, :-1] = mapped[[number[w] for w in s]].sum(0) / _scale(len(s))
    of = np.array([i for i, _ in parts])

    keep = np.ones(len(parts), bool)
    for _ in range(3):
        ys = y[of]
        balance = np.where(ys > 0, keep.sum() / (keep & (ys > 0)).sum(), keep.sum() / (keep & (ys < 0)).sum()) / 2
        w = fit_svm(x, ys, balance * keep, cost=10.0)
        margin = x @ w.astype(np.float32)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, of, margin)
        harmless = np.quantile(margin[y[of] < 0], 0.98)
        keep = (y[of] < 0) | (margin > harmless) | (margin == worst[of])
    model = Model(landmark @ w[:-1], float(w[-1]), np.zeros(4))
    del x, parts, landmark
    features = [document_features(m) for at in range(0, len(texts), TOGETHER) for m in model.margins(texts[at : at + TOGETHER])]
    model.curve = fit_logistic(np.array(features), (y + 1) / 2, ridge=0.1)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model is trained on."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def train(docs: DataFrame, labels: DataFrame, most: int = 1000, longest: int = 200_000, characters: int = 40_000_000) -> Model:
    """Fit a model to up to ``most`` toxic and twice as many clean labelled documents outside the held-out fifth.

    The sample is drawn by a hash of the id and ends once its texts have ``characters`` in all.  Texts over
    ``longest`` characters are left out of training; rows without a label are ignored.  One task fits the model,
    and the driver gets only that, not the texts.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
    mixed = F.xxhash64("doc_id")
    sample = known.where("_toxic = 1").orderBy(mixed).limit(most).unionByName(known.where("_toxic = 0").orderBy(mixed).limit(2 * most))
    known = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    read = F.sum(F.length("text")).over(Window.orderBy(mixed).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = known.withColumn("_read", read).where(F.col("_read") <= characters).select("doc_id", "text", "_toxic")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((row for batch in batches for row in batch.itertuples(index=False, name=None)), key=lambda row: row[0])
        yield pd.DataFrame({"model": [pickle.dumps(fit([text for _, text, _ in rows], [toxic for *_, toxic in rows]))]})

    # The window has put the sample into one task.
    learned = known.mapInPandas(learn, "model binary").collect()
    return pickle.loads(learned[0]["model"]) if learned else fit([], [])


def toxicity_score(model: Model, text: str = "text") -> Column:
    """A column with the model's score of each whole text."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.scores(list(texts.iloc[at : at + TOGETHER])) for at in range(0, len(texts), TOGETHER)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 up).

    Only the text is read by the model.  Null and empty texts score as harmless; repeated rows are
    scored alike; without labels of both kinds every text gets the kind there is (none: harmless);
    an empty table gives an empty result; other columns are ignored.
    """
    model = train(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose whole text scores under 0.5, with all their columns.

    Null and empty texts are harmless and stay, as do repeated rows; an empty table gives an empty result.
    """
    return docs.where(toxicity_score(train(docs, labels)) < 0.5)
