"""Pack tokenised documents into as few training sequences as possible, by best-two-fit.

Only the lengths of pieces decide how they are packed, and there are no more lengths than a sequence
has tokens.  So sequences are planned on the counts of lengths: each pattern of lengths is filled
greedily, then its smallest piece gives way to two others that together fill the gap better, and
the pattern is used as often as the counts allow.  The plan's size does not grow with the data.
Every piece then finds its place from its length and its number among pieces of that length.

Documents may come in an order that training should keep.  Then pieces of equal length are numbered in
that order, every pattern is used evenly from its start to its end, so that pieces from the same part meet,
and the sequences are numbered by where their longest pieces stand.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.llm.common import number_within
from coverlens.session import materialize

#: Words whose tokens one task remembers.
REMEMBERED = 600_000
#: Parts of a given order over which the uses of each pattern are spread.
PARTS = 32
#: Sequences that one task puts in order, on average.
SEQUENCES_PER_TASK = 2000


class WordTokens(dict):
    """Token ids of space-separated words as bytes (unsigned, little-endian, 32 bits), found when first met.

    For tokenizers that split texts at white space and drop it, a text's ids are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.signs = {s: self._encode(s) for s in ".,"}

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # Plain words skip the splitting rules, which cost more than the word itself.
        plain = word[:-1] if word[-1:] in self.signs else word
        if plain.isascii() and plain.isalpha():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(plain.lower())], "<u4").tobytes()
            if plain is not word and len(plain) < len(word):
                ids += self.signs[word[-1]]
        else:
            ids = self._encode(word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def tokenise(docs: DataFrame, tokenizer: str, longest: int = 4096, end: int = 1, place: str | None = None) -> DataFrame:
    """Pieces of every whole text: doc_id, piece, start, length and ids_crc32, and the document's ``place`` if one is named.

    Each document ends with the id ``end``; one with more than ``longest`` ids is cut into pieces of that length.
    """
    last, size = np.array([end], "<u4").tobytes(), 4 * longest
    kept = [place] if place else []

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = word_tokens(tokenizer).__getitem__
        for batch in batches:
            out = []
            for doc_id, text, *at_place in zip(*[batch[c] for c in ("doc_id", "text", *kept)], strict=True):
                ids = b"".join(map(find, (text or "").replace("\n", " ").split(" "))) + last
                for n, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    out.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part), *at_place))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", *kept])

    fields = "".join(f", `{c}` long" for c in kept)
    return docs.select("doc_id", "text", *kept).mapInPandas(pieces, f"doc_id long, piece int, start long, length long, ids_crc32 long{fields}")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (times used, [(length, pieces of that length in one sequence)])."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    while left.any():
        free, used, gap = left.copy(), {}, capacity

        def take(length: int, n: int, free=free, used=used) -> int:
            free[length] -= n
            used[length] = used.get(length, 0) + n
            return length * n

        while len(fits := np.flatnonzero(free[: gap + 1])):
            length = int(fits[-1])
            gap -= take(length, min(int(free[length]), gap // length))
        while gap and len(used) + sum(used.values()) > 2:
            small = min(used)
            pair = _best_two(free, small, small + gap)
            if pair is None:
                break
            gap += small
            take(small, -1)
            if not used[small]:
                del used[small]
            gap -= take(pair[0], 1) + take(pair[1], 1)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        patterns.append((times, sorted(used.items(), reverse=True)))
    return patterns


def _best_two(free: np.ndarray, above: int, most: int) -> tuple[int, int] | None:
    """Two free lengths with the largest sum over ``above`` and up to ``most``."""
    there = free > 0
    for total in range(most, above, -1):
        half = total // 2
        both = there[1 : half + 1] & there[total - 1 : total - half - 1 : -1]
        if total % 2 == 0 and both[-1:].any() and free[half] < 2:
            both[-1] = False
        found = np.flatnonzero(both)
        if len(found):
            return int(found[0]) + 1, total - int(found[0]) - 1
    return None


def pack(pieces: DataFrame, capacity: int = 4096, place: str | None = None) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and more), filling each sequence without gaps.

    Sequences keep to the order of column ``place``, if one is named.
    """
    pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shelves, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    patterns, parts = plan(counts, capacity), PARTS if place else 1
    for part in range(parts):
        for all_times, used in patterns:
            # Use i of t stands at (i + 1/2) / t of the whole order.
            before, after = ((2 * p * all_times + parts - 1) // (2 * parts) for p in (part, part + 1))
            if times := after - before:
                offset = 0
                for length, n in used:
                    shelves.append((length, taken[length], sequence, n, offset))
                    taken[length] += times * n
                    offset += length * n
                sequence += times
    # Sorted by length and first number, so that each piece finds its shelf by bisection.
    shelf = np.array(sorted(shelves), np.int64).reshape(-1, 5)
    firsts = (shelf[:, 0] << 44) + shelf[:, 1]

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(firsts, (batch["length"].to_numpy() << 44) + batch["_number"].to_numpy(), side="right") - 1
            number, row = batch["_number"].to_numpy() - shelf[at, 1], shelf[at]
            yield batch.drop(columns="_number").assign(
                sequence_id=row[:, 2] + number // row[:, 3], offset=row[:, 4] + number % row[:, 3] * row[:, 0]
            )

    fields = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    numbered = number_within(pieces, "length", ["doc_id", "piece"], "_number", sum(counts.values()), place)
    packed = numbered.select(*pieces.columns, "_number").mapInPandas(put, f"{fields}, sequence_id long, offset long")
    if not place:
        return packed
    packed = materialize(packed)
    longest = packed.where("offset = 0").select("sequence_id", F.col(place).alias("_place"), F.lit(0).alias("_all"))
    order = number_within(longest, "_all", ["sequence_id"], "_sequence", sequence, "_place", SEQUENCES_PER_TASK)
    return packed.join(order.select("sequence_id", "_sequence"), "sequence_id").select(
        *pieces.columns, F.col("_sequence").alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, place: str | None = None) -> DataFrame:
    """Tokenise every whole text and pack it: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``tokenizer`` is the path of a word-level byte-pair tokenizer on every machine, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Null and empty texts are one end
    token long; repeated rows are packed one by one; an empty table gives an empty result; other
    columns are ignored.  ``place`` names a column with each document's place in an order that the
    sequences should keep.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(tokenise(docs, path, capacity, place=place), capacity, place)
    return packed.drop(place) if place else packed
