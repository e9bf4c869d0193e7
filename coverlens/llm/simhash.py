"""Near-duplicate documents by SimHash: 64-bit fingerprints linked when few bits differ.

Fingerprints are compared bit-sliced.  Bit *p* of all fingerprints in a block is stored as one
row of machine words (a bit plane), so one XOR compares that bit for 64 pairs, and three
carry-save counter rows hold 64 running distances.  Words in which every pair has passed the
radius are abandoned before the remaining planes are read.

Which fingerprints are compared follows from the radius: two that differ in at most *r* of 64
bits agree wholly in some choice of ``blocks - r`` out of ``blocks`` bit blocks.  Sorting by each
such choice puts them side by side, so the search misses no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coverlens.llm.common import connected_components
from coverlens.session import materialize

BITS = 64
#: Fingerprints that share a sort key are compared all with all; keys are made longer until about so many share one.
SHARE = 64
#: Larger runs of one key are cut into parts, and each two parts are compared in a task of their own.
PART = 8192


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes.

    Only A-Z are lower-cased; words end at ASCII white space; a text shorter than one shingle is
    one shingle, and a text without words (or null) has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = [digest(join(parts[i : i + words]), 42) for i in range(max(1, len(parts) - words + 1))]
    raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(raw), 65_536):
        counts += np.unpackbits(raw[at : at + 65_536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row *p* holds bit *p* of every value, 64 values to a machine word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def shifted(rows: np.ndarray, by: int) -> np.ndarray:
    """Bit *i* of each row becomes its bit ``i + by``."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(rows)
    low = rows[..., words:]
    out[..., : low.shape[-1]] = low >> np.uint64(bits)
    if bits and low.shape[-1] > 1:
        out[..., : low.shape[-1] - 1] |= low[..., 1:] << np.uint64(64 - bits)
    return out


def within_radius(planes: np.ndarray, moved: np.ndarray, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Of the pairs marked in ``wanted``, those whose bits differ in at most ``radius`` planes (below 8)."""
    result = np.zeros_like(wanted)
    live = np.flatnonzero(wanted)
    near = wanted[live]
    ones, twos, fours, over = (np.zeros_like(near) for _ in range(4))
    for p in range(BITS):
        if p % 8 == 0 and p:
            near = wanted[live] & ~(over | _above(ones, twos, fours, radius))
            keep = near != 0
            if not keep.any():
                return result
            live, ones, twos, fours, over = live[keep], ones[keep], twos[keep], fours[keep], over[keep]
        carry = planes[p, live] ^ moved[p, live]
        ones, carry = ones ^ carry, ones & carry
        twos, carry = twos ^ carry, twos & carry
        fours, carry = fours ^ carry, fours & carry
        over |= carry
    result[live] = wanted[live] & ~(over | _above(ones, twos, fours, radius))
    return result


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Marks counters that hold more than ``radius``."""
    above, equal = np.zeros_like(ones), ~np.zeros_like(ones)
    for bit, row in ((4, fours), (2, twos), (1, ones)):
        if radius & bit:
            equal &= row
        else:
            above |= equal & row
            equal &= ~row
    return above


def links_in_runs(run: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Join near values that share a run; gives each row the first row that it is joined to.

    Rows are sorted by run.  Row *i* is compared with row ``i + d`` for all rows at once, for
    d = 1, 2, ... up to the longest run.  Pairs already joined are not compared again, so a
    large group of near copies costs little and never yields all its pairs.
    """
    n = len(values)
    root = np.arange(n)
    planes = bit_planes(values)
    mark = np.zeros(planes.shape[1] * 64, np.uint8)
    longest = int(np.bincount(np.unique(run, return_inverse=True)[1]).max()) if n else 0
    for d in range(1, longest):
        mark[:] = 0
        mark[: n - d] = (run[:-d] == run[d:]) & (root[:-d] != root[d:])
        wanted = np.packbits(mark, bitorder="little").view(np.uint64)
        if not wanted.any():
            if not (run[:-d] == run[d:]).any():
                break
            continue
        near = within_radius(planes, shifted(planes, d), wanted, radius)
        at = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        if len(at):
            _join(root, at, at + d)
    return root


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of each pair; every row of a class keeps its smallest row as its root."""
    while len(a):
        ra, rb = root[a], root[b]
        low, high = np.minimum(ra, rb), np.maximum(ra, rb)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint as a signed long) for every whole text."""

    @pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in text], dtype="uint64").astype("int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _masks(distinct: int, radius: int) -> list[int]:
    """Bit masks of which one at least is free of differences for any two fingerprints in the radius."""
    blocks = radius + 1
    while distinct / 2 ** (BITS * (blocks - radius) / blocks) > SHARE and blocks < radius + 4:
        blocks += 1
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    single = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(single, blocks - radius)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join near fingerprints; ``prints`` has distinct rows (fingerprint, node).

    Groups keep their connection, not all their pairs: at most one link per node and sort key.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _masks(prints.count(), radius)]
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)
    ]))
    keyed = prints.select("node", "fingerprint", keys.alias("k")).select("node", "fingerprint", "k.mask", "k.key")
    sizes = (
        keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        .select("mask", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.expr("transform(sequence(0, greatest(parts - 2, 0)), i -> if(i < part, struct(i as lo, part as hi), struct(part as lo, i + if(parts > 1, 1, 0) as hi)))")
    runs = (
        keyed.join(sizes, ["mask", "key"]).withColumn("part", own).withColumn("pair", F.explode(pairs))
        .select("node", "fingerprint", F.xxhash64("mask", "key", "pair").alias("run"))
        .repartition("run").sortWithinPartitions("run")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "run"):
            node = rows["node"].to_numpy()
            root = links_in_runs(rows["run"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
            linked = root != np.arange(len(root))
            yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    return runs.mapInPandas(compare, "a long, b long")


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no run of equal keys is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        cut = int((batch[key] != last).to_numpy().sum())
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Each document with its fingerprint and the smallest id of its group of near copies.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.  Documents are linked
    when at most ``radius`` bits differ, and groups follow links transitively.  Null and empty
    texts have fingerprint 0 and are linked like any other; repeated rows are returned as often
    as given; an empty table gives an empty result; other columns are ignored.
    """
    if not 0 <= radius < 8:
        raise ValueError("radius must be from 0 to 7")
    prints = materialize(fingerprints(docs, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(distinct, radius))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without all but the first (smallest id) of each group of near copies, with all their columns.

    Null and empty texts are copies of each other; of rows with one id, one stays; an empty table gives an
    empty result.
    """
    groups = near_duplicates(docs, words, radius).groupBy("doc_id").agg(F.min("component_id").alias("_first"), F.count("*").alias("_rows"))
    touched = materialize(groups.where("_first <> doc_id or _rows > 1"))
    repeated = touched.where("_first = doc_id").select("doc_id")
    rest = docs.join(touched.select("doc_id"), "doc_id", "left_anti")
    if not repeated.isEmpty():
        rest = rest.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return rest.select(docs.columns)
