"""Document fingerprints that tell which paragraphs two versions don't share.

A text's paragraphs (lines, long ones in pieces of sixteen words) are hashed to digests.  An invertible
Bloom lookup table adds each digest to one cell in each of three rows: a cell keeps how many digests
it holds, and the exclusive or of the digests and of their checks.  Subtracting two tables cancels
what the versions share.  A cell left with one digest gives it away; taking that digest out of its
other cells uncovers more, until the difference is known or the table proves too small.

The fingerprint is a table of fixed size, enough for small edits.  When it can't be peeled, the digests are
dealt over as many tables as their number asks for, and those that still fail grow fourfold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each of the three rows of a fingerprint, and of the first and later tries of the larger tables.
FINGERPRINT, TRIES = 8, (4, 16)
#: Digests of both versions that one of the larger tables gets on average.
PER_TABLE = 8
#: Times that pure cells are looked for before a table counts as too small.
ROUNDS = 8
#: Digests that only one of two versions has: sign 1 for the first version, -1 for the second.
SIGNED = "array<struct<key: bigint, sign: int>>"
PIECE = r"(?:[^\s]++[^\S\n]*+){1,16}"


def digests(text: str) -> Column:
    """The distinct digests of a text's paragraphs; white space at their ends doesn't count."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(F.rtrim(p))))


def _table(entries: str, width: int) -> str:
    """A table of cells (b, n, k, c) from entries (key, sign): b is the cell's bit, n, k and c what it keeps.

    An entry's places are worked out once, as the bits of its three cells.
    """
    places = " | ".join(f"shiftleft(1L, {row * width} + cast(shiftright(e.key, {20 * row}) & {width - 1} as int))" for row in range(3))
    bits = ", ".join(f"{1 << i}L" for i in range(3 * width))
    return f"""element_at(transform(array(transform({entries}, e -> named_struct('key', e.key, 'sign', e.sign, 'check', hash(e.key), 'at', {places}))),
        placed -> transform(array({bits}), b -> aggregate(filter(placed, e -> e.at & b <> 0),
            named_struct('b', b, 'n', 0, 'k', 0L, 'c', 0), (s, e) -> named_struct('b', b, 'n', s.n + e.sign, 'k', s.k ^ e.key, 'c', s.c ^ e.check)))), 1)"""


def _peeled(table: str, width: int) -> str:
    """The digests that a table of differences holds, with their signs; null if it can't be emptied."""
    places = " | ".join(f"shiftleft(1L, {row * width} + cast(shiftright(x.k, {20 * row}) & {width - 1} as int))" for row in range(3))
    pure = f"""array_distinct(transform(filter(t.cells, x -> abs(x.n) = 1 and x.c = hash(x.k)),
        x -> named_struct('key', x.k, 'sign', x.n, 'check', x.c, 'at', {places})))"""
    without = """transform(cells, x -> aggregate(filter(pure, e -> e.at & x.b <> 0), x,
        (s, e) -> named_struct('b', s.b, 'n', s.n - e.sign, 'k', s.k ^ e.key, 'c', s.c ^ e.check)))"""
    # One-element arrays name the pure cells and the table before them.
    step = f"""if(t.stuck, t, element_at(transform(array({pure}), pure -> if(size(pure) = 0,
        named_struct('cells', t.cells, 'found', t.found, 'stuck', true), element_at(transform(array(t.cells), cells ->
        named_struct('cells', filter({without}, x -> x.n <> 0 or x.k <> 0), 'found', concat(t.found, transform(pure, e -> named_struct('key', e.key, 'sign', e.sign))), 'stuck', false)), 1))), 1))"""
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', filter({table}, x -> x.n <> 0 or x.k <> 0), 'found', cast(array() as {SIGNED}), 'stuck', false),
        (t, r) -> {step}, t -> if(size(t.cells) = 0, t.found, null))"""


def _signed(keys: str, sign: int) -> str:
    return f"transform({keys}, k -> named_struct('key', k, 'sign', {sign}))"


def fingerprint_cells(keys: str) -> Column:
    return F.expr(_table(_signed(keys, 1), FINGERPRINT))


def as_text(cells: str) -> Column:
    """A fingerprint's cells in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(cells, lambda x: F.concat_ws(".", F.hex(x["n"]), F.hex(x["k"]), F.hex(x["c"]))), "-"))


def differing(keys: tuple[str, str], cells: tuple[str, str]) -> Column:
    """The digests that only one of two versions has, with their signs, from the digests and fingerprints of both."""
    (a, b), (x, y) = keys, cells
    difference = f"zip_with({x}, {y}, (p, q) -> named_struct('b', p.b, 'n', p.n - q.n, 'k', p.k ^ q.k, 'c', p.c ^ q.c))"
    tables = f"cast(pow(2, greatest(0, least(16, ceil(log2((size({a}) + size({b}) + 1) / {PER_TABLE}))))) as int)"
    part = f"cast(shiftright(e.key, 48) & ({tables} - 1) as int)"
    # Sorted by table, the entries are folded into one array for each table.
    dealt = f"""aggregate(array_sort(transform(concat({_signed(a, 1)}, {_signed(b, -1)}), e -> named_struct('part', {part}, 'key', e.key, 'sign', e.sign))),
        named_struct('done', cast(array() as array<array<struct<part: int, key: bigint, sign: int>>>), 'last', cast(array() as array<struct<part: int, key: bigint, sign: int>>)),
        (s, e) -> if(size(s.last) > 0 and s.last[0].part <> e.part, named_struct('done', array_append(s.done, s.last), 'last', array(e)),
            named_struct('done', s.done, 'last', array_append(s.last, e))),
        s -> array_append(s.done, s.last))"""
    tries = ", ".join(_peeled(_table("g", width), width) for width in TRIES)
    compared = "transform(filter(g, e -> not exists(g, o -> o.key = e.key and o.sign <> e.sign)), e -> named_struct('key', e.key, 'sign', e.sign))"
    larger = f"flatten(transform({dealt}, g -> coalesce({tries}, {compared})))"
    return F.expr(f"coalesce({_peeled(difference, FINGERPRINT)}, {larger})")


def likeness(keys: tuple[str, str], differing: str) -> Column:
    """The share of two versions' paragraphs that both have; 1 if neither has any."""
    both = f"(size({keys[0]}) + size({keys[1]}))"
    return F.expr(f"if({both} = 0, 1.0D, 1 - size({differing}) / {both})")


def _only(differing: str, sign: int) -> Column:
    return F.expr(f"array_sort(transform(filter({differing}, e -> e.sign = {sign}), e -> e.key))")


def compare_versions(versions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fingerprints of a text and an edited text, and how like the text is to that and to another one.

    ``versions`` has doc_id, text, edited and other.  Returns doc_id, fingerprint, edited_fingerprint,
    near_edited and near_other (0 to 1), with the columns named in ``keep`` after doc_id, and the digests of paragraphs
    that were added and removed on the way from the text to each of the others (edited_added, edited_removed,
    other_added and other_removed).  Equal texts have equal fingerprints.  Null counts as empty;
    two texts without words are wholly alike; repeated rows are returned as given; an empty table
    gives an empty result.
    """
    names, own = ("text", "edited", "other"), ["doc_id", *(keep or [])]
    df = versions.select(*own, *[F.coalesce(c, F.lit("")).alias(c) for c in names])
    df = df.select(*own, *[digests(c).alias(f"{c}_keys") for c in names])
    df = df.select("*", *[fingerprint_cells(f"{c}_keys").alias(f"{c}_cells") for c in names])
    df = df.select("*", *[differing(("text_keys", f"{c}_keys"), ("text_cells", f"{c}_cells")).alias(f"{c}_differing") for c in names[1:]])
    return df.select(
        *own, as_text("text_cells").alias("fingerprint"), as_text("edited_cells").alias("edited_fingerprint"),
        *[likeness(("text_keys", f"{c}_keys"), f"{c}_differing").alias(f"near_{c}") for c in names[1:]],
        *[_only(f"{c}_differing", sign).alias(f"{c}_{how}") for c in names[1:] for how, sign in (("added", -1), ("removed", 1))],
    )
