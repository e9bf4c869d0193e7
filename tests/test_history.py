"""History operators on small built rows, checked against brute force in Python."""

import random
from datetime import datetime, timedelta

import pytest

from coverlens import schemas
from coverlens.operators import history
from coverlens.sources import landing


RECORD_DDL = (
    "page_id long, position int, id string, "
    "identificacao struct<nome:string,siape:string,email:string,lotacao:string,cargo:string>, "
    "requerimento struct<nivel_rsc_pretendido:string>"
)


def ident(posting):
    return (None, None, None, posting, None)


def _ts(sec):
    return datetime(2025, 1, 1) + timedelta(seconds=sec)


def test_late_batches_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        c = rng.choice([None] + list(range(0, 5000, 37)))
        l = rng.randrange(0, 6000)
        rows.append((i, "src", None if c is None else _ts(c), f"raw_{i}.json", _ts(l) + timedelta(microseconds=rng.randrange(3))))
    # Ties on both times, made up for the test.
    rows.append((100, "src", _ts(74), "raw_x.json", _ts(5000)))
    rows.append((101, "src", _ts(74), "raw_y.json", _ts(5000)))
    df = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    got = {(r.snapshot_id, r.newer_batches, r.lag_seconds) for r in history.late_batches(df).collect()}
    want = set()
    known = [r for r in rows if r[2] is not None]
    for a in known:
        n = sum(1 for b in known if b[2] > a[2] and b[4] < a[4])
        if n:
            want.add((a[0], n, int((a[4] - a[2]).total_seconds() // 1)))
    assert got == want and want


def test_consolidated_sequence(spark):
    pages = spark.createDataFrame(
        [(10, 1, 2, None, 3, None, "envelope"), (11, 1, 1, None, 3, None, "envelope"), (12, 2, 1, None, None, None, "list"),
         (13, 1, 3, None, None, None, "envelope")],
        schemas.API_PAGES,
    )
    recs = spark.createDataFrame(
        [(10, 0, "a", None, None), (10, 0, "a", None, None), (10, 5, None, None, None), (11, 1, "b", None, None),
         (11, 0, "c", None, None), (12, 0, "a", None, None)],
        schemas.RAW_RECORDS_PUBLIC,
    )
    got = sorted(tuple(r) for r in landing.consolidated_records(pages, recs, chunk=1).collect())
    assert got == [(1, 1, 0, 1, "c"), (1, 1, 1, 2, "b"), (1, 2, 0, 3, "a"), (1, 2, 5, 4, None), (2, 1, 0, 1, "a")]


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, collected_at timestamp, accepted boolean")


def test_new_applications(spark):
    pages = spark.createDataFrame(
        [(1, 1, 1, None, None, None, "envelope"), (2, 2, 1, None, None, None, "envelope"), (3, 3, 1, None, None, None, "envelope")],
        schemas.API_PAGES,
    )
    recs = spark.createDataFrame(
        [(1, 0, "a", ident("X/CA"), None), (1, 1, "b", ident("X/ZN"), None), (2, 0, "b", ident("X/ZN"), None),
         (2, 1, "c", ident("X/CA"), None), (2, 2, "c", ident("X/AB"), None), (2, 3, "", ident("X/CA"), None),
         (3, 0, "z", ident("X/CA"), None)],
        RECORD_DDL,
    )
    m = _manifest(spark, [(1, _ts(0), True), (2, _ts(10), True), (3, _ts(5), False)])
    got = sorted(tuple(r) for r in history.new_applications(m, landing.element_rows(pages, recs).where("snapshot_id <> 3")).collect())
    assert got == [(1, "CA", 1, 0), (1, "ZN", 1, 0), (2, "AB", 1, 0), (2, "CA", 0, 1)]


def test_approx_distinct_within_error(spark):
    rng = random.Random(3)
    rows = []
    for i in range(20000):
        u = "RE" if i % 3 == 0 else rng.choice(["CA", "ZN", "MO"])
        rows.append((1, i, str(rng.randrange(0, 9000)), (None, None, None, f"S/{u}", None), None))
    recs = spark.createDataFrame(rows, RECORD_DDL)
    est = {r.campus: r.est_ids for r in history.approx_distinct_ids(recs).collect()}
    exact = {}
    for _, _, i, ident, _ in rows:
        exact.setdefault(ident[3].split("/")[1], set()).add(i)
    for k, ids in exact.items():
        n = len(ids)
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_dyadic_cover_is_exact():
    # The prefix decomposition of [0, x) covers every point below x once.
    for x in range(0, 70):
        nodes = [(i, (x >> i) - 1) for i in range(8) if (x >> i) & 1]
        covered = sorted(p for lvl, k in nodes for p in range(k << lvl, (k + 1) << lvl))
        assert covered == list(range(x))


@pytest.fixture(scope="module")
def collected(spark):
    """Five made-up batches, of which number 3 isn't accepted and 5 has no collection time, and who is in them."""
    day = [datetime(2025, 1, 30), datetime(2025, 2, 2), datetime(2025, 2, 3), datetime(2025, 4, 1), None, datetime(2025, 4, 9)]
    rows = [(i + 1, t, i != 2, t or datetime(2025, 4, 5)) for i, t in enumerate(day)]
    manifest = spark.createDataFrame(rows, "snapshot_id long, collected_at timestamp, accepted boolean, landed_at timestamp")
    ids = {"a": [1, 4, 5, 6], "b": [1, 2, 6], "c": [2, 4, 6], "d": [4], "": [1, 6], None: [1, 6], "e": [5, 6]}
    held = [(s, 1, s, i, x, "X/CA" if x != "c" or s > 2 else "X/RE") for i, (x, where) in enumerate(ids.items()) for s in where]
    held += [(1, 2, 100, 0, "a", "X/ZN"), (1, 1, 1, 9, "a", "X/ZN")]
    return manifest, spark.createDataFrame(held, "snapshot_id long, page_no int, page_id long, position int, id string, lotacao string")


def test_record_gaps(collected):
    got = {tuple(r) for r in history.record_gaps(*collected).collect()}
    assert got == {("a", 2, 2, 1), ("b", 4, 5, 2), ("c", 5, 5, 1)}


def test_monthly_series(collected):
    got = {(r.campus, r.ano, r.mes): (r.total_submetidos, r.acumulado) for r in history.monthly_series(*collected).collect()}
    assert got == {
        ("CA", 2025, 1): (2, 2), ("CA", 2025, 2): (0, 2), ("CA", 2025, 3): (0, 2), ("CA", 2025, 4): (2, 4),
        ("RE", 2025, 1): (0, 0), ("RE", 2025, 2): (1, 1), ("RE", 2025, 3): (0, 1), ("RE", 2025, 4): (0, 1),
    }
