"""Validity intervals, figures at a given time, grouped labels and the summary's values, against plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from coverlens import schemas
from coverlens.operators import grouping, summary, versions
from coverlens.plans import context, jobs, release
from coverlens.plans import versions as stored
from coverlens.sources import published

START = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def batches(spark):
    """Made-up batches, one of them rejected, and their records: few different ones, some of them null or repeated."""
    rng = random.Random(11)
    rows, held = [], {}
    names = ["raw_latest.json", "raw_1.json", "raw_2.json", "sample_1.json", "notes.txt"]
    for i in range(1, 13):
        collected = None if i == 4 else START + timedelta(days=rng.randrange(20))
        held[i] = [(rng.choice([None, "", "1", "2"]), rng.choice([None, "X/CA"]), "c", "RSC-V") for _ in range(rng.randrange(5, 15))]
        landed = START + timedelta(days=rng.randrange(25), hours=rng.choice([0, 5]))
        rows.append((i, collected, landed, names[0] if i == 9 else rng.choice(names[1:]), i != 7, len(held[i])))
    ddl = "snapshot_id long, collected_at timestamp, landed_at timestamp, file_name string, accepted boolean, total_count long"
    elements = [(i, *r) for i, records in held.items() if i != 7 for r in records]
    return rows, held, spark.createDataFrame(rows, ddl), spark.createDataFrame(elements, "snapshot_id long, id string, lotacao string, cargo string, nivel string")


def test_intervals_rebuild_every_batch(batches):
    rows, held, manifest, elements = batches
    order = [r[0] for r in sorted((r for r in rows if r[4]), key=lambda r: (r[1] or r[2], r[0]))]
    intervals = versions.validity_intervals(versions.numbered_batches(manifest), elements).cache()
    got = intervals.collect()
    for n, i in enumerate(order, 1):
        assert Counter(map(tuple, versions.content_at(intervals, n).collect())) == Counter(held[i])
    want = 0
    for content in {r for i in order for r in held[i]}:
        copies = [0, *[held[i].count(content) for i in order]]
        want += sum(b > 0 and b != a for a, b in zip(copies, copies[1:], strict=False))
    assert len(got) == want
    assert all(r.last_n - r.first_n + 1 == r.batches and order[r.first_n - 1] == r.first_snapshot_id and order[r.last_n - 1] == r.last_snapshot_id for r in got)


def test_figures_are_those_public_at_the_time(spark, batches):
    rows, held, manifest, _ = batches
    units = [("CA", "Interior"), ("RE", "Reitoria"), ("ZN", "Capital")]
    rng = random.Random(5)
    counts = [(i, *u, level, rng.randrange(1, 9)) for i in held if i != 7 for u in units[: 1 + i % 3] for level in ("V", "VI")]
    filters = [(None, None), ("", "CA"), ("Capital", None), ("Interior", "RE"), ("interior", "")]
    asked = [(n, START + timedelta(days=rng.randrange(-2, 40), hours=rng.choice([0, 5])), *rng.choice(filters)) for n in range(80)]
    asked.append((80, datetime(2024, 1, 1), None, None))
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, unit_type string, unit string")
    counted = spark.createDataFrame(counts, "snapshot_id long, campus string, tipo_campus string, nivel_pretendido string, n long")

    def rank(name):
        return 1 if name == "raw_latest.json" else 2 if name.startswith("raw_") else 3

    want = set()
    for request, at, kind, unit in asked:
        known = [r for r in rows if r[4] and r[3].endswith(".json") and r[2] <= at]
        if not known:
            want.add((request, None, None, None, None))
            continue
        best = max(known, key=lambda r: (-rank(r[3]), r[2], r[0]))
        passing = [c for c in counts if c[0] == best[0] and kind in (None, "", c[2]) and unit in (None, "", c[1])]
        want.add((request, best[0], best[5], sum(c[4] for c in passing), len({c[1:3] for c in passing})))
    got = {tuple(r) for r in versions.figures_as_of(manifest, counted, requests).collect()}
    assert got == want and len({r[1] for r in want}) > 3
    assert versions.figures_as_of(manifest, counted, requests.limit(0)).isEmpty()
    assert {r[1] for r in versions.figures_as_of(manifest.limit(0), counted.limit(0), requests).collect()} == {None}


def grouped(rows, k):
    """The same rule in plain Python: labels by position, in the order in which they are given up."""
    rows = Counter(rows)
    for i in range(5):
        new = Counter()
        for labels, n in rows.items():
            new[(*labels[:i], "Outros", *labels[i + 1:]) if n < k else labels] += n
        rows = new
    return rows


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_rare_labels_are_grouped(spark, k):
    rng = random.Random(3)
    rows = [tuple(rng.choice(c) for c in (["a", "b", "c", "Outros"], ["CA", None, "RE"], ["D", "E"], ["Interior"], ["V", "VI", ""])) for _ in range(150)]
    fact = spark.createDataFrame([(*r, r[4], str(i)) for i, r in enumerate(rows)], ", ".join(f"{c} string" for c in [*grouping.GROUPED, "nivel_reconhecido", "id_anonimo"]))
    groups = grouping.group_rare(fact.groupBy(*grouping.GROUPED).count().withColumnRenamed("count", "n"), k)
    got = Counter()
    for r in groups.collect():
        got[tuple(r[c] for c in grouping.GROUPED)] += r.n
    assert got == grouped(rows, k)
    new = grouping.relabel(fact, groups).collect()
    assert Counter(tuple(r[c] for c in grouping.GROUPED) for r in new) == got and len({r.id_anonimo for r in new}) == 150
    assert all(r.nivel_reconhecido == r.nivel_pretendido for r in new)


def test_release_is_checked_before_it_counts(spark, built_tables, scratch):
    out = f"{scratch}/release"
    assert release.latest_release(spark, out) is None
    assert sum(r.n for r in release.release(spark, built_tables, k=2, out_dir=out).collect()) == 1
    path = release.latest_release(spark, out)
    assert published.read_table(spark, f"{path}/{published.UNITS}", schemas.UNIT_COVERAGE_NO_ROSTER).first()["campus"] == "Outros"
    release.release(spark, built_tables, k=1, out_dir=out)
    with pytest.raises(release.RareLabelsError):
        release.check_release(spark, release.latest_release(spark, out), 2)


def test_stored_history_rebuilds_a_batch(spark, built_tables, scratch):
    history = stored.compact(spark, built_tables, f"{scratch}/history")
    assert sorted(r.id for r in history.batch(1).collect()) == ["1", "2"]
    assert history.batch(4).isEmpty() and history.batch(5).count() == 2


def test_every_value_of_the_summary(spark, built_tables):
    rows = {(r.section, r.pos, r.entry, r.field): r.text if r.text is not None else r.number for r in jobs.summary_document(spark, built_tables).collect()}
    assert context.open_batch(spark, built_tables).snapshot_id == 3
    assert rows["meta", 0, "", "total_geral_avaliados"] == 1 and ("meta", 0, "", "gerado_em") not in rows
    assert rows["ranking_campi", 1, "", "campus"] == "ZN" and rows["ranking_campi", 1, "", "total_processos"] == 1
    assert rows["adesao_classes", 0, "Classe E", "total_avaliados"] == 1 and rows["campus_niveis", 1, "", "campus"] == "ZN"
    assert summary.document_values(spark.createDataFrame([], schemas.SUMMARY)).isEmpty()


def test_summary_counts_every_level_of_every_unit(spark, sf001):
    rows = jobs.summary_document(spark, sf001).where("section = 'campus_niveis'").collect()
    units = {r.pos: r.text for r in rows if r.field == "campus"}
    crosstab = {(r.campus, r.nivel_pretendido): r.n for r in jobs.unit_level_crosstab(spark, sf001).collect()}
    assert {(units[r.pos], r.field): r.number for r in rows if r.field != "campus"} == crosstab and 0 in crosstab.values()
    assert [units[n] for n in sorted(units)] == sorted(units.values())
