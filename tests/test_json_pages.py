"""Reading collected pages from JSON: envelopes, bare lists, snapshots and their batch figures."""

import json
import os

import pytest

from coverlens.plans.json_landing import land_files
from coverlens.sources import json_pages


def _write(path, obj):
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(obj, fh, ensure_ascii=False)


def test_envelopes_and_bare_lists(spark, scratch):
    # Made-up records for the test; "nome" and "memorial" stand for private fields.
    def rec(i, lot):
        return {"id": str(i), "identificacao": {"nome": "Pessoa", "lotacao": lot, "cargo": "CONTADOR"},
                "requerimento": {"nivel_rsc_pretendido": "RSC-VI"}, "memorial": {"introducao": "texto"}}

    _write(f"{scratch}/page_1.json", {"count": 5, "next": "u2", "results": [rec(1, "A/RE"), rec(2, "A/CA")]})
    _write(f"{scratch}/page_2.json", {"count": 5, "next": None, "results": [rec(2, "A/CA"), rec(3, "ZN")]})
    _write(f"{scratch}/page_3.json", [rec(4, None), {"id": 5}])
    pages = json_pages.read_pages(spark, scratch)
    kinds = {r.page_no: (r.body_kind, r.declared_count, len(r.results)) for r in pages.collect()}
    assert kinds == {1: ("envelope", 5, 2), 2: ("envelope", 5, 2), 3: ("list", None, 2)}
    recs = json_pages.page_records(pages)
    assert "nome" not in str(recs.schema) and "memorial" not in str(recs.schema)
    got = sorted((r.page_no, r.position, r.id, r.identificacao.lotacao if r.identificacao else None) for r in recs.collect())
    assert got == [(1, 0, "1", "A/RE"), (1, 1, "2", "A/CA"), (2, 0, "2", "A/CA"), (2, 1, "3", "ZN"),
                   (3, 0, "4", None), (3, 1, "5", None)]
    batch = json_pages.consolidate_pages(pages).first()
    assert (batch.total_count, batch.pages_fetched, batch.declared_count) == (6, 3, 5)
    assert not batch.complete and batch.non_empty and not batch.accepted


def test_snapshot_collection_time(spark, scratch):
    # A made-up saved snapshot with its metadata block.
    snap = {"metadata": {"collected_at": "2026-08-22T02:00:00+00:00", "source_endpoint": "local_file:x.json",
                         "total_count": 1, "pages_fetched": 1},
            "count": 1, "results": [{"id": "9", "identificacao": None, "requerimento": None}]}
    _write(f"{scratch}/raw_20260822_020000.json", snap)
    rows = json_pages.read_records(spark, scratch).collect()
    assert len(rows) == 1 and rows[0].id == "9" and str(rows[0].collected_at).startswith("2026-08-22 02:00")


def test_roots(spark, scratch):
    # Made-up files: an object without results, an empty list, and roots that hold no records.
    for name, obj in (("1", {"count": 3, "id": "7"}), ("2", [])):
        _write(f"{scratch}/page_{name}.json", obj)
    assert [(r.page_no, len(r.results)) for r in json_pages.read_pages(spark, scratch).orderBy("page_no").collect()] == [(1, 0), (2, 0)]
    for root in (5, "text", None, True):
        _write(f"{scratch}/page_3.json", root)
        with pytest.raises(Exception, match="neither an object nor a list"):
            json_pages.read_pages(spark, scratch).collect()


def test_landing_of_pages_and_samples(spark, scratch):
    # Made-up collections: 1 is complete, 2 declares more than it has; the samples skip that check, even an empty one.
    rec = {"id": "1", "identificacao": {"nome": "Pessoa", "lotacao": "A/RE"}, "requerimento": None}
    files = {
        "1/page_1.json": {"count": 3, "next": "u", "results": [rec, rec]}, "1/page_2.json": [rec],
        "2/page_1.json": {"results": [rec]}, "2/page_2.json": {"count": 9, "results": []}, "samples/1.json": [rec], "samples/3.json": [],
    }
    for name, obj in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        _write(f"{scratch}/in/{name}", obj)
    named = spark.createDataFrame([(1, "https://api/x"), (2, "https://api/y")], "snapshot_id long, source_endpoint string")
    rows = {(r.kind, r.snapshot_id): (r.source_endpoint, r.total_count, r.pages_fetched, r.accepted) for r in land_files(spark, f"{scratch}/in", named, f"{scratch}/out").collect()}
    assert rows == {
        ("pages", 1): ("https://api/x", 3, 2, True), ("pages", 2): ("https://api/y", 1, 2, False),
        ("sample", 1): ("local_file:samples/1.json", 1, 1, True), ("sample", 3): ("local_file:samples/3.json", 0, 1, True),
    }
    stored = spark.read.parquet(f"{scratch}/out/records")
    assert {(r.kind, r.snapshot_id, r["count"]) for r in stored.groupBy("kind", "snapshot_id").count().collect()} == {("pages", 1, 3), ("sample", 1, 1)}
    assert "nome" not in stored.columns and spark.read.parquet(f"{scratch}/out/manifest").count() == 4


def test_records_of_a_source_stay_in_one_file(spark, scratch):
    # Made-up pages of two collections, more than one task reads.
    for batch in (1, 2):
        os.makedirs(f"{scratch}/in/{batch}")
        for page in range(40):
            _write(f"{scratch}/in/{batch}/page_{page}.json", [{"id": str(page)}])
    named = spark.createDataFrame([(1, "x"), (2, "y")], "snapshot_id long, source_endpoint string")
    assert {r.total_count for r in land_files(spark, f"{scratch}/in", named, f"{scratch}/out").collect()} == {40}
    stored = spark.read.parquet(f"{scratch}/out/records")
    assert stored.count() == 80 and len(stored.inputFiles()) == 2
