"""The stored landing: only changed batches are written, read and counted anew."""

import glob
import os

from coverlens import schemas
from coverlens.plans import jobs
from coverlens.plans.context import open_batch
from coverlens.plans.landing import Landing


def _files(folder):
    return {f for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f)}


def _add(spark, tables, rows):
    old = spark.read.parquet(f"{tables}/raw_records.parquet")
    spark.createDataFrame(rows, old.schema).write.mode("append").parquet(f"{tables}/raw_records.parquet")


def _versions(store):
    return {r.snapshot_id: r.version for r in store.manifest().collect()}


def test_only_changed_batches_are_written(spark, built_tables, scratch):
    store = Landing(spark, built_tables, f"{scratch}/landed")
    first = sorted(map(tuple, store.land().collect()))
    written, versions = _files(store.root), _versions(store)
    assert {i for i, v in versions.items() if v} == {1, 2, 3, 5}
    stored = {r.snapshot_id: r["count"] for r in store.accepted_records().groupBy("snapshot_id").count().collect()}
    assert stored == {1: 2, 2: 1, 3: 1, 5: 2}
    assert sorted(map(tuple, store.land().collect())) == first and _files(store.root) == written
    # Made-up late records: batch 3 grows, batch 1 now has more than declared, and batch 2 gets a copy of a row.
    _add(spark, built_tables, [(30, 1, "x", None, None), (10, 2, "y", None, None), (20, 0, "1", (None, None, None, "X/RE", "CONTADOR - 701015"), ("RSC-VI",))])
    store.land()
    later = _versions(store)
    assert later[1] is None and later[2] == versions[2] and later[5] == versions[5] and later[3] not in (None, versions[3])
    assert {os.path.dirname(f).rpartition("=")[2] for f in _files(store.root) - written if "snapshot_id=" in f} == {"3"}
    assert store.accepted_records().groupBy("snapshot_id").count().count() == 3


def test_chosen_batch_reads_its_own_files(spark, built_tables):
    before = sorted(map(tuple, open_batch(spark, built_tables).fact_counts().collect()))
    jobs.land_collection(spark, built_tables)
    batch = open_batch(spark, built_tables)
    files = batch.records().inputFiles()
    assert files and all("/snapshot_id=3/" in f for f in files)
    assert sorted(map(tuple, batch.fact_counts().collect())) == before
    # A late record makes the stored copy stale, and the tables are read again.
    _add(spark, built_tables, [(30, 1, "x", None, None)])
    assert open_batch(spark, built_tables).records().count() == 2


def test_history_counts_changed_batches_only(spark, built_tables):
    first = {(r.snapshot_id, r.campus): r.total_processos for r in jobs.coverage_history(spark, built_tables).collect()}
    assert first[1, "CA"] == 1 and first[3, "ZN"] == 1 and first[3, "CA"] == 0
    counted = _files(f"{Landing(spark, built_tables).root}/counts")
    _add(spark, built_tables, [(30, 1, "x", (None, None, None, "X/CA", None), None)])
    again = {(r.snapshot_id, r.campus): r.total_processos for r in jobs.coverage_history(spark, built_tables).collect()}
    assert again == first | {(3, "CA"): 1}
    new = {os.path.dirname(f) for f in _files(f"{Landing(spark, built_tables).root}/counts") - counted if "run=" in f}
    assert len(new) == 1 and {r.snapshot_id for r in spark.read.parquet(*new).collect()} == {3}


def test_no_roster_is_read_where_none_is_needed(spark, built_tables):
    want = sorted(map(tuple, jobs.job_totals_without_roster(spark, built_tables).collect()))
    with open(f"{built_tables}/staff_roster.parquet/part-broken.parquet", "w") as f:
        f.write("not a table")
    assert sorted(map(tuple, jobs.job_totals_without_roster(spark, built_tables).collect())) == want
    for job in (
        jobs.unit_coverage_without_roster, jobs.fact_counts, jobs.anonymized_fact, jobs.job_level_counts,
        jobs.distributions, jobs.distribution_shares, jobs.modal_level, jobs.unit_level_crosstab,
    ):
        assert job(spark, built_tables).collect(), job.__name__


def test_batch_that_left_the_tables(spark, built_tables, scratch):
    store = Landing(spark, built_tables, f"{scratch}/landed")
    store.land()
    kept = spark.createDataFrame(spark.read.parquet(f"{built_tables}/snapshots.parquet").where("snapshot_id <> 2").collect(), schemas.SNAPSHOTS)
    kept.write.mode("overwrite").parquet(f"{built_tables}/snapshots.parquet")
    assert {r.snapshot_id for r in store.land().collect()} == {1, 3, 4, 5} == set(_versions(store))
