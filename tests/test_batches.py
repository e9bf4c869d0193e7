"""Choosing the batch to process and the offline sample path, on small built tables."""

from datetime import datetime

import pytest

from coverlens import schemas
from coverlens.plans import jobs


def _ts(day, hour=0):
    return datetime(2026, 1, day, hour)


@pytest.fixture()
def tables(built_tables):
    return built_tables


def test_latest_copy_wins_then_newest_landing(spark, tables):
    chosen = jobs.latest_snapshot(spark, tables).collect()
    assert [(r.snapshot_id, r.priority) for r in chosen] == [(3, 1)]


def test_manifest_flags(spark, tables):
    m = {r.snapshot_id: (r.observed, r.expected, r.passed) for r in jobs.completeness_check(spark, tables).collect()}
    assert m[4] == (1, 9, False) and m[1] == (2, 2, True) and m[5] == (2, None, True)
    land = {r.snapshot_id: r.accepted for r in jobs.land_collection(spark, tables).collect()}
    assert land == {1: True, 2: True, 3: True, 4: False, 5: True}


def test_sample_file_refresh(spark, tables):
    rows = {(r.campus, r.total_processos, r.total_ativos) for r in jobs.sample_file_refresh(spark, tables, 5).collect()}
    assert rows == {("CA", 2, 1), ("RE", 0, 2)}
    assert jobs.sample_file_refresh(spark, tables, 1).count() == 0
    assert jobs.sample_file_refresh(spark, tables, 99).count() == 0


def test_late_records_complete_a_batch(spark, tables):
    from coverlens.plans.landing import Landing

    def flags(df):
        return {r.snapshot_id: (r.total_count, r.accepted) for r in df.collect()}

    # A made-up late arrival: batch 4 declared nine records and had one; a second page brings the rest.
    assert flags(jobs.land_collection(spark, tables))[4] == (1, False)
    assert flags(Landing(spark, tables).manifest())[4] == (1, False)
    page = [(41, 4, 2, _ts(21), None, None, "envelope"), (60, 6, 1, _ts(21), 1, None, "envelope")]
    spark.createDataFrame(page, schemas.API_PAGES).write.mode("append").parquet(f"{tables}/api_pages.parquet")
    old = spark.read.parquet(f"{tables}/raw_records.parquet")
    late = spark.createDataFrame([(41, i, f"late {i}", None, None) for i in range(8)], old.schema)
    late.write.mode("append").parquet(f"{tables}/raw_records.parquet")

    assert flags(jobs.land_collection(spark, tables))[4] == (9, True)
    assert flags(Landing(spark, tables).manifest())[4] == (9, True)
    checked = {r.snapshot_id: (r.observed, r.passed) for r in jobs.completeness_check(spark, tables).collect()}
    assert checked[4] == (9, True)
    assert checked[6] == (0, False)  # has a page, but no row among the landed batches


def test_unmatched_levels_keep_their_text(spark, tables):
    # Made-up level texts that no rule knows.
    old = spark.read.parquet(f"{tables}/raw_records.parquet")
    odd = [(30, i, f"odd {i}", (None, None, None, "X/CA", None), (v,)) for i, v in enumerate(["3.0", "CAMPUS", ""], 1)]
    spark.createDataFrame(odd, old.schema).write.mode("append").parquet(f"{tables}/raw_records.parquet")
    rows = {(r.campus, r.nivel_pretendido): r.n for r in jobs.unit_level_crosstab(spark, tables).collect()}
    assert rows["CA", "3.0"] == 1 and rows["ZN", "3.0"] == 0 and len(rows) == 6
    assert jobs.daily_refresh(spark, tables).count() > 0
    seen = [(r.campus, r.nivel_pretendido, r.n) for r in jobs.unit_level_history(spark, tables).where("snapshot_id = 3").collect()]
    assert ("CA", "CAMPUS", 1) in seen and len(seen) == 4
