"""No accepted batch: nothing is published, and aggregates still have their shape."""

from datetime import datetime

import pytest

from coverlens import schemas
from coverlens.plans import jobs, refresh
from coverlens.sources.published import PublishRoot


@pytest.fixture()
def no_batch_tables(spark, scratch):
    # A made-up incomplete batch (declared 5, collected 1) and an empty one.
    base = f"{scratch}/tables"
    spark.createDataFrame(
        [(1, "https://api/x", datetime(2026, 1, 1), "raw_20260101_000000.json", datetime(2026, 1, 1, 1)),
         (2, "https://api/x", datetime(2026, 2, 1), "raw_20260201_000000.json", datetime(2026, 2, 1, 1))],
        schemas.SNAPSHOTS,
    ).write.parquet(f"{base}/snapshots.parquet")
    spark.createDataFrame(
        [(10, 1, 1, datetime(2026, 1, 1), 5, None, "envelope"), (20, 2, 1, datetime(2026, 2, 1), 0, None, "envelope")],
        schemas.API_PAGES,
    ).write.parquet(f"{base}/api_pages.parquet")
    rec_ddl = ("page_id long, position int, id string, identificacao struct<nome:string,siape:string,email:string,"
               "lotacao:string,cargo:string>, requerimento struct<nivel_rsc_pretendido:string>")
    spark.createDataFrame([(10, 0, "1", (None, None, None, "X/RE", "CONTADOR"), ("RSC-V",))], rec_ddl).write.parquet(
        f"{base}/raw_records.parquet"
    )
    spark.createDataFrame([(1, "CONTADOR", "RE")], schemas.STAFF_ROSTER).write.parquet(f"{base}/staff_roster.parquet")
    return base


def test_nothing_published(spark, no_batch_tables, scratch):
    root = PublishRoot(spark, f"{scratch}/published")
    assert refresh.daily_refresh(spark, no_batch_tables, root).count() == 0
    assert root.current() is None
    assert jobs.latest_snapshot(spark, no_batch_tables).count() == 0
    assert jobs.anonymized_fact(spark, no_batch_tables).count() == 0


def test_aggregates_keep_their_shape(spark, no_batch_tables):
    inst = jobs.institution_totals(spark, no_batch_tables).collect()
    assert [tuple(r) for r in inst] == [(0, 1, 0.0, 1, 0, 0)]
    assert jobs.unit_level_crosstab(spark, no_batch_tables).count() == 0
    assert jobs.modal_level(spark, no_batch_tables).count() == 0
    assert jobs.small_cell_check(spark, no_batch_tables).count() == 0
    grades = {r.classe_cargo: (r.total_ativos, r.total_avaliados) for r in jobs.grade_coverage(spark, no_batch_tables).collect()}
    assert grades == {"Classe C": (0, 0), "Classe D": (1, 0), "Classe E": (0, 0)}
    units = [tuple(r) for r in jobs.unit_coverage(spark, no_batch_tables).collect()]
    assert units == [("RE", "Reitoria", 1, 0, 0.0, 0.0, 0)]
    flags = {r.snapshot_id: (r.complete, r.non_empty) for r in jobs.land_collection(spark, no_batch_tables).collect()}
    assert flags == {1: (False, True), 2: (True, False)}


def test_history_and_release_without_a_batch(spark, no_batch_tables, scratch):
    spark.createDataFrame([(1, datetime(2026, 3, 1))], "request_id long, requested_at timestamp").selectExpr(
        "request_id", "requested_at", "'campus' tab", *[f"cast(null as string) {c}" for c in ("unit_type", "unit", "search", "sort_column", "sort_direction")]
    ).write.parquet(f"{no_batch_tables}/view_requests.parquet")
    assert [tuple(r) for r in jobs.figures_as_of(spark, no_batch_tables).collect()] == [(1, None, None, None, None)]
    for job in (jobs.compact_history, jobs.k_anonymous_release, jobs.summary_document):
        assert job(spark, no_batch_tables).isEmpty()
