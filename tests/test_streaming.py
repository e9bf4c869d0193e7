"""Streaming jobs end with the batch jobs' rows, and a restart from the checkpoint changes nothing."""

import os
import shutil

from coverlens.plans import jobs
from coverlens.streaming import dashboard, landing, refresh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dashboard_stream_matches_batch_and_restarts(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    first = _rows(dashboard.stream_dashboard_answers(spark, tables, ckpt, out))
    assert first == _rows(jobs.dashboard_batch(spark, tables))
    again = _rows(dashboard.stream_dashboard_answers(spark, tables, ckpt, out))
    assert again == first
    assert len({r[0] for r in again}) == len(again)


def test_landing_stream_ignores_repeated_files(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    tables = f"{scratch}/tables"
    os.makedirs(f"{tables}/api_pages.parquet")
    os.makedirs(f"{tables}/raw_records.parquet")
    # The same page and record files arrive twice.
    for name in ("api_pages", "raw_records"):
        shutil.copy(f"{src}/{name}.parquet", f"{tables}/{name}.parquet/part-a.parquet")
        shutil.copy(f"{src}/{name}.parquet", f"{tables}/{name}.parquet/part-b.parquet")
    shutil.copy(f"{src}/snapshots.parquet", f"{tables}/snapshots.parquet")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    got = _rows(landing.snapshot_stream_landing(spark, tables, ckpt, out))
    assert got == _rows(jobs.land_collection(spark, src))
    assert _rows(landing.snapshot_stream_landing(spark, tables, ckpt, out)) == got


def test_refresh_stream_matches_batch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert _rows(refresh.snapshot_stream_refresh(spark, tables)) == _rows(jobs.unit_coverage(spark, tables))


def test_refresh_stream_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    first = _rows(refresh.snapshot_stream_refresh(spark, tables, ckpt, out))
    assert _rows(refresh.snapshot_stream_refresh(spark, tables, ckpt, out)) == first
