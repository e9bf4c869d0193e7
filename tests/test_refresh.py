"""Publishing: staged runs, verdicts, resuming after a stop, and exact CSV round trips."""

import glob
from datetime import datetime

from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens import schemas
from coverlens.plans import jobs, refresh
from coverlens.sources import published as pubio
from coverlens.sources.published import PublishRoot


def test_refresh_publishes_and_resume_does_not_republish(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    root = PublishRoot(spark, scratch)
    # A run that stopped after writing part of its outputs.
    stopped_id, stopped_dir = root.start(1, "x")
    spark.range(3).write.csv(f"{stopped_dir}/{pubio.FACT}")
    assert root.current() is None
    report = {r.output: (r.row_count, r.verdict) for r in refresh.resume_daily_refresh(spark, tables, root).collect()}
    assert set(report) == set(pubio.OUTPUTS)
    assert {v for _, v in report.values()} == {P.VERDICT_PASS}
    cur = root.current()
    assert cur is not None and cur.run_id != stopped_id
    pub = pubio.read_set(spark, root.run_dir(cur.run_id))
    fact_rows = pub.get(pubio.FACT).count()
    assert report[pubio.FACT][0] == fact_rows
    assert pub.get(pubio.UNITS).agg(F.sum("total_processos")).first()[0] == fact_rows
    assert {r.run_id: r.state for r in root.runs()} == {stopped_id: pubio.DISCARDED, cur.run_id: pubio.PUBLISHED}
    # The stopped run can't publish any more, even if it comes back to life.
    assert not root.finish(stopped_id, pubio.PUBLISHED) and root.current().run_id == cur.run_id
    again = refresh.resume_daily_refresh(spark, tables, root)
    assert root.current().run_id == cur.run_id
    assert {r.output for r in again.collect()} == set(pubio.OUTPUTS)


def test_failed_verdict_keeps_earlier_set(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    root = PublishRoot(spark, scratch)
    refresh.daily_refresh(spark, tables, root)
    first = root.current().run_id
    strict = P.Profile(pii_terms=P.PII_TERMS + ("campus",))
    report = refresh.daily_refresh(spark, tables, root, strict)
    assert {r.verdict for r in report.collect()} == {P.VERDICT_FAIL}
    assert root.current().run_id == first


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up cell values for the test, chosen to stress the CSV dialect.
    rows = [
        ('a "quoted" word', "comma, inside", " leading", "trailing ", ""),
        ("Não Informado", "line\nbreak", '""', "\t tab", "ç"),
        ("x", None, "y", "z", "w"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = f"{scratch}/t"
    pubio.write_table(df, path)
    back = pubio.read_table(spark, path, df.schema)
    assert back.columns == df.columns
    assert df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
    raw = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    assert '"a ""quoted"" word"' in raw


def test_round_trip_job(spark, data_dir):
    rows = jobs.published_round_trip(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 5 and all(r.same and r.rows_written == r.rows_read for r in rows)


def test_changed_roster_is_published_and_reading_is_not(spark, built_tables):
    root = refresh.publish_root_for(spark, built_tables)
    assert {r.observed for r in jobs.outputs_present_check(spark, built_tables).where("target = 'fato_anonimo'").collect()} == {1}
    assert root.current() is None and [r.state for r in root.runs()] == [pubio.STAGED]
    refresh.resume_daily_refresh(spark, built_tables)
    first = root.current()
    staff = spark.createDataFrame([(9, "CONTADOR", "ZN")], schemas.STAFF_ROSTER)
    staff.write.mode("append").parquet(f"{built_tables}/staff_roster.parquet")
    # A check sees the new roster's outputs, but readers keep the old ones until the next refresh.
    seen = refresh.chosen_set(spark, built_tables).get(pubio.INSTITUTION).first()
    assert seen.total_tae_ativos == 4 and root.current() == first
    refresh.resume_daily_refresh(spark, built_tables)
    assert root.current().run_id != first.run_id
    again = root.current()
    refresh.resume_daily_refresh(spark, built_tables)
    assert root.current() == again


def test_stream_replaces_the_published_set(spark, built_tables, scratch):
    from coverlens.streaming.refresh import snapshot_stream_refresh

    root = refresh.publish_root_for(spark, built_tables)
    rows = sorted(map(tuple, snapshot_stream_refresh(spark, built_tables, f"{scratch}/ckpt").collect()))
    assert root.current().snapshot_id == 3 and rows == sorted(map(tuple, jobs.unit_coverage(spark, built_tables).collect()))
    # A made-up newer copy of the latest file.
    new = spark.createDataFrame([(6, "https://api/x", None, "raw_latest.json", datetime(2026, 2, 1))], schemas.SNAPSHOTS)
    page = spark.createDataFrame([(60, 6, 1, None, None, None, "envelope")], schemas.API_PAGES)
    record = spark.createDataFrame([(60, 0, "1", None, None)], spark.read.parquet(f"{built_tables}/raw_records.parquet").schema)
    for df, name in ((record, "raw_records"), (page, "api_pages"), (new, "snapshots")):
        df.write.mode("append").parquet(f"{built_tables}/{name}.parquet")
    rows = snapshot_stream_refresh(spark, built_tables, f"{scratch}/ckpt").where("total_processos > 0").collect()
    assert root.current().snapshot_id == 6 and [(r.campus, r.total_processos) for r in rows] == [("Não Informado", 1)]
