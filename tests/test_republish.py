"""Outputs of every accepted batch, rebuilt together, and texts without a counterpart."""

import pytest
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens import schemas
from coverlens.plans import jobs, refresh, republish
from coverlens.sources import published as pubio


def test_every_accepted_batch_gets_a_set(spark, built_tables):
    daily = {(r.output, r.row_count, r.verdict) for r in jobs.daily_refresh(spark, built_tables).collect()}
    root = refresh.publish_root_for(spark, built_tables)
    current = root.current()
    report = jobs.republish_history(spark, built_tables).collect()
    assert {r.snapshot_id for r in report} == {1, 2, 3, 5} and len(report) == 20 and {r.verdict for r in report} == {P.VERDICT_PASS}
    assert {(r.output, r.row_count, r.verdict) for r in report if r.snapshot_id == 3} == daily
    assert root.current() == current and republish.stored_set(root, 4) is None
    # The chosen batch's set is the published one, but for the pseudonyms and the run's time.
    ours, theirs = republish.stored_set(root, 3), pubio.read_set(spark, root.run_dir(current.run_id))
    for name in pubio.OUTPUTS:
        a, b = (df.drop("id_anonimo").withColumn("meta", F.col("meta").dropFields("gerado_em")) if name == pubio.SUMMARY else df.drop("id_anonimo") for df in (ours[name], theirs.get(name)))
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect())), name
    # Application 1 is in batches 1 and 2, under pseudonyms that don't meet.
    first, second = ({r.id_anonimo for r in republish.stored_set(root, i)[pubio.FACT].collect()} for i in (1, 2))
    assert len(first) == 2 and len(second) == 1 and not first & second
    # With a rule that forbids one of the columns, no batch keeps a set.
    strict = republish.republish_history(spark, built_tables, prof=P.Profile(pii_terms=("campus",)))
    assert {r.verdict for r in strict.collect()} == {P.VERDICT_FAIL} and republish.stored_set(root, 3) is None


def test_no_roster(spark, built_tables):
    spark.createDataFrame([], schemas.STAFF_ROSTER).write.mode("overwrite").parquet(f"{built_tables}/staff_roster.parquet")
    report = jobs.republish_history(spark, built_tables)
    assert {r.verdict for r in report.collect()} == {P.VERDICT_PASS}
    units = republish.stored_set(refresh.publish_root_for(spark, built_tables), 1)[pubio.UNITS]
    assert units.columns == [f.name for f in schemas.UNIT_COVERAGE_NO_ROSTER.fields] and units.count() == 2


@pytest.mark.parametrize("staff", [True, False])
def test_unmatched_labels(spark, built_tables, staff):
    # Made-up records of the chosen batch: units, jobs and levels in several spellings.
    rows = [
        (30, 1, "a", (None, None, None, "X/ca", "CONTADOR - 7014"), ("RSC-I",)), (30, 2, "a", (None, None, None, " x/ca", "contador"), ("zero",)),
        (30, 3, "b", (None, None, None, "X/ca", None), ("zero",)), (30, 4, "c", None, ("ZERO",)), (30, 4, "c", None, ("ZERO",)),
    ]
    spark.createDataFrame(rows, spark.read.parquet(f"{built_tables}/raw_records.parquet").schema).write.mode("append").parquet(f"{built_tables}/raw_records.parquet")
    if not staff:
        spark.createDataFrame([], schemas.STAFF_ROSTER).write.mode("overwrite").parquet(f"{built_tables}/staff_roster.parquet")
    got = {tuple(r) for r in jobs.unmatched_labels(spark, built_tables).collect()}
    levels = {("nivel", "zero", "ZERO", None, 2), ("nivel", "ZERO", "ZERO", None, 1)}
    assert got == levels | (staff and {
        ("campus", "X/ZN", "ZN", "Capital", 1), ("campus", None, "Não Informado", "Outro", 1),
        ("cargo", "CONTADOR - 7014", "Contador", "Classe C", 1), ("cargo", None, "Não Informado", "Não Informado", 2),
        ("cargo", "CONTADOR - 701015", "Contador", "Classe E", 1),
    } or set())
