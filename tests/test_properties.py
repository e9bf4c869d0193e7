"""Aggregates do not depend on the salt, the row order or the partitioning of the input."""

import random

from pyspark.sql import functions as F

from coverlens.operators import coverage
from coverlens.operators import fact as fact_ops

POSTINGS = ["X/RE", " a / cnat ", "audge", "X/", "nan", None, "", "Y/CA", "Y/ca\t"]
TITLES = ["CONTADOR - 701015", "AUX EM ADMINISTRACAO - 701405", None, "  ", "nan", "MEDICO - PCCTAE (PCMED) - 1"]
LEVELS = ["RSC-VI", " rsc-v ", "RSC-IV", None, "", "ii", "rsc-3"]


def _batch(spark, seed):
    rng = random.Random(seed)
    rows = [(str(rng.randrange(500)) if rng.random() > 0.05 else None, rng.choice(POSTINGS), rng.choice(TITLES),
             rng.choice(LEVELS)) for _ in range(3000)]
    return spark.createDataFrame(rows, "id string, lotacao string, cargo string, nivel string")


def _units(fc):
    n = fc.agg(F.sum("n")).first()[0]
    rc = fc.limit(0).select(*fact_ops.ROSTER_DIMS, "n")
    return sorted(tuple(r) for r in coverage.unit_coverage(fc, rc, n).collect())


def test_salt_order_and_partitioning_do_not_matter(spark):
    batch = _batch(spark, 11)
    base = fact_ops.fact_counts(fact_ops.build_fact(batch, "salt-a"))
    other_salt = fact_ops.fact_counts(fact_ops.build_fact(batch, "salt-b"))
    shuffled = fact_ops.fact_counts(fact_ops.build_fact(batch.orderBy(F.rand(3)).repartition(7), "salt-a"))
    single = fact_ops.fact_counts(fact_ops.build_fact(batch.coalesce(1), "salt-a"))
    want = sorted(tuple(r) for r in base.collect())
    for fc in (other_salt, shuffled, single):
        assert sorted(tuple(r) for r in fc.collect()) == want
    assert _units(base) == _units(shuffled)
    assert sum(r[-1] for r in want) == 3000


def test_pseudonyms_depend_only_on_salt_and_id(spark):
    batch = _batch(spark, 5)
    a = fact_ops.build_fact(batch, "s1").select("id_anonimo").distinct().count()
    ids = batch.select(F.coalesce("id", F.lit(""))).distinct().count()
    assert a == ids
    one = {r[0] for r in fact_ops.build_fact(batch.where(F.col("id") == "7"), "s1").select("id_anonimo").collect()}
    two = {r[0] for r in fact_ops.build_fact(batch.where(F.col("id") == "7"), "s2").select("id_anonimo").collect()}
    assert len(one) <= 1 and (not one or one != two)


def test_crosstab_of_many_levels_gathers_them_in_no_single_row(spark):
    rows = [(f"u{i % 3}", f"level {i}", i + 1) for i in range(2500)] + [("u3", None, 5)]
    table = coverage.unit_level_crosstab(spark.createDataFrame(rows, "campus string, nivel_pretendido string, n long"))
    assert "subquery" not in table._jdf.queryExecution().toString().lower()
    want = {(f"u{u}", f"level {i}", i + 1 if u == i % 3 else 0) for u in range(4) for i in range(2500)}
    got = [tuple(r) for r in table.collect()]
    assert len(got) == len(want) and set(got) == want
