"""Summary figures agree with the aggregates; reload falls back to tables; leaks are found."""

import re

from coverlens import schemas
from coverlens.operators import quality
from coverlens.plans import jobs
from coverlens.sources.published import PublishedSet, reload_views


def test_summary_meta_matches_institution_and_roster(spark, sf001):
    meta = jobs.summary_meta(spark, sf001).first()
    inst = jobs.institution_totals(spark, sf001).first()
    assert (meta.total_geral_avaliados, meta.total_tae_ativos, meta.taxa_cobertura_global_pct,
            meta.saldo_potencial_restante, meta.total_campi_atendidos, meta.total_cargos_atendidos) == tuple(inst)
    roster_jobs = jobs.normalized_roster(spark, sf001).select("cargo").distinct().count()
    assert meta.total_cargos_existentes == roster_jobs
    kpis = jobs.headline_kpis(spark, sf001).first()
    assert re.fullmatch(r"\d{2}/\d{2}/\d{4}, \d{2}:\d{2}", kpis.data_time)
    assert kpis.jobs_existing == roster_jobs


def test_reload_falls_back_to_tables(spark):
    units = spark.createDataFrame([("RE", "Reitoria", 1, 1, 100.0, 100.0, 1)], schemas.UNIT_COVERAGE)
    levels = spark.createDataFrame([("X", "Classe D", "RSC-V", "RSC-V", 1), ("Y", "Classe D", "RSC-V", "RSC-V", 2)],
                                   schemas.JOB_LEVEL_COUNTS)
    empty_lists = spark.createDataFrame([], schemas.SUMMARY).unionByName(
        spark.range(1).selectExpr("array() as ranking_campi"), allowMissingColumns=True
    )
    pub = PublishedSet({"agg_campus_mes": units, "agg_cargo_nivel": levels, "agg_summary": empty_lists}, {})
    got = {tuple(r) for r in reload_views(spark, pub).collect()}
    assert got == {("campus", "table", 1), ("cargo", "table", 2)}
    missing = PublishedSet({}, {})
    assert {tuple(r) for r in reload_views(spark, missing).collect()} == {("campus", "table", 0), ("cargo", "table", 0)}


def test_leak_check_finds_private_values(spark):
    # Made-up private values for the test.
    records = spark.createDataFrame(
        [(1, 0, "123", ("Ana Souza", "999", "ana@example.org", "X/RE", "CONTADOR"), ("RSC-V", None), None,
          ("intro", None), (None, None), [("doc", "RE")])],
        schemas.RAW_RECORDS_FULL,
    )
    fact = spark.createDataFrame(
        [("123", "RE", "Reitoria", "Ana Souza", "Classe D", "RSC-V", "RSC-V", "Deferido")], schemas.FACT
    )
    pub = PublishedSet({"fato_anonimo": fact}, {})
    got = {(r.col, r.observed) for r in quality.private_value_leaks(spark, pub, records).collect()}
    assert ("id_anonimo", 1) in got and ("cargo", 1) in got and ("campus", 1) in got
    assert ("tipo_campus", 0) in got and len(got) == 8


def test_headline_time_ignores_session_zone(spark):
    from coverlens.operators import explore

    meta = spark.createDataFrame(
        [(1, 50.0, 2, 3, "2026-06-28T19:08:48.038938+00:00", "2027-01-01T00:00:00+00:00")],
        "total_tae_ativos long, taxa_cobertura_global_pct double, total_cargos_atendidos long, "
        "total_cargos_existentes long, coletado_em string, gerado_em string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert explore.headline_kpis(meta, "America/Sao_Paulo").first().data_time == "28/06/2026, 16:08"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
