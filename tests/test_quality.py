"""Each blocking check passes on a good published set and fails on a broken one."""

import os

from coverlens import profile as P
from coverlens import schemas
from coverlens.operators import quality
from coverlens.sources.published import PublishedSet

FACT_ROWS = [("a", "RE", "Reitoria", "X", "Classe D", "RSC-V", "RSC-V", "Deferido")] * 3
UNITS = [("RE", "Reitoria", 5, 3, 60.0, 100.0, 3)]
JOB_LEVELS = [("X", "Classe D", "RSC-V", "RSC-V", 3)]
INST = [(3, 5, 60.0, 2, 1, 1)]


def _set(spark, fact=FACT_ROWS, units=UNITS, job_levels=JOB_LEVELS, inst=INST, meta_total=3, summary=True,
         extra_unit_col=None):
    units_df = spark.createDataFrame(units, schemas.UNIT_COVERAGE)
    if extra_unit_col:
        name, value = extra_unit_col
        from pyspark.sql import functions as F
        units_df = units_df.withColumn(name, F.lit(value))
    tables = {
        "fato_anonimo": spark.createDataFrame(fact, schemas.FACT),
        "agg_campus_mes": units_df,
        "agg_cargo_nivel": spark.createDataFrame(job_levels, schemas.JOB_LEVEL_COUNTS),
        "agg_institucional_mes": spark.createDataFrame(inst, schemas.INSTITUTION_TOTALS),
    }
    if summary:
        doc = spark.createDataFrame([], schemas.SUMMARY).unionByName(
            spark.range(1).selectExpr(
                f"named_struct('gerado_em', 'x', 'coletado_em', 'y', 'total_geral_avaliados', cast({meta_total} as bigint), "
                "'total_tae_ativos', 5L, 'taxa_cobertura_global_pct', 60.0D, 'saldo_potencial_restante', 2L, "
                "'total_campi_atendidos', 1L, 'total_cargos_atendidos', 1L, 'total_cargos_existentes', 1L) as meta"
            ),
            allowMissingColumns=True,
        )
        tables["agg_summary"] = doc
    headers = {k: v.columns for k, v in tables.items() if k != "agg_summary"}
    return PublishedSet(tables, headers)


def _failed(spark, pub, terms=P.PII_TERMS):
    rows = quality.validate(spark, pub, terms).collect()
    return {(r.check, r.target) for r in rows if not r.passed}, {r.verdict for r in rows}


def test_good_set_passes(spark):
    failed, verdict = _failed(spark, _set(spark))
    assert failed == set() and verdict == {P.VERDICT_PASS}


def test_each_break_is_reported(spark):
    assert _failed(spark, _set(spark, units=[]))[0] == {("present", "agg_campus_mes"), ("totals", "agg_campus_mes")}
    assert _failed(spark, _set(spark, job_levels=[("X", "Classe D", "RSC-V", "RSC-V", 2)]))[0] == {
        ("totals", "agg_cargo_nivel")
    }
    assert _failed(spark, _set(spark, meta_total=4))[0] == {("summary_total", None)}
    failed, verdict = _failed(spark, _set(spark, summary=False))
    assert failed == {("present", "agg_summary"), ("summary_total", None)} and verdict == {P.VERDICT_FAIL}
    assert _failed(spark, _set(spark, extra_unit_col=("taxa_deferimento", 100.1)))[0] == {("rate_range", "agg_campus_mes")}
    assert _failed(spark, _set(spark, extra_unit_col=("taxa_deferimento", 100.0)))[0] == set()
    assert _failed(spark, _set(spark, extra_unit_col=("NOME", "x")))[0] == {("no_pii", "agg_campus_mes")}
    assert _failed(spark, _set(spark, extra_unit_col=("contexto", "x")))[0] == {("no_pii", "agg_campus_mes")}


def test_small_cells(spark):
    units = spark.createDataFrame(
        [("Outro", "Outro", 0, 0, 0.0, 0.0, 0), ("CAL", "Capital", 0, 4, 0.0, 0.0, 4), ("CA", "Interior", 0, 5, 0.0, 0.0, 5),
         ("Outros", "Outro", 0, 1, 0.0, 0.0, 1), ("Campi AGRUPADOS", "Outro", 0, 2, 0.0, 0.0, 2)],
        schemas.UNIT_COVERAGE,
    )
    jl = spark.createDataFrame([("X", "Classe D", "RSC-V", "RSC-V", 1)], schemas.JOB_LEVEL_COUNTS)
    got = {(r.target, r.label, r.grp, r.n) for r in quality.small_cells(units, jl).collect()}
    assert got == {("agg_campus_mes", "Outro", "Outro", 0), ("agg_campus_mes", "CAL", "Capital", 4),
                   ("agg_cargo_nivel", "X", "Classe D|RSC-V|RSC-V", 1)}


def test_unreadable_output_is_a_failed_row(spark, scratch):
    from coverlens.sources import published as pubio

    path = f"{scratch}/agg_institucional_mes"
    os.makedirs(path)
    # A deliberately corrupted CSV, made up for the test.
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write('total_processos,total_tae_ativos\n"unterminated,1\nx,y,z\n')
    pub = _set(spark)
    pub.tables["agg_institucional_mes"] = pubio.read_table(spark, path, schemas.INSTITUTION_TOTALS)
    failed, verdict = _failed(spark, pub)
    assert ("present", "agg_institucional_mes") in failed and verdict == {P.VERDICT_FAIL}
