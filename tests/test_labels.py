"""Label normalisation, pseudonyms and rates on hand-derived edge cases."""

import pytest
from pyspark.sql import functions as F

from coverlens.functions import labels
from coverlens.functions.privacy import pseudonym
from coverlens.functions.rates import pct

UNITS = [
    ("COTIC/CA", "CA", "Interior"), ("\t diac / cnat ", "CNAT", "Capital"), ("A/ZN/RE", "ZN", "Capital"),
    ("audge", "RE", "Reitoria"), ("X/AUDGE", "AUDGE", "Interior"), ("X/", "", "Interior"),
    ("X/-", "-", "Outro"), ("outro", "OUTRO", "Outro"), ("nan", "Outro", "Outro"), ("-", "Outro", "Outro"),
    ("  ", "Outro", "Outro"), ("", "Não Informado", "Outro"), (None, "Não Informado", "Outro"),
    (" re ", "RE", "Reitoria"), ("cogleg", "RE", "Reitoria"), ("x/ não informado", "NÃO INFORMADO", "Outro"),
]

JOBS = [
    ("ASSISTENTE EM ADMINISTRACAO (PCIFE) - 701200", "Assistente em Administração", "Classe D"),
    ("AUX EM ADMINISTRACAO - 701405", "Auxiliar em Administração", "Classe C"),
    ("ANALISTA DE TEC DA INFORMACAO (PCIFE) - 701062", "Analista De Técnico Da Informacao", "Classe E"),
    ("TECNICO DE LABORATORIO AREA - 701244", "Técnico de Laboratório Area", "Classe D"),
    ("MEDICO - PCCTAE (PCMED) - 1", "Médico", "Classe E"),
    ("ODONTOLOGO - 30H - DEC JUD - 647001", "Odontólogo - 30H - Dec Jud", "Classe E"),
    ("OPERADOR DE TELE-IMPRESSORA", "Operador De Tele-Impressora", "Classe D"),
    ("PEDAGOGO-AREA (PCIFE)", "Pedagogo (Pcife)", "Classe D"),
    ("SUBCONTADOR", "SubContador", "Classe D"),
    ("X 7010 - 7014", "X 7010", "Classe C"),
    ("nan", "Nan", "Classe D"),
    ("  ", "", "Classe D"),
    (None, "Não Informado", "Não Informado"),
    ("", "Não Informado", "Não Informado"),
    ("  ASSISTENTE  EM ADMINISTRACAO - 701278 ", "Assistente  em Administração", "Classe D"),
    ("tradutor interprete de linguagem sinais", "Tradutor e Intérprete de Libras", "Classe D"),
]

LEVELS = [
    (" rsc-vi ", "RSC-VI", "RSC-VI"), ("RSC-V", "RSC-V", "RSC-V"), ("RSC-IV", "RSC-V", "RSC-IV"),
    ("NIVEL III", "RSC-V", "RSC-III"), ("VII", "RSC-VI", "VII"), ("RSC-III", "RSC-III", "RSC-III"),
    ("ii", "RSC-II", "RSC-II"), ("I", "RSC-I", "RSC-I"), ("rsc-3", "RSC-3", "RSC-3"), ("  ", "", ""),
    (None, "RSC-III", "RSC-III"), ("", "RSC-III", "RSC-III"), ("Nível V", "RSC-V", "RSC-V"),
]


def test_units(spark):
    df = spark.createDataFrame(UNITS, "raw string, c string, t string")
    got = df.select("c", "t", labels.unit_code("raw").alias("gc")).withColumn("gt", labels.unit_type("gc")).collect()
    assert [(r.gc, r.gt) for r in got] == [(r.c, r.t) for r in got]


def test_jobs(spark):
    df = spark.createDataFrame(JOBS, "raw string, c string, g string")
    got = df.select("c", "g", labels.job_title("raw").alias("gc"), labels.job_grade("raw").alias("gg")).collect()
    assert [(r.gc, r.gg) for r in got] == [(r.c, r.g) for r in got]


def test_levels_both_rules(spark):
    df = spark.createDataFrame(LEVELS, "raw string, loose string, strict string")
    got = df.select("loose", "strict", labels.level("raw").alias("gl"), labels.level_strict("raw").alias("gs")).collect()
    assert [(r.gl, r.gs) for r in got] == [(r.loose, r.strict) for r in got]


def test_blank_roster_cells(spark):
    cells = [None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", " NA", "na"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(labels.blank_cell_to_nan("c")).collect()]
    assert got == ["nan"] * 12 + [" NA", "na"]


def test_pseudonym_known_value(spark):
    row = spark.range(1).select(pseudonym(F.lit("1"), "test-salt").alias("p"), pseudonym(F.lit(None), "s").alias("n"),
                                pseudonym(F.lit(""), "s").alias("e")).first()
    assert row.p == "cbe0083c5c59a0b7"
    assert row.n == row.e and len(row.n) == 16


@pytest.mark.parametrize("n,d,want", [(1, 16, 6.2), (3, 16, 18.8), (2, 0, 0.0), (3, 2, 150.0), (0, 5, 0.0), (1, 8, 12.5)])
def test_pct(spark, n, d, want):
    assert spark.range(1).select(pct(F.lit(n), F.lit(d))).first()[0] == want


def test_title_map_join_matches_row_rules(spark):
    from coverlens.operators.fact import with_jobs

    rows = [(i, raw) for i, (raw, _, _) in enumerate(JOBS)] * 3
    df = spark.createDataFrame(rows, "k int, raw string")
    want = {(r.k, r.c, r.g) for r in df.select("k", labels.job_title("raw").alias("c"), labels.job_grade("raw").alias("g")).collect()}
    joined = with_jobs(df, "raw")
    assert {(r.k, r.cargo, r.classe_cargo) for r in joined.collect()} == want
    assert joined.count() == len(rows)


def test_roster_csv_blank_cells(spark, scratch):
    from coverlens.operators.fact import normalize_roster
    from coverlens.sources.tables import read_roster_csv

    # A made-up roster export with blank and NA cells.
    with open(f"{scratch}/roster.csv", "w", encoding="utf-8") as fh:
        fh.write('id_anonimo,cargo,campus\n1,CONTADOR - 701015,RE\n2,,N/A\n3,"AUX, EM ADMINISTRACAO",\n')
    roster = read_roster_csv(spark, f"{scratch}/roster.csv")
    got = sorted(tuple(r) for r in normalize_roster(roster).collect())
    assert got == [(1, "RE", "Reitoria", "Contador", "Classe E"), (2, "Outro", "Outro", "Nan", "Classe D"),
                   (3, "Outro", "Outro", "Aux, em Administração", "Classe D")]
    assert read_roster_csv(spark, f"{scratch}/missing.csv") is None
