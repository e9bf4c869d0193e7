"""Golden arithmetic: counts from a published run, expanded into count tables, give its published rates."""

import pytest

from coverlens.operators import coverage

FACT_DIMS = "campus string, tipo_campus string, cargo string, classe_cargo string, nivel_pretendido string, nivel_reconhecido string, n long"
ROSTER_DIMS = "campus string, tipo_campus string, cargo string, classe_cargo string, n long"


@pytest.fixture(scope="module")
def counts(spark):
    # Unit and grade counts of a published run: 660 applications over a roster of 1,360.
    fact = [
        ("RE", "Reitoria", "A", "Classe C", "RSC-VI", "RSC-VI", 113),
        ("CAL", "Capital", "A", "Classe D", "RSC-V", "RSC-V", 2),
        ("CNAT", "Capital", "B", "Classe D", "RSC-V", "RSC-V", 160),
        ("X1", "Interior", "B", "Classe D", "RSC-VI", "RSC-VI", 167),
        ("X2", "Interior", "C", "Classe E", "RSC-III", "RSC-III", 218),
    ]
    roster = [
        ("RE", "Reitoria", "A", "Classe C", 205),
        ("RE", "Reitoria", "B", "Classe D", 125),
        ("JUC", "Interior", "B", "Classe D", 7),
        ("CNAT", "Capital", "B", "Classe D", 550),
        ("X2", "Interior", "C", "Classe E", 473),
    ]
    return spark.createDataFrame(fact, FACT_DIMS), spark.createDataFrame(roster, ROSTER_DIMS)


def test_unit_rates(counts):
    fc, rc = counts
    rows = {r.campus: r for r in coverage.unit_coverage(fc, rc, 660).collect()}
    re = rows["RE"]
    assert (re.total_processos, re.total_ativos, re.taxa_adesao_pct, re.participacao_pct) == (113, 330, 34.2, 17.1)
    cal = rows["CAL"]
    assert (cal.total_ativos, cal.taxa_adesao_pct, cal.participacao_pct) == (0, 0.0, 0.3)
    assert (rows["JUC"].total_processos, rows["JUC"].total_ativos) == (0, 7)
    assert sum(r.total_processos for r in rows.values()) == 660


def test_grade_and_institution(counts):
    fc, rc = counts
    grades = {r.classe_cargo: (r.total_avaliados, r.total_ativos, r.taxa_adesao_pct) for r in coverage.grade_coverage(fc, rc).collect()}
    assert grades["Classe C"] == (113, 205, 55.1)
    assert grades["Classe D"] == (329, 682, 48.2)
    assert grades["Classe E"] == (218, 473, 46.1)
    inst = coverage.institution_totals(fc, 660, 1360).first()
    assert (inst.taxa_cobertura_global_pct, inst.saldo_potencial_restante, inst.total_campi) == (48.5, 700, 5)
    no_roster = coverage.institution_totals(fc, 660, 0).first()
    assert no_roster.total_tae_ativos == 1360
