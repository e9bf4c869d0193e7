"""Aggregates and views over one small made-up count table, against values worked out by hand."""

import pytest

from coverlens.operators import coverage, explore
from coverlens.operators.fact import FACT_DIMS, ROSTER_DIMS


@pytest.fixture(scope="module")
def counts(spark):
    # 40 applications: unit, type, job, grade, level asked for, level granted, number.
    rows = [
        ("CA", "Interior", "Pedagogo", "Classe E", "RSC-VI", "RSC-VI", 10), ("CA", "Interior", "Pedagogo", "Classe E", "RSC-V", "RSC-V", 6),
        ("CA", "Interior", "Vigilante", "Classe D", "RSC-III", "RSC-III", 4), ("RE", "Reitoria", "Pedagogo", "Classe E", "RSC-VI", "RSC-VI", 5),
        ("RE", "Reitoria", "Vigilante", "Classe D", "RSC-V", "RSC-V", 5), ("ZN", "Capital", "Vigilante", "Classe C", "RSC-I", "RSC-I", 10),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FACT_DIMS) + ", n long")


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        ("CA", "Interior", "Pedagogo", "Classe E", 30), ("RE", "Reitoria", "Pedagogo", "Classe E", 12), ("RE", "Reitoria", "Vigilante", "Classe D", 16),
        ("PF", "Interior", "Contador", "Classe E", 7),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ROSTER_DIMS) + ", n long")


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns or df.columns).collect()]


def test_job_figures(counts, staff):
    jobs = coverage.job_coverage(counts, staff, 40)
    assert sorted(_rows(jobs, "cargo", "classe_cargo", "total_ativos", "total_avaliados", "taxa_adesao_pct", "participacao_pct")) == [
        ("Contador", "Classe E", 7, 0, 0.0, 0.0), ("Pedagogo", "Classe E", 42, 21, 50.0, 52.5),
        ("Vigilante", "Classe C", 0, 10, 0.0, 25.0), ("Vigilante", "Classe D", 16, 9, 56.2, 22.5),
    ]
    assert sorted(_rows(explore.top_jobs(jobs, 3), "rank", "cargo", "classe_cargo", "total_avaliados")) == [
        (1, "Pedagogo", "Classe E", 21), (2, "Vigilante", "Classe C", 10), (3, "Vigilante", "Classe D", 9),
    ]


def test_job_levels_in_written_order(counts):
    levels = coverage.job_level_counts(counts).orderBy(*coverage.job_level_order())
    assert _rows(levels, "cargo", "classe_cargo", "nivel_pretendido", "nivel_reconhecido", "total_processos") == [
        ("Pedagogo", "Classe E", "RSC-VI", "RSC-VI", 15), ("Vigilante", "Classe C", "RSC-I", "RSC-I", 10),
        ("Pedagogo", "Classe E", "RSC-V", "RSC-V", 6), ("Vigilante", "Classe D", "RSC-V", "RSC-V", 5), ("Vigilante", "Classe D", "RSC-III", "RSC-III", 4),
    ]


def test_distributions_and_shares(counts):
    dists = coverage.distributions(counts)
    assert {r[:2]: r[2:] for r in _rows(explore.distribution_shares(dists), "dimension", "value", "n", "share_pct")} == {
        ("nivel_pretendido", "RSC-VI"): (15, 37.5), ("nivel_pretendido", "RSC-V"): (11, 27.5), ("nivel_pretendido", "RSC-III"): (4, 10.0),
        ("nivel_pretendido", "RSC-I"): (10, 25.0), ("tipo_campus", "Interior"): (20, 50.0), ("tipo_campus", "Reitoria"): (10, 25.0),
        ("tipo_campus", "Capital"): (10, 25.0), ("classe_cargo", "Classe E"): (21, 52.5), ("classe_cargo", "Classe D"): (9, 22.5),
        ("classe_cargo", "Classe C"): (10, 25.0),
    }
    assert _rows(explore.modal_level(dists, 40), "nivel", "n", "share_pct") == [("RSC-VI", 15, 37.5)]


def test_unit_views(counts, staff):
    units = coverage.unit_coverage(counts, staff, 40)
    assert sorted(_rows(explore.top_unit_levels(units, counts, 3), "rank", "campus", "n_vi", "n_v", "n_iii")) == [
        (1, "CA", 10, 6, 4), (2, "RE", 5, 5, 0), (3, "ZN", 0, 0, 0),
    ]
    assert sorted(_rows(explore.unit_facets(units), "rank", "label")) == [(1, "CA (20)"), (2, "RE (10)"), (3, "ZN (10)"), (4, "PF (0)")]
    bands = {r[:2]: r[2:] for r in _rows(explore.rate_bands(units, coverage.job_coverage(counts, staff, 40)), "view", "label", "taxa_adesao_pct", "band")}
    assert [bands["campus", u] for u in ("CA", "RE", "PF")] == [(66.7, "green"), (35.7, "blue"), (0.0, "amber")]
    assert bands["cargo", "Pedagogo"] == (50.0, "green")


def test_unit_grades(counts, staff):
    assert sorted(_rows(coverage.unit_grade_coverage(counts, staff), "campus", "classe_cargo", "total_ativos", "total_processos", "taxa_adesao_pct")) == [
        ("CA", "Classe D", 0, 4, 0.0), ("CA", "Classe E", 30, 16, 53.3), ("PF", "Classe E", 7, 0, 0.0),
        ("RE", "Classe D", 16, 5, 31.2), ("RE", "Classe E", 12, 5, 41.7), ("ZN", "Classe C", 0, 10, 0.0),
    ]
