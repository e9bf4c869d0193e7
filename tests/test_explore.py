"""Dashboard views on built unit, job and request rows, checked against brute force in Python."""

import pytest

from coverlens.operators import explore

# Made-up unit and job rows for the test.
UNIT_ROWS = [
    ("RE", "Reitoria", 10, 5, 50.0, 25.0, 5),
    ("CNAT", "Capital", 4, 5, 125.0, 25.0, 5),
    ("ZN", "Capital", 0, 3, 0.0, 15.0, 3),
    ("CA", "Interior", 7, 0, 0.0, 0.0, 0),
    ("", "Interior", 2, 2, 100.0, 10.0, 2),
    ("Outro", "Outro", 0, 5, 0.0, 25.0, 5),
    ("ÉCO", "Interior", 3, None, None, None, None),
]
UNIT_DDL = ("campus string, tipo_campus string, total_ativos long, total_processos long, "
            "taxa_adesao_pct double, participacao_pct double, total long")
JOB_ROWS = [
    ("Técnico em Contabilidade", "Classe D", 3, 2, 66.7, 10.0),
    ("Auxiliar em Administração", "Classe C", 5, 9, 180.0, 45.0),
    ("Médico", "Classe E", 0, 4, 0.0, 20.0),
    ("administrador", "Classe E", 2, 4, 200.0, 20.0),
    ("Zelador", None, 1, 1, 100.0, 5.0),
]
JOB_DDL = "cargo string, classe_cargo string, total_ativos long, total_avaliados long, taxa_adesao_pct double, participacao_pct double"
REQUESTS = [
    (1, "campus", None, None, None, None, None),
    (2, "campus", "Capital", None, " zn ", "total_processos", "asc"),
    (3, "campus", "interior", None, None, None, None),
    (4, "campus", "", "CA", None, "campus", None),
    (5, "cargo", "Capital", "RE", "classe", "total_avaliados", "DESC"),
    (6, "cargo", None, None, "MÉD", "cargo", None),
    (7, "campus", "Interior", "CA", "x", "taxa_adesao_pct", None),
    (8, "cargo", None, None, "", "nonexistent", "asc"),
    (9, "campus", None, None, "E", "tipo_campus", "desc"),
    (10, "cargo", None, None, "ｃｎａｔ", None, None),
    (11, "campus", "Outro", None, "outro", "total_ativos", None),
    (12, "campus", None, "ZN", None, "participacao_pct", "asc"),
]
REQ_DDL = "request_id long, tab string, unit_type string, unit string, search string, sort_column string, sort_direction string"


@pytest.fixture(scope="module")
def frames(spark):
    units = spark.createDataFrame(UNIT_ROWS, UNIT_DDL)
    jobs = spark.createDataFrame(JOB_ROWS, JOB_DDL)
    reqs = spark.createDataFrame(REQUESTS, REQ_DDL)
    return units, jobs, reqs


def passes(req, u):
    _, _, t, c, *_ = req
    return (not t or t == u[1]) and (not c or c == u[0])


def test_filter_units(frames):
    units, _, reqs = frames
    got = {tuple(r) for r in explore.filter_units(units, reqs, salt_buckets=3).collect()}
    want = {(q[0], u[0], u[1], u[3]) for q in REQUESTS for u in UNIT_ROWS if passes(q, u)}
    assert got == want


def test_filtered_kpis(frames):
    units, _, reqs = frames
    got = {tuple(r) for r in explore.filtered_kpis(units, reqs).collect()}
    want = set()
    for q in REQUESTS:
        s = [u for u in UNIT_ROWS if passes(q, u)]
        want.add((q[0], sum(u[3] or 0 for u in s), sum(1 for u in s if (u[3] or 0) > 0)))
    assert got == want


def brute_active(q):
    s = [u for u in UNIT_ROWS if passes(q, u)] or list(UNIT_ROWS)
    pos = [u for u in s if u[3] is not None and u[3] > 0]
    return pos or s


def test_active_and_top_units(frames):
    units, _, reqs = frames
    got = {tuple(r) for r in explore.active_units(units, reqs, salt_buckets=2).collect()}
    want = {(q[0], u[0], u[1], u[3]) for q in REQUESTS for u in brute_active(q)}
    assert got == want
    top = {tuple(r) for r in explore.top_units(units, reqs, k=3).collect()}
    want_top = set()
    for q in REQUESTS:
        ranked = sorted(brute_active(q), key=lambda u: (-(u[3] or 0), u[0], u[1]))[:3]
        for i, u in enumerate(ranked, 1):
            want_top.add((q[0], i, u[0], u[1], u[3], 1 if i == 1 else 2))
    assert top == want_top


def brute_search(q):
    text = (q[4] or "").strip().lower()
    if q[1] == "campus":
        rows = [(u[0], u[1]) for u in UNIT_ROWS if passes(q, u)]
    else:
        rows = [(j[0], j[1]) for j in JOB_ROWS]
    return {r for r in rows if not text or text in (r[0] or "").lower() or text in (r[1] or "").lower()}


def test_search_rows(frames):
    units, jobs, reqs = frames
    got = {tuple(r) for r in explore.search_rows(units, jobs, reqs, salt_buckets=2).collect()}
    want = {(q[0], *r) for q in REQUESTS for r in brute_search(q)}
    assert got == want


def test_sort_table_numeric_and_default(frames):
    units, jobs, reqs = frames
    got = {}
    for r in explore.sort_table(units, jobs, reqs).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.label, r.grp))
    unit_cols = ["campus", "tipo_campus", "total_ativos", "total_processos", "taxa_adesao_pct", "participacao_pct", "total"]
    job_cols = ["cargo", "classe_cargo", "total_ativos", "total_avaliados", "taxa_adesao_pct", "participacao_pct"]
    for q in REQUESTS:
        rows = brute_search(q)
        table = {(u[0], u[1]): dict(zip(unit_cols, u)) for u in UNIT_ROWS} if q[1] == "campus" else \
            {(j[0], j[1]): dict(zip(job_cols, j)) for j in JOB_ROWS}
        cols = unit_cols[2:] if q[1] == "campus" else job_cols[2:]
        count = "total_processos" if q[1] == "campus" else "total_avaliados"
        col, direction = q[5], (q[6] or "").lower()
        if col in cols:
            asc = direction == "asc" if direction in ("asc", "desc") else False
        elif col in (unit_cols[:2] if q[1] == "campus" else job_cols[:2]):
            continue
        else:
            col, asc = count, False

        def key(r, col=col, asc=asc):
            v = table[r][col]
            null_rank = (0 if v is None else 1) if asc else (1 if v is None else 0)
            num = 0 if v is None else (v if asc else -v)
            return (null_rank, num, r[0] or "", r[1] or "")

        want = [(i, *r) for i, r in enumerate(sorted(rows, key=key), 1)]
        assert got.get(q[0], []) == want, q


def test_sort_text_collation(frames):
    units, jobs, reqs = frames
    rows = [r for r in explore.sort_table(units, jobs, reqs).collect() if r.request_id == 6]
    assert [r.label for r in rows] == ["Médico"]
    rows = sorted((r for r in explore.sort_table(units, jobs, reqs).collect() if r.request_id == 8), key=lambda r: r.rank)
    assert [r.label for r in rows][0] == "Auxiliar em Administração"
    four = sorted((r for r in explore.sort_table(units, jobs, reqs).collect() if r.request_id == 4), key=lambda r: r.rank)
    assert [r.label for r in four] == ["CA"]


def test_dashboard_answers_consistent(frames):
    units, jobs, reqs = frames
    ans = {r.request_id: r for r in explore.dashboard_answers(units, jobs, reqs).collect()}
    for q in REQUESTS:
        assert ans[q[0]].table_rows == len(brute_search(q))
        if not brute_search(q):
            assert ans[q[0]].first_label is None


def test_resolve_unit_type(spark, frames):
    units, _, _ = frames
    lookup = spark.createDataFrame(
        [(1, "RE", "Reitoria"), (2, "CA", None), (3, "CA", "interior"), (4, "CNAT", "Capital"), (5, "CNAT", "")],
        "position long, campus string, tipo_campus string",
    )
    got = {(r.campus, r.tipo_resolvido) for r in explore.resolve_unit_type(units, lookup).collect()}
    assert ("CA", "interior") in got and ("CNAT", "Capital") in got and ("RE", "Reitoria") in got


def test_reports_mark_missing_figures(spark):
    units = spark.createDataFrame([("RE", None, 3), ("CA", "Interior", 1)], "campus string, tipo_campus string, total_processos long")
    rows = {r.campus: r for r in explore.unit_report(units).collect()}
    assert rows["RE"].tipo == "Geral" and rows["RE"].ativos is None and rows["RE"].taxa is None
    assert rows["RE"].participacao == 75.0 and rows["CA"].participacao == 25.0
