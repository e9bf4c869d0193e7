"""Statements of the dashboard views over the chosen batch's unit and job rows."""

from __future__ import annotations

from coverlens.sql.coverage import (
    DISTRIBUTIONS_SQL,
    FACT_COUNTS_SQL,
    JOB_COVERAGE_SQL,
    JOB_LEVEL_COUNTS_SQL,
    UNIT_COVERAGE_SQL,
)
from coverlens.sql.fragments import WS, pct

_VIEWS = f"""
WITH units AS ({UNIT_COVERAGE_SQL}),
jobs AS ({JOB_COVERAGE_SQL}),
req AS (SELECT *, lower(regexp_replace(search, '^{WS}+|{WS}+$', '', 'g')) AS q FROM view_requests),
passing AS (
  SELECT r.request_id, u.* FROM req r JOIN units u
    ON (r.unit_type IS NULL OR r.unit_type = '' OR r.unit_type = u.tipo_campus)
   AND (r.unit IS NULL OR r.unit = '' OR r.unit = u.campus)
)"""

FILTER_UNITS_SQL = _VIEWS + "\nSELECT request_id, campus, tipo_campus, total_processos FROM passing"

FILTERED_KPIS_SQL = _VIEWS + """
SELECT r.request_id, CAST(coalesce(sum(p.total_processos), 0) AS BIGINT) AS total_processos,
       CAST(count(*) FILTER (WHERE p.total_processos > 0) AS BIGINT) AS active_units
FROM req r LEFT JOIN passing p USING (request_id) GROUP BY r.request_id"""

ACTIVE_UNITS_SQL = _VIEWS + """,
s AS (
  SELECT r.request_id, u.* FROM req r JOIN units u
    ON NOT EXISTS (SELECT 1 FROM passing p WHERE p.request_id = r.request_id)
  UNION ALL SELECT * FROM passing
),
flag AS (SELECT request_id, bool_or(total_processos > 0) AS anypos FROM s GROUP BY ALL)
SELECT request_id, campus, tipo_campus, total_processos FROM s JOIN flag USING (request_id)
WHERE total_processos > 0 OR NOT anypos"""

TOP_UNITS_SQL = ACTIVE_UNITS_SQL.replace(
    "SELECT request_id, campus, tipo_campus, total_processos FROM s JOIN flag USING (request_id)\nWHERE total_processos > 0 OR NOT anypos",
    """, act AS (SELECT request_id, campus, tipo_campus, total_processos FROM s JOIN flag USING (request_id)
        WHERE total_processos > 0 OR NOT anypos),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_processos DESC, campus, tipo_campus) AS rank FROM act)
SELECT request_id, CAST(rank AS INTEGER) AS rank, campus, tipo_campus, total_processos,
       CAST(CASE WHEN rank <= 1 THEN 1 WHEN rank <= 3 THEN 2 WHEN rank <= 7 THEN 3 WHEN rank <= 11 THEN 4 ELSE 5 END AS INTEGER) AS tier
FROM rk WHERE rank <= 15""",
)

SEARCH_ROWS_SQL = _VIEWS + """
SELECT request_id, campus AS label, tipo_campus AS grp FROM passing JOIN req USING (request_id)
WHERE req.tab = 'campus' AND (q IS NULL OR q = '' OR contains(lower(campus), q) OR contains(lower(tipo_campus), q))
UNION ALL
SELECT request_id, cargo, classe_cargo FROM req JOIN jobs ON req.tab = 'cargo'
WHERE q IS NULL OR q = '' OR contains(lower(cargo), q) OR contains(lower(classe_cargo), q)"""

RESOLVE_UNIT_TYPE_SQL = f"""
WITH units AS ({UNIT_COVERAGE_SQL}),
lk AS (SELECT campus, arg_max(tipo_campus, position) AS t FROM unit_types GROUP BY campus)
SELECT u.campus, u.tipo_campus,
       CASE WHEN lk.t IS NOT NULL AND lk.t <> '' THEN lk.t
            WHEN u.tipo_campus IS NOT NULL AND u.tipo_campus <> '' THEN u.tipo_campus
            WHEN upper(u.campus) = 'RE' THEN 'Reitoria'
            WHEN upper(u.campus) IN ('CNAT', 'ZN', 'ZL', 'CH', 'CAL', 'CTM') THEN 'Capital'
            ELSE 'Interior' END AS tipo_resolvido
FROM units u LEFT JOIN lk USING (campus)"""

TOP_JOBS_SQL = f"""
WITH jobs AS ({JOB_COVERAGE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_avaliados DESC, cargo, classe_cargo) AS INTEGER) AS rank, *
FROM jobs ORDER BY rank LIMIT 10"""

UNIT_FACETS_SQL = f"""
WITH units AS ({UNIT_COVERAGE_SQL})
SELECT row_number() OVER (ORDER BY total_processos DESC, campus, tipo_campus) AS rank, campus, tipo_campus,
       campus || ' (' || CAST(total_processos AS VARCHAR) || ')' AS label
FROM units WHERE campus IS NOT NULL AND campus <> ''"""

RATE_BANDS_SQL = f"""
WITH units AS ({UNIT_COVERAGE_SQL}), jobs AS ({JOB_COVERAGE_SQL}),
b AS (SELECT 'campus' AS view, campus AS label, tipo_campus AS grp, taxa_adesao_pct FROM units
      UNION ALL SELECT 'cargo', cargo, classe_cargo, taxa_adesao_pct FROM jobs)
SELECT *, CASE WHEN taxa_adesao_pct >= 50 THEN 'green' WHEN taxa_adesao_pct >= 30 THEN 'blue' ELSE 'amber' END AS band FROM b"""

UNIT_REPORT_SQL = f"""
WITH units AS ({UNIT_COVERAGE_SQL})
SELECT campus, CASE WHEN tipo_campus IS NULL OR tipo_campus = '' THEN 'Geral' ELSE tipo_campus END AS tipo,
       CASE WHEN total_ativos > 0 THEN total_ativos END AS ativos, total_processos AS processos,
       CASE WHEN total_ativos > 0 THEN taxa_adesao_pct END AS taxa, participacao_pct AS participacao
FROM units"""

JOB_REPORT_SQL = f"""
WITH jobs AS ({JOB_COVERAGE_SQL})
SELECT cargo, CASE WHEN classe_cargo IS NULL OR classe_cargo = '' THEN 'Classe D' ELSE classe_cargo END AS classe,
       CASE WHEN total_ativos > 0 THEN total_ativos END AS ativos, total_avaliados AS avaliados,
       CASE WHEN total_ativos > 0 THEN taxa_adesao_pct END AS taxa, participacao_pct AS participacao
FROM jobs"""

_DISTS = f"""
WITH d AS ({DISTRIBUTIONS_SQL}),
fn AS (SELECT sum(n) AS n FROM d WHERE dimension = 'nivel_pretendido')"""

MODAL_LEVEL_SQL = _DISTS + f"""
SELECT value AS nivel, n, {pct('n', '(SELECT n FROM fn)')} AS share_pct
FROM d WHERE dimension = 'nivel_pretendido' ORDER BY n DESC, value LIMIT 1"""

DISTRIBUTION_SHARES_SQL = _DISTS + f""",
dn AS (SELECT dimension, sum(n) AS s FROM d GROUP BY dimension)
SELECT dimension, value, n, {pct('n', 's')} AS share_pct FROM d JOIN dn USING (dimension)"""

SMALL_CELL_CHECK_SQL = f"""
WITH units AS ({UNIT_COVERAGE_SQL}), jl AS ({JOB_LEVEL_COUNTS_SQL})
SELECT 'agg_campus_mes' AS target, campus AS label, tipo_campus AS grp, total_processos AS n FROM units
WHERE total_processos < 5 AND NOT (contains(campus, 'Outros') OR contains(lower(campus), 'agrupados'))
UNION ALL
SELECT 'agg_cargo_nivel', cargo, classe_cargo || '|' || nivel_pretendido || '|' || nivel_reconhecido, total_processos FROM jl
WHERE total_processos < 5 AND NOT (contains(cargo, 'Outros') OR contains(lower(cargo), 'agrupados'))"""

TOP_UNIT_LEVELS_SQL = f"""
WITH units AS ({UNIT_COVERAGE_SQL}), fc AS ({FACT_COUNTS_SQL}),
top AS (SELECT CAST(row_number() OVER (ORDER BY total_processos DESC, campus, tipo_campus) AS INTEGER) AS rank,
               campus, tipo_campus FROM units ORDER BY rank LIMIT 10),
lv AS (SELECT campus,
              sum(CASE WHEN nivel_pretendido = 'RSC-VI' THEN n ELSE 0 END) AS n_vi,
              sum(CASE WHEN nivel_pretendido = 'RSC-V' THEN n ELSE 0 END) AS n_v,
              sum(CASE WHEN nivel_pretendido = 'RSC-III' THEN n ELSE 0 END) AS n_iii
       FROM fc GROUP BY campus)
SELECT rank, campus, tipo_campus, CAST(coalesce(n_vi, 0) AS BIGINT) AS n_vi,
       CAST(coalesce(n_v, 0) AS BIGINT) AS n_v, CAST(coalesce(n_iii, 0) AS BIGINT) AS n_iii
FROM top LEFT JOIN lv USING (campus)"""
