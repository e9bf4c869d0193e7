"""Statements of the coverage aggregates over the chosen batch and the roster."""

from __future__ import annotations

from coverlens.sql.fragments import ALL_CTES, FACT_CTES, pct, with_ctes

FACT_COUNTS_SQL = with_ctes(FACT_CTES, """
SELECT campus, tipo_campus, cargo, classe_cargo, nivel_pretendido, nivel_reconhecido, count(*) AS n
FROM fact GROUP BY ALL""")

ROSTER_COUNTS_SQL = with_ctes(ALL_CTES, """
SELECT campus, tipo_campus, cargo, classe_cargo, count(*) AS n FROM roster GROUP BY ALL""")

UNIT_COVERAGE_SQL = with_ctes(ALL_CTES, f"""
, f AS (SELECT campus, tipo_campus, count(*) AS np FROM fact GROUP BY ALL),
r AS (SELECT campus, tipo_campus, count(*) AS na FROM roster GROUP BY ALL),
j AS (SELECT coalesce(f.campus, r.campus) AS campus, coalesce(f.tipo_campus, r.tipo_campus) AS tipo_campus,
             CAST(coalesce(r.na, 0) AS BIGINT) AS total_ativos, CAST(coalesce(f.np, 0) AS BIGINT) AS total_processos
      FROM f FULL OUTER JOIN r ON f.campus = r.campus AND f.tipo_campus = r.tipo_campus)
SELECT campus, tipo_campus, total_ativos, total_processos,
       {pct('total_processos', 'total_ativos')} AS taxa_adesao_pct,
       {pct('total_processos', '(SELECT n FROM fact_n)')} AS participacao_pct,
       total_processos AS total
FROM j""")

JOB_COVERAGE_SQL = with_ctes(ALL_CTES, f"""
, f AS (SELECT cargo, classe_cargo, count(*) AS nv FROM fact GROUP BY ALL),
r AS (SELECT cargo, classe_cargo, count(*) AS na FROM roster GROUP BY ALL),
j AS (SELECT coalesce(f.cargo, r.cargo) AS cargo, coalesce(f.classe_cargo, r.classe_cargo) AS classe_cargo,
             CAST(coalesce(r.na, 0) AS BIGINT) AS total_ativos, CAST(coalesce(f.nv, 0) AS BIGINT) AS total_avaliados
      FROM f FULL OUTER JOIN r ON f.cargo = r.cargo AND f.classe_cargo = r.classe_cargo)
SELECT cargo, classe_cargo, total_ativos, total_avaliados,
       {pct('total_avaliados', 'total_ativos')} AS taxa_adesao_pct,
       {pct('total_avaliados', '(SELECT n FROM fact_n)')} AS participacao_pct
FROM j""")

UNIT_COVERAGE_WITHOUT_ROSTER_SQL = with_ctes(FACT_CTES, f"""
SELECT campus, tipo_campus, count(*) AS total_processos,
       {pct('count(*)', '(SELECT n FROM fact_n)')} AS participacao_pct, count(*) AS total
FROM fact GROUP BY ALL""")

JOB_TOTALS_WITHOUT_ROSTER_SQL = with_ctes(FACT_CTES, """
SELECT cargo, classe_cargo, count(*) AS total FROM fact GROUP BY ALL""")

JOB_LEVEL_COUNTS_SQL = with_ctes(FACT_CTES, """
SELECT cargo, classe_cargo, nivel_pretendido, nivel_reconhecido, count(*) AS total_processos
FROM fact GROUP BY ALL""")

INSTITUTION_TOTALS_SQL = with_ctes(ALL_CTES, f"""
, pop AS (SELECT CASE WHEN (SELECT n FROM roster_n) > 0 THEN (SELECT n FROM roster_n) ELSE 1360 END AS p)
SELECT CAST((SELECT n FROM fact_n) AS BIGINT) AS total_processos,
       CAST((SELECT p FROM pop) AS BIGINT) AS total_tae_ativos,
       {pct('(SELECT n FROM fact_n)', '(SELECT p FROM pop)')} AS taxa_cobertura_global_pct,
       CAST(greatest((SELECT p FROM pop) - (SELECT n FROM fact_n), 0) AS BIGINT) AS saldo_potencial_restante,
       CAST((SELECT count(DISTINCT campus) FROM fact) AS BIGINT) AS total_campi,
       CAST((SELECT count(DISTINCT cargo) FROM fact) AS BIGINT) AS total_cargos""")

GRADE_COVERAGE_SQL = with_ctes(ALL_CTES, f"""
, g AS (SELECT unnest(['Classe C', 'Classe D', 'Classe E']) AS classe_cargo),
f AS (SELECT classe_cargo, count(*) AS nv FROM fact GROUP BY ALL),
r AS (SELECT classe_cargo, count(*) AS na FROM roster GROUP BY ALL)
SELECT g.classe_cargo, CAST(coalesce(r.na, 0) AS BIGINT) AS total_ativos,
       CAST(coalesce(f.nv, 0) AS BIGINT) AS total_avaliados,
       {pct('coalesce(f.nv, 0)', 'coalesce(r.na, 0)')} AS taxa_adesao_pct
FROM g LEFT JOIN f USING (classe_cargo) LEFT JOIN r USING (classe_cargo)""")

DISTRIBUTIONS_SQL = with_ctes(FACT_CTES, """
SELECT 'nivel_pretendido' AS dimension, nivel_pretendido AS value, count(*) AS n FROM fact GROUP BY ALL
UNION ALL SELECT 'tipo_campus', tipo_campus, count(*) FROM fact GROUP BY ALL
UNION ALL SELECT 'classe_cargo', classe_cargo, count(*) FROM fact GROUP BY ALL""")

UNIT_LEVEL_CROSSTAB_SQL = with_ctes(FACT_CTES, """
SELECT u.campus, l.nivel_pretendido, count(f.campus) AS n
FROM (SELECT DISTINCT campus FROM fact) u
CROSS JOIN (SELECT DISTINCT nivel_pretendido FROM fact) l
LEFT JOIN fact f ON f.campus = u.campus AND f.nivel_pretendido = l.nivel_pretendido
GROUP BY ALL""")

UNIT_GRADE_COVERAGE_SQL = with_ctes(ALL_CTES, f"""
, f AS (SELECT campus, tipo_campus, classe_cargo, count(*) AS np FROM fact GROUP BY ALL),
r AS (SELECT campus, tipo_campus, classe_cargo, count(*) AS na FROM roster GROUP BY ALL)
SELECT coalesce(f.campus, r.campus) AS campus, coalesce(f.tipo_campus, r.tipo_campus) AS tipo_campus,
       coalesce(f.classe_cargo, r.classe_cargo) AS classe_cargo,
       CAST(coalesce(r.na, 0) AS BIGINT) AS total_ativos, CAST(coalesce(f.np, 0) AS BIGINT) AS total_processos,
       {pct('coalesce(f.np, 0)', 'coalesce(r.na, 0)')} AS taxa_adesao_pct
FROM f FULL OUTER JOIN r ON f.campus = r.campus AND f.tipo_campus = r.tipo_campus AND f.classe_cargo = r.classe_cargo""")
