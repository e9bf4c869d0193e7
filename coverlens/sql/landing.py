"""Statements of the landing, normalisation and history jobs."""

from __future__ import annotations

from coverlens.sql.fragments import (
    ALL_CTES,
    LANDING_CTES,
    ROSTER_CTES,
    blank_cell,
    job_grade,
    job_title,
    level,
    level_strict,
    pct,
    unit_code,
    unit_type,
    with_ctes,
)

LAND_COLLECTION_SQL = with_ctes(LANDING_CTES, """
SELECT snapshot_id, collected_at AT TIME ZONE 'UTC' AS collected_at, source_endpoint, total_count,
       pages_fetched, declared_count, complete, non_empty, accepted
FROM manifest""")

COMPLETENESS_CHECK_SQL = with_ctes(LANDING_CTES, """
SELECT 'complete' AS "check", snapshot_id, CAST(total_count AS BIGINT) AS observed,
       first_dc.dc AS expected, (first_dc.dc IS NULL OR first_dc.dc = total_count) AS passed
FROM batch_stats""")

EMPTY_BATCH_CHECK_SQL = with_ctes(LANDING_CTES, """
SELECT 'not_empty' AS "check", snapshot_id, total_count AS observed, total_count > 0 AS passed
FROM manifest""")

LATEST_SNAPSHOT_SQL = with_ctes(LANDING_CTES, """
SELECT snapshot_id, file_name, landed_at AT TIME ZONE 'UTC' AS landed_at,
       collected_at AT TIME ZONE 'UTC' AS collected_at, priority
FROM chosen""")

DUPLICATE_ID_REPORT_SQL = with_ctes(LANDING_CTES, """
SELECT p.snapshot_id, e.id, count(*) AS n
FROM elements e JOIN api_pages p USING (page_id)
WHERE e.id IS NOT NULL AND e.id <> ''
GROUP BY ALL HAVING count(*) >= 2""")

PUBLIC_PROJECTION_SQL = with_ctes(LANDING_CTES, """
SELECT p.snapshot_id, e.id, e.lotacao, e.cargo, e.nivel
FROM elements e JOIN api_pages p USING (page_id)""")

CONSOLIDATED_RECORDS_SQL = with_ctes(LANDING_CTES, """
SELECT p.snapshot_id, p.page_no, e.position,
       row_number() OVER (PARTITION BY p.snapshot_id ORDER BY p.page_no, p.page_id, e.position) AS seq, e.id
FROM (SELECT DISTINCT page_id, position, id FROM raw_records) e JOIN api_pages p USING (page_id)""")

LATE_BATCHES_SQL = """
SELECT a.snapshot_id, count(*) AS newer_batches,
       CAST(floor((epoch_us(a.landed_at) - epoch_us(a.collected_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM snapshots a JOIN snapshots b
  ON b.collected_at > a.collected_at AND b.landed_at < a.landed_at
WHERE a.collected_at IS NOT NULL AND b.collected_at IS NOT NULL
GROUP BY a.snapshot_id, a.landed_at, a.collected_at"""

UNIT_NORMALIZATION_SQL = f"""
SELECT lotacao, campus, {unit_type('campus')} AS tipo_campus
FROM (SELECT lotacao, {unit_code('lotacao')} AS campus
      FROM (SELECT DISTINCT identificacao.lotacao AS lotacao FROM raw_records))"""

JOB_NORMALIZATION_SQL = f"""
SELECT cargo_raw, {job_title('cargo_raw')} AS cargo, {job_grade('cargo_raw')} AS classe_cargo
FROM (SELECT identificacao.cargo AS cargo_raw FROM raw_records
      UNION SELECT {blank_cell('cargo')} FROM staff_roster)"""

LEVEL_NORMALIZATION_SQL = f"""
SELECT nivel_raw, {level('nivel_raw')} AS nivel
FROM (SELECT DISTINCT requerimento.nivel_rsc_pretendido AS nivel_raw FROM raw_records)"""

LEVEL_NORMALIZATION_STRICT_SQL = f"""
SELECT nivel_raw, {level_strict('nivel_raw')} AS nivel
FROM (SELECT DISTINCT requerimento.nivel_rsc_pretendido AS nivel_raw FROM raw_records)"""

NORMALIZED_ROSTER_SQL = with_ctes(ROSTER_CTES, "SELECT * FROM roster")

_HISTORY_CTES = ALL_CTES + f""",
acc AS (SELECT snapshot_id, collected_at FROM manifest WHERE accepted),
hist AS (
  SELECT p.snapshot_id, {unit_code('e.lotacao')} AS campus, {job_title('e.cargo')} AS cargo, e.id
  FROM elements e JOIN api_pages p USING (page_id) WHERE p.snapshot_id IN (SELECT snapshot_id FROM acc)
)"""

COVERAGE_HISTORY_SQL = with_ctes(_HISTORY_CTES, f"""
, f AS (SELECT snapshot_id, campus, {unit_type('campus')} AS tipo_campus, count(*) AS np FROM hist GROUP BY ALL),
bn AS (SELECT snapshot_id, count(*) AS n FROM hist GROUP BY ALL),
r AS (SELECT acc.snapshot_id, campus, tipo_campus, count(*) AS na FROM roster, acc GROUP BY ALL),
j AS (SELECT coalesce(f.snapshot_id, r.snapshot_id) AS snapshot_id, coalesce(f.campus, r.campus) AS campus,
             coalesce(f.tipo_campus, r.tipo_campus) AS tipo_campus,
             CAST(coalesce(r.na, 0) AS BIGINT) AS total_ativos, CAST(coalesce(f.np, 0) AS BIGINT) AS total_processos
      FROM f FULL OUTER JOIN r ON f.snapshot_id = r.snapshot_id AND f.campus = r.campus AND f.tipo_campus = r.tipo_campus)
SELECT j.snapshot_id, acc.collected_at AT TIME ZONE 'UTC' AS collected_at, campus, tipo_campus, total_ativos, total_processos,
       {pct('total_processos', 'total_ativos')} AS taxa_adesao_pct,
       {pct('total_processos', 'coalesce(bn.n, 0)')} AS participacao_pct
FROM j JOIN acc USING (snapshot_id) LEFT JOIN bn USING (snapshot_id)""")

INSTITUTION_HISTORY_SQL = with_ctes(_HISTORY_CTES, f"""
, pop AS (SELECT CASE WHEN (SELECT n FROM roster_n) > 0 THEN (SELECT n FROM roster_n) ELSE 1360 END AS p),
per AS (SELECT snapshot_id, count(*) AS tp, count(DISTINCT campus) AS nc, count(DISTINCT cargo) AS nj
        FROM hist GROUP BY ALL)
SELECT acc.snapshot_id, acc.collected_at AT TIME ZONE 'UTC' AS collected_at, CAST(coalesce(tp, 0) AS BIGINT) AS total_processos,
       CAST((SELECT p FROM pop) AS BIGINT) AS total_tae_ativos,
       {pct('coalesce(tp, 0)', '(SELECT p FROM pop)')} AS taxa_cobertura_global_pct,
       CAST(greatest((SELECT p FROM pop) - coalesce(tp, 0), 0) AS BIGINT) AS saldo_potencial_restante,
       CAST(coalesce(nc, 0) AS BIGINT) AS total_campi, CAST(coalesce(nj, 0) AS BIGINT) AS total_cargos
FROM acc LEFT JOIN per USING (snapshot_id)""")

NEW_APPLICATIONS_PER_SNAPSHOT_SQL = with_ctes(_HISTORY_CTES, """
, ord AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY collected_at, snapshot_id) AS prev_id
          FROM acc WHERE collected_at IS NOT NULL),
ids AS (SELECT snapshot_id, id, min(campus) AS campus FROM hist
        WHERE id IS NOT NULL AND id <> '' AND snapshot_id IN (SELECT snapshot_id FROM ord) GROUP BY ALL),
added AS (SELECT i.snapshot_id, i.campus, count(*) AS n FROM ids i JOIN ord o USING (snapshot_id)
          WHERE NOT EXISTS (SELECT 1 FROM ids p WHERE p.snapshot_id = o.prev_id AND p.id = i.id) GROUP BY ALL),
removed AS (SELECT o.snapshot_id, p.campus, count(*) AS n FROM ord o JOIN ids p ON p.snapshot_id = o.prev_id
            WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.snapshot_id = o.snapshot_id AND c.id = p.id) GROUP BY ALL)
SELECT coalesce(a.snapshot_id, r.snapshot_id) AS snapshot_id, coalesce(a.campus, r.campus) AS campus,
       CAST(coalesce(a.n, 0) AS BIGINT) AS added, CAST(coalesce(r.n, 0) AS BIGINT) AS removed
FROM added a FULL OUTER JOIN removed r ON a.snapshot_id = r.snapshot_id AND a.campus = r.campus""")

LATEST_SNAPSHOT_RECORDS_SQL = with_ctes(LANDING_CTES, """
SELECT e.id, e.lotacao, e.cargo, e.nivel, (SELECT collected_at FROM chosen) AT TIME ZONE 'UTC' AS collected_at
FROM elements e JOIN api_pages p USING (page_id)
WHERE p.snapshot_id = (SELECT snapshot_id FROM chosen)""")

GRADE_HISTORY_SQL = with_ctes(ALL_CTES + f""",
acc AS (SELECT snapshot_id, collected_at FROM manifest WHERE accepted),
g AS (SELECT unnest(['Classe C', 'Classe D', 'Classe E']) AS classe_cargo),
hg AS (
  SELECT p.snapshot_id, {job_grade('e.cargo')} AS classe_cargo
  FROM elements e JOIN api_pages p USING (page_id) WHERE p.snapshot_id IN (SELECT snapshot_id FROM acc)
),
f AS (SELECT snapshot_id, classe_cargo, count(*) AS nv FROM hg GROUP BY ALL),
r AS (SELECT classe_cargo, count(*) AS na FROM roster GROUP BY ALL)""", f"""
SELECT acc.snapshot_id, acc.collected_at AT TIME ZONE 'UTC' AS collected_at, g.classe_cargo,
       CAST(coalesce(r.na, 0) AS BIGINT) AS total_ativos, CAST(coalesce(f.nv, 0) AS BIGINT) AS total_avaliados,
       {pct('coalesce(f.nv, 0)', 'coalesce(r.na, 0)')} AS taxa_adesao_pct
FROM acc CROSS JOIN g
LEFT JOIN f ON f.snapshot_id = acc.snapshot_id AND f.classe_cargo = g.classe_cargo
LEFT JOIN r ON r.classe_cargo = g.classe_cargo""")

UNIT_LEVEL_HISTORY_SQL = with_ctes(LANDING_CTES, f"""
SELECT m.snapshot_id, m.collected_at AT TIME ZONE 'UTC' AS collected_at,
       {unit_code('e.lotacao')} AS campus, {level('e.nivel')} AS nivel_pretendido, count(*) AS n
FROM elements e JOIN api_pages p USING (page_id) JOIN manifest m ON m.snapshot_id = p.snapshot_id
WHERE m.accepted GROUP BY ALL""")
