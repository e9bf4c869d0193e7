"""SQL building blocks, in DuckDB's dialect, that state the same rules as the Spark operators.

They exist so that tests can compare each job with an independent statement
over the same landed tables (registered as views under their table names).
"""

from __future__ import annotations

from coverlens import profile as P

# Unicode white space, spelled out because DuckDB's ``\s`` is ASCII-only.
WS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_CASED = r"\p{Ll}\p{Lu}\p{Lt}"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


def pct(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN round_even(CAST({n} AS DOUBLE) / ({d}) * 100 * 10, 0) / 10 ELSE 0.0 END)"


def unit_code(raw: str) -> str:
    s = f"upper({strip(raw)})"
    return (
        f"(CASE WHEN {blank(raw)} THEN {q(P.NOT_INFORMED)} "
        f"WHEN {s} IN {in_list(P.OTHER_POSTINGS)} THEN {q(P.OTHER)} "
        f"WHEN contains({s}, '/') THEN {strip(f'split_part({s}, {q(chr(47))}, 2)')} "
        f"WHEN {s} IN {in_list(P.HEAD_OFFICE_ALIASES)} THEN {q(P.HEAD_OFFICE_CODE)} "
        f"ELSE {s} END)"
    )


def unit_type(code: str, other: bool = True) -> str:
    u = f"upper({code})"
    other_branch = f"WHEN {u} IN {in_list(P.OTHER_UNIT_CODES)} THEN {q(P.OTHER)} " if other else ""
    return (
        f"(CASE WHEN {u} = {q(P.HEAD_OFFICE_CODE)} THEN {q(P.UNIT_TYPE_HEAD_OFFICE)} "
        f"WHEN {u} IN {in_list(P.CAPITAL_CODES)} THEN {q(P.UNIT_TYPE_CAPITAL)} "
        f"{other_branch}ELSE {q(P.UNIT_TYPE_INLAND)} END)"
    )


def job_grade(raw: str) -> str:
    parts = [f"WHEN {blank(raw)} THEN {q(P.NOT_INFORMED)}"]
    for grade, codes in P.GRADE_RULES:
        cond = " OR ".join(f"contains({raw}, {q(c)})" for c in codes)
        parts.append(f"WHEN {cond} THEN {q(grade)}")
    return f"(CASE {' '.join(parts)} ELSE {q(P.DEFAULT_GRADE)} END)"


def title_case(x: str) -> str:
    runs = f"regexp_extract_all({x}, '([{_CASED}]+|[^{_CASED}]+)')"
    return f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def job_title(raw: str) -> str:
    t = strip(raw)
    t = rf"regexp_replace({t}, '\s*\([^)]*\)\s*-\s*\d+', '', 'g')"
    t = rf"regexp_replace({t}, '\s*-\s*\d+$', '')"
    t = title_case(strip(t))
    for old, new in P.TITLE_SUBSTITUTIONS:
        t = f"regexp_replace({t}, {q('(?i)' + old)}, {q(new)}, 'g')"
    return f"(CASE WHEN {blank(raw)} THEN {q(P.NOT_INFORMED)} ELSE {strip(t)} END)"


def level(raw: str) -> str:
    s = f"upper({strip(raw)})"
    parts = [f"WHEN {blank(raw)} THEN {q(P.DEFAULT_LEVEL)}"]
    for n in P.LEVEL_SUBSTRING_ORDER:
        parts.append(f"WHEN contains({s}, {q(n)}) THEN {q(P.LEVEL_PREFIX + n)}")
    return f"(CASE {' '.join(parts)} ELSE {s} END)"


def level_strict(raw: str) -> str:
    s = f"upper({strip(raw)})"
    toks = f"list_filter(regexp_extract_all({s}, '\\p{{L}}+'), lambda t: t IN {in_list(P.LEVEL_NUMERALS)})"
    return (
        f"(CASE WHEN {blank(raw)} THEN {q(P.DEFAULT_LEVEL)} "
        f"WHEN len({toks}) > 0 THEN {q(P.LEVEL_PREFIX)} || {toks}[-1] ELSE {s} END)"
    )


def blank_cell(x: str) -> str:
    return f"(CASE WHEN {blank(x)} OR {x} IN {in_list(P.BLANK_CELL_TOKENS)} THEN 'nan' ELSE {x} END)"


# Common table expressions: elements, manifest, chosen batch, fact and roster.
LANDING_CTES = f"""
elements AS (
  SELECT DISTINCT page_id, position, id, identificacao.lotacao AS lotacao,
         identificacao.cargo AS cargo, requerimento.nivel_rsc_pretendido AS nivel
  FROM raw_records
),
page_counts AS (
  SELECT page_id, count(*) AS n FROM (SELECT DISTINCT page_id, position FROM raw_records) GROUP BY page_id
),
batch_stats AS (
  SELECT p.snapshot_id, count(*) AS pages_fetched, coalesce(sum(pc.n), 0) AS total_count,
         min({{'page_no': p.page_no, 'dc': p.declared_count}}) FILTER (WHERE p.declared_count IS NOT NULL) AS first_dc
  FROM api_pages p LEFT JOIN page_counts pc USING (page_id)
  GROUP BY p.snapshot_id
),
manifest AS (
  SELECT s.snapshot_id, s.collected_at, s.source_endpoint,
         CAST(coalesce(b.total_count, 0) AS BIGINT) AS total_count,
         CAST(coalesce(b.pages_fetched, 0) AS BIGINT) AS pages_fetched,
         b.first_dc.dc AS declared_count,
         (b.first_dc.dc IS NULL OR b.first_dc.dc = coalesce(b.total_count, 0)) AS complete,
         coalesce(b.total_count, 0) > 0 AS non_empty,
         (b.first_dc.dc IS NULL OR b.first_dc.dc = coalesce(b.total_count, 0)) AND coalesce(b.total_count, 0) > 0 AS accepted,
         s.file_name, s.landed_at
  FROM snapshots s LEFT JOIN batch_stats b USING (snapshot_id)
),
ranked AS (
  SELECT *, CASE WHEN file_name = {q(P.LATEST_FILE_NAME)} THEN 1
                 WHEN starts_with(file_name, 'raw_') AND ends_with(file_name, '.json') THEN 2
                 WHEN ends_with(file_name, '.json') THEN 3 END AS priority
  FROM manifest WHERE accepted
),
chosen AS (
  SELECT snapshot_id, file_name, landed_at, collected_at, CAST(priority AS INTEGER) AS priority
  FROM ranked WHERE priority IS NOT NULL
  ORDER BY priority, landed_at DESC, snapshot_id DESC LIMIT 1
)"""

FACT_CTES = (
    LANDING_CTES
    + f""",
batch AS (
  SELECT e.* FROM elements e JOIN api_pages p USING (page_id)
  WHERE p.snapshot_id = (SELECT snapshot_id FROM chosen)
),
fact0 AS (
  SELECT {unit_code('lotacao')} AS campus, {job_title('cargo')} AS cargo,
         {job_grade('cargo')} AS classe_cargo, {level('nivel')} AS nivel_pretendido
  FROM batch
),
fact AS (
  SELECT campus, {unit_type('campus')} AS tipo_campus, cargo, classe_cargo, nivel_pretendido,
         nivel_pretendido AS nivel_reconhecido, 'Deferido' AS status
  FROM fact0
),
fact_n AS (SELECT count(*) AS n FROM fact)"""
)

ROSTER_CTES = f"""
roster0 AS (
  SELECT id_anonimo, {blank_cell('campus')} AS campus_raw, {blank_cell('cargo')} AS cargo_raw FROM staff_roster
),
roster1 AS (
  SELECT id_anonimo, {unit_code('campus_raw')} AS campus, {job_title('cargo_raw')} AS cargo,
         {job_grade('cargo_raw')} AS classe_cargo FROM roster0
),
roster AS (
  SELECT id_anonimo, campus, {unit_type('campus')} AS tipo_campus, cargo, classe_cargo FROM roster1
),
roster_n AS (SELECT count(*) AS n FROM roster)"""

ALL_CTES = FACT_CTES + "," + ROSTER_CTES


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"
