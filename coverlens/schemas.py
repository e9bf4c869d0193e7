"""Declared schemas of the inputs and the published outputs.

Reading with a declared schema keeps private fields out of the scan (nested
column pruning) and out of every plan that follows.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SNAPSHOTS = struct(
    ("snapshot_id", L), ("source_endpoint", S), ("collected_at", TS), ("file_name", S), ("landed_at", TS)
)

API_PAGES = struct(
    ("page_id", L), ("snapshot_id", L), ("page_no", I), ("fetched_at", TS),
    ("declared_count", L), ("next_url", S), ("body_kind", S),
)

# Only the public fields of a landed record.
RAW_RECORDS_PUBLIC = struct(
    ("page_id", L),
    ("position", I),
    ("id", S),
    ("identificacao", struct(("lotacao", S), ("cargo", S))),
    ("requerimento", struct(("nivel_rsc_pretendido", S))),
)

# The private fields as well, read only by the leak check.
RAW_RECORDS_FULL = struct(
    ("page_id", L),
    ("position", I),
    ("id", S),
    ("identificacao", struct(("nome", S), ("siape", S), ("email", S), ("lotacao", S), ("cargo", S))),
    ("requerimento", struct(("nivel_rsc_pretendido", S), ("protocolo", S))),
    ("processo_anterior_id", S),
    ("memorial", struct(("introducao", S), ("requisitos", S))),
    ("conclusao", struct(("texto", S), ("resumo", S))),
    ("documentos", T.ArrayType(struct(("tipo", S), ("descricao", S)))),
)

STAFF_ROSTER = struct(("id_anonimo", L), ("cargo", S), ("campus", S))

VIEW_REQUESTS = struct(
    ("request_id", L), ("requested_at", TS), ("tab", S), ("unit_type", S), ("unit", S),
    ("search", S), ("sort_column", S), ("sort_direction", S),
)

UNIT_TYPES = struct(("position", L), ("campus", S), ("tipo_campus", S))

# Published tables.
FACT = struct(
    ("id_anonimo", S), ("campus", S), ("tipo_campus", S), ("cargo", S), ("classe_cargo", S),
    ("nivel_pretendido", S), ("nivel_reconhecido", S), ("status", S),
)

UNIT_COVERAGE = struct(
    ("campus", S), ("tipo_campus", S), ("total_ativos", L), ("total_processos", L),
    ("taxa_adesao_pct", D), ("participacao_pct", D), ("total", L),
)

UNIT_COVERAGE_NO_ROSTER = struct(
    ("campus", S), ("tipo_campus", S), ("total_processos", L), ("participacao_pct", D), ("total", L)
)

JOB_LEVEL_COUNTS = struct(
    ("cargo", S), ("classe_cargo", S), ("nivel_pretendido", S), ("nivel_reconhecido", S), ("total_processos", L)
)

INSTITUTION_TOTALS = struct(
    ("total_processos", L), ("total_tae_ativos", L), ("taxa_cobertura_global_pct", D),
    ("saldo_potencial_restante", L), ("total_campi", L), ("total_cargos", L),
)

JOB_COVERAGE = struct(
    ("cargo", S), ("classe_cargo", S), ("total_ativos", L), ("total_avaliados", L),
    ("taxa_adesao_pct", D), ("participacao_pct", D),
)

JOB_TOTALS_NO_ROSTER = struct(("cargo", S), ("classe_cargo", S), ("total", L))

SUMMARY_META = struct(
    ("gerado_em", S), ("coletado_em", S), ("total_geral_avaliados", L), ("total_tae_ativos", L),
    ("taxa_cobertura_global_pct", D), ("saldo_potencial_restante", L), ("total_campi_atendidos", L),
    ("total_cargos_atendidos", L), ("total_cargos_existentes", L),
)

GRADE_FIGURES = struct(("total_ativos", L), ("total_avaliados", L), ("taxa_adesao_pct", D))

# Job rows of the summary hold either the roster figures or only a total.
SUMMARY_JOB_ROW = struct(
    ("cargo", S), ("classe_cargo", S), ("total_ativos", L), ("total_avaliados", L),
    ("taxa_adesao_pct", D), ("participacao_pct", D), ("total", L),
)

SUMMARY = T.StructType([
    T.StructField("meta", SUMMARY_META, True),
    T.StructField("adesao_classes", T.MapType(S, GRADE_FIGURES), True),
    T.StructField("distribuicao_niveis", T.MapType(S, L), True),
    T.StructField("distribuicao_tipo_campus", T.MapType(S, L), True),
    T.StructField("distribuicao_classes", T.MapType(S, L), True),
    T.StructField("ranking_campi", T.ArrayType(UNIT_COVERAGE), True),
    T.StructField("campus_niveis", T.ArrayType(struct(("campus", S), ("niveis", T.MapType(S, L)))), True),
    T.StructField("top_cargos", T.ArrayType(SUMMARY_JOB_ROW), True),
    T.StructField("serie_institucional", T.ArrayType(INSTITUTION_TOTALS), True),
])
