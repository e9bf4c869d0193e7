"""The published summary: one document nesting the headline figures and the small aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens import schemas

VALUE_ROWS = "array<struct<section:string,pos:bigint,entry:string,field:string,text:string,number:double>>"


def _sorted_rows(df: DataFrame, row_cols, key) -> F.Column:
    """All rows of a small aggregate as an array of structs, in the given key order."""
    entry = F.struct(F.struct(*key).alias("k"), F.struct(*row_cols).alias("r"))
    ordered = F.array_sort(
        F.collect_list(entry),
        lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0),
    )
    return F.transform(ordered, lambda x: x["r"])


def _conform(df: DataFrame, schema, by=()) -> DataFrame:
    """Select a schema's columns (after those of ``by``), typing absent ones as nulls."""
    cols = [F.col(c) for c in by]
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _value_map(dists: DataFrame, dimension: str, name: str, by) -> DataFrame:
    d = dists.where(F.col("dimension") == F.lit(dimension))
    return d.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias(name))


def summary_document(
    units: DataFrame,
    jobs: DataFrame,
    institution: DataFrame,
    grades: DataFrame,
    dists: DataFrame,
    unit_levels: DataFrame,
    generated_at: str,
    collected_at,
    job_source: DataFrame,
    by=(),
) -> DataFrame:
    """A one-row document: ``meta``, four maps and four lists, built from small aggregates.

    Each part is a one-row global aggregate; the parts are stacked with a union
    and folded into one row, so no join is needed to put them side by side.
    ``job_source`` is the count table whose distinct jobs are the jobs existing.
    With ``by``, columns that all tables have, there is one such row for each of their values.
    """
    u = _conform(units, schemas.UNIT_COVERAGE, by)
    j = _conform(jobs, schemas.SUMMARY_JOB_ROW, by)
    unit_row, job_row = ([f.name for f in schema.fields] for schema in (schemas.UNIT_COVERAGE, schemas.SUMMARY_JOB_ROW))
    count_j = F.coalesce(F.col("total_avaliados"), F.col("total"))
    meta = summary_meta_frame(institution, job_source, generated_at, collected_at, by)
    per_unit = unit_levels.groupBy(*by, "campus").agg(
        F.map_from_entries(F.collect_list(F.struct("nivel_pretendido", "n"))).alias("niveis")
    )
    parts = [
        meta,
        grades.groupBy(*by).agg(
            F.map_from_entries(
                F.collect_list(
                    F.struct("classe_cargo", F.struct("total_ativos", "total_avaliados", "taxa_adesao_pct"))
                )
            ).alias("adesao_classes")
        ),
        _value_map(dists, "nivel_pretendido", "distribuicao_niveis", by),
        _value_map(dists, "tipo_campus", "distribuicao_tipo_campus", by),
        _value_map(dists, "classe_cargo", "distribuicao_classes", by),
        u.groupBy(*by).agg(
            _sorted_rows(u, unit_row, [-F.col("total_processos"), F.col("campus"), F.col("tipo_campus")]).alias(
                "ranking_campi"
            )
        ),
        per_unit.groupBy(*by).agg(_sorted_rows(per_unit, ["campus", "niveis"], [F.col("campus")]).alias("campus_niveis")),
        j.select(*j.columns, count_j.alias("_n")).groupBy(*by).agg(
            _sorted_rows(j, job_row, [-F.col("_n"), F.col("cargo"), F.col("classe_cargo")]).alias("top_cargos")
        ),
        institution.groupBy(*by).agg(
            F.collect_list(F.struct(*[f.name for f in schemas.INSTITUTION_TOTALS.fields])).alias("serie_institucional")
        ),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [f.name for f in schemas.SUMMARY.fields]
    folded = stacked.groupBy(*by).agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    # Every unit has a count for every level that occurs anywhere.
    levels = F.map_keys("distribuicao_niveis")
    folded = folded.withColumn("campus_niveis", F.transform("campus_niveis", lambda u: F.struct(
        u["campus"].alias("campus"),
        F.map_from_arrays(levels, F.transform(levels, lambda v: F.coalesce(u["niveis"][v], F.lit(0)))).alias("niveis"),
    )))
    return folded.select(*by, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SUMMARY.fields])


def summary_meta_frame(institution: DataFrame, job_source: DataFrame, generated_at: str, collected_at, by=()) -> DataFrame:
    """The one-row ``meta`` struct: run and data times, institution totals and jobs existing.

    ``collected_at`` is a text, or a column of ``institution`` where there is a row for each value of ``by``.

    The institution row and the distinct-job count are both one-row
    aggregates; they are stacked and folded rather than joined.
    """
    jobs_existing = job_source.groupBy(*by).agg(F.count_distinct("cargo").cast("long").alias("total_cargos_existentes"))
    both = institution.unionByName(jobs_existing, allowMissingColumns=True)
    row = both.groupBy(*by).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in [*institution.columns, "total_cargos_existentes"] if c not in by]
    )
    return row.select(
        *by,
        F.struct(
            F.lit(generated_at).alias("gerado_em"),
            (F.lit(collected_at) if collected_at is None or isinstance(collected_at, str) else collected_at).alias("coletado_em"),
            F.col("total_processos").alias("total_geral_avaliados"),
            "total_tae_ativos",
            "taxa_cobertura_global_pct",
            "saldo_potencial_restante",
            F.col("total_campi").alias("total_campi_atendidos"),
            F.col("total_cargos").alias("total_cargos_atendidos"),
            F.coalesce(F.col("total_cargos_existentes"), F.lit(0)).cast("long").alias("total_cargos_existentes"),
        ).alias("meta")
    )


def _value_rows(value, kind: T.DataType, section: str, pos, entry) -> F.Column:
    """The single values of a struct or map as an array of (section, pos, entry, field, text, number)."""

    def row(field, v, text: bool) -> F.Column:
        return F.struct(
            F.lit(section).alias("section"), pos.cast("long").alias("pos"), entry.alias("entry"), field.alias("field"),
            (v if text else F.lit(None)).cast("string").alias("text"), (F.lit(None) if text else v).cast("double").alias("number"),
        )

    if isinstance(kind, T.MapType):
        return F.transform(F.map_entries(value), lambda e: row(e["key"], e["value"], isinstance(kind.valueType, T.StringType)))
    plain = [f for f in kind.fields if not isinstance(f.dataType, T.MapType)]
    rows = F.array(*[row(F.lit(f.name), value[f.name], isinstance(f.dataType, T.StringType)) for f in plain])
    nested = [_value_rows(value[f.name], f.dataType, section, pos, entry) for f in kind.fields if f not in plain]
    return F.concat(rows, *nested)


def _section_rows(f: T.StructField) -> F.Column:
    """The single values of one top-level part of the document."""
    value, kind = F.col(f.name), f.dataType
    if isinstance(kind, T.ArrayType):
        return F.flatten(F.transform(value, lambda v, i: _value_rows(v, kind.elementType, f.name, i + 1, F.lit(""))))
    if isinstance(kind, T.MapType) and isinstance(kind.valueType, T.StructType):
        return F.flatten(F.transform(F.map_entries(value), lambda e: _value_rows(e["value"], kind.valueType, f.name, F.lit(0), e["key"])))
    return _value_rows(value, kind, f.name, F.lit(0), F.lit(""))


def document_values(doc: DataFrame) -> DataFrame:
    """Every single value of a summary document: section, place in its list (else 0), entry, field, and text or number.

    ``entry`` is the grade for the figures by grade and empty elsewhere.  Values that the document leaves out have no
    row, nor have the two times in ``meta``, which differ from run to run.
    """
    rows = F.concat(*[F.coalesce(_section_rows(f), F.array().cast(VALUE_ROWS)) for f in schemas.SUMMARY.fields])
    times = (F.col("section") == "meta") & F.col("field").isin("gerado_em", "coletado_em")
    return doc.select(F.inline(rows)).where(~times & (F.col("text").isNotNull() | F.col("number").isNotNull()))
