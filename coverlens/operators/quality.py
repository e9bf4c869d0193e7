"""Data-quality checks.  Each returns rows of (check, target, observed, expected, passed).

Every failing check is reported, not only the first, and only the verdict
needs to reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens import profile as P
from coverlens.sources.published import FACT, INSTITUTION, JOB_LEVELS, OUTPUTS, SUMMARY, TABULAR, UNITS, PublishedSet, is_unreadable


def union_all(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def completeness(stats: DataFrame) -> DataFrame:
    """Per batch with pages: records collected against the declared count (none declared passes)."""
    return stats.select(
        F.lit("complete").alias("check"),
        "snapshot_id",
        F.col("total_count").alias("observed"),
        F.col("declared_count").alias("expected"),
        (F.col("declared_count").isNull() | (F.col("declared_count") == F.col("total_count"))).alias("passed"),
    )


def not_empty(manifest: DataFrame) -> DataFrame:
    """Per batch: a batch without records fails, so earlier published data survives."""
    return manifest.select(
        F.lit("not_empty").alias("check"),
        "snapshot_id",
        F.col("total_count").alias("observed"),
        (F.col("total_count") > 0).alias("passed"),
    )


STATS_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("bad_rates", T.LongType()),
    T.StructField("meta_total", T.LongType()),
])


def published_stats(
    spark: SparkSession, pub: PublishedSet, rate_col: str = "taxa_deferimento", lo=0, hi=100
) -> DataFrame:
    """One row per output with everything the blocking checks need, from one pass over each output.

    Rows, the sum of ``total_processos``, rates outside ``lo..hi`` and the
    summary's headline total are aggregated together, one output at a time,
    so an output that cannot be read counts as absent instead of failing the
    run.  The five rows of figures are all that reach the driver.
    """
    rows = []
    for name in OUTPUTS:
        df = pub.get(name)
        if df is None:
            rows.append((name, False, 0, None, 0, None))
            continue
        total = F.sum("total_processos").cast("long") if "total_processos" in df.columns else F.lit(None).cast("long")
        if rate_col in df.columns:
            c = F.col(rate_col).cast("double")
            bad = F.count_if(c.isNotNull() & ~c.between(lo, hi)).cast("long")
        else:
            bad = F.lit(0).cast("long")
        meta = (
            F.max(F.col("meta.total_geral_avaliados")).cast("long")
            if name == SUMMARY and "meta" in df.columns
            else F.lit(None).cast("long")
        )
        try:
            r = df.agg(
                F.count("*").cast("long").alias("rows"), total.alias("total"), bad.alias("bad_rates"),
                meta.alias("meta_total"),
            ).first()
            rows.append((name, True, r["rows"], r["total"], r["bad_rates"], r["meta_total"]))
        except Exception as e:
            if not is_unreadable(e):
                raise
            rows.append((name, False, 0, None, 0, None))
    return spark.createDataFrame(rows, STATS_SCHEMA)


def outputs_present(spark: SparkSession, pub: PublishedSet, stats: DataFrame | None = None) -> DataFrame:
    """Each expected output must exist and have rows; a missing one is a failed row."""
    stats = stats if stats is not None else published_stats(spark, pub)
    return stats.select(
        F.lit("present").alias("check"), "target", F.col("rows").alias("observed"),
        F.lit(None).cast("long").alias("expected"), (F.col("rows") > 0).alias("passed"),
    )


def no_pii_columns(spark: SparkSession, columns_by_table: dict, terms=P.PII_TERMS) -> DataFrame:
    """Per table: columns whose lower-cased name contains a personal-data term; values are not inspected."""
    rows = [(t, c) for t, cols in columns_by_table.items() for c in (cols or [])]
    names = spark.createDataFrame(rows, "target string, col string")
    term_arr = F.array(*[F.lit(t) for t in terms])
    flagged = names.select(
        "target", F.exists(term_arr, lambda t: F.lower(F.col("col")).contains(t)).alias("bad")
    )
    per = flagged.groupBy("target").agg(F.count_if("bad").alias("observed"))
    domain = spark.createDataFrame([(t,) for t in columns_by_table], "target string")
    out = domain.join(per, "target", "left")
    obs = F.coalesce(F.col("observed"), F.lit(0)).cast("long")
    return out.select(
        F.lit("no_pii").alias("check"), "target", obs.alias("observed"),
        F.lit(None).cast("long").alias("expected"), (obs == 0).alias("passed"),
    )


def _with_fact_rows(stats: DataFrame) -> DataFrame:
    """The statistics rows with the fact's row count alongside (a window over the five output rows)."""
    from pyspark.sql import Window

    fact_rows = F.max(F.when(F.col("target") == F.lit(FACT), F.col("rows"))).over(Window.partitionBy())
    return stats.withColumn("expected", fact_rows.cast("long"))


def totals_match(spark: SparkSession, pub: PublishedSet, stats: DataFrame | None = None) -> DataFrame:
    """Each aggregate's ``total_processos`` must add up to the fact's row count, counted from the fact."""
    stats = stats if stats is not None else published_stats(spark, pub)
    j = _with_fact_rows(stats).where(F.col("target").isin(UNITS, JOB_LEVELS, INSTITUTION))
    observed = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    return j.select(
        F.lit("totals").alias("check"), "target", observed.alias("observed"), "expected",
        F.coalesce(observed == F.col("expected"), F.lit(False)).alias("passed"),
    )


def rate_range(spark: SparkSession, pub: PublishedSet, stats: DataFrame | None = None) -> DataFrame:
    """Rows of each table whose approval rate is present and outside 0..100; an absent column passes."""
    stats = stats if stats is not None else published_stats(spark, pub)
    return stats.where(F.col("target").isin(*TABULAR)).select(
        F.lit("rate_range").alias("check"), "target", F.col("bad_rates").alias("observed"),
        F.lit(None).cast("long").alias("expected"), (F.col("bad_rates") == 0).alias("passed"),
    )


def summary_total(spark: SparkSession, pub: PublishedSet, stats: DataFrame | None = None) -> DataFrame:
    """The summary's headline total must equal the fact's row count; a missing value fails."""
    stats = stats if stats is not None else published_stats(spark, pub)
    j = _with_fact_rows(stats).where(F.col("target") == F.lit(SUMMARY))
    observed = F.col("meta_total").cast("long")
    return j.select(
        F.lit("summary_total").alias("check"), F.lit(None).cast("string").alias("target"),
        observed.alias("observed"), "expected",
        (observed.isNotNull() & F.coalesce(observed == F.col("expected"), F.lit(False))).alias("passed"),
    )


def verdict(checks: DataFrame) -> DataFrame:
    """Every check row with the overall verdict: APROVADO only when all rows passed."""
    from pyspark.sql import Window

    all_ok = F.min(F.col("passed").cast("int")).over(Window.partitionBy())
    return checks.withColumn(
        "verdict", F.when(all_ok == 1, F.lit(P.VERDICT_PASS)).otherwise(F.lit(P.VERDICT_FAIL))
    )


def validate(spark: SparkSession, pub: PublishedSet, terms=P.PII_TERMS) -> DataFrame:
    """All blocking checks over a published set, with the verdict on every row."""
    stats = published_stats(spark, pub)
    checks = union_all([
        outputs_present(spark, pub, stats),
        no_pii_columns(spark, {n: pub.headers.get(n) or [] for n in TABULAR}, terms),
        totals_match(spark, pub, stats),
        rate_range(spark, pub, stats),
        summary_total(spark, pub, stats),
    ])
    return verdict(checks)


def small_cells(units: DataFrame, job_levels: DataFrame, k: int = P.SMALL_CELL_K) -> DataFrame:
    """Advisory: aggregate cells with fewer than ``k`` applications, unless labelled as grouped."""
    def flag(df, target, label, grp):
        lab = F.col(label)
        exempt = lab.contains("Outros") | F.lower(lab).contains("agrupados")
        return df.where((F.col("total_processos") < k) & ~F.coalesce(exempt, F.lit(False))).select(
            F.lit(target).alias("target"), lab.alias("label"), grp.alias("grp"),
            F.col("total_processos").cast("long").alias("n"),
        )

    job_grp = F.concat_ws("|", "classe_cargo", "nivel_pretendido", "nivel_reconhecido")
    return flag(units, UNITS, "campus", F.col("tipo_campus")).unionByName(
        flag(job_levels, JOB_LEVELS, "cargo", job_grp)
    )


PRIVATE_FIELDS = [
    "id", "identificacao.nome", "identificacao.siape", "identificacao.email", "processo_anterior_id",
    "memorial.introducao", "memorial.requisitos", "conclusao.texto", "conclusao.resumo",
]


def private_values(records_private: DataFrame, max_length: int | None = None) -> DataFrame:
    """Every distinct non-empty private value of some records (up to ``max_length`` characters)."""
    scalars = records_private.select(F.explode(F.array(*[F.col(c).cast("string") for c in PRIVATE_FIELDS])).alias("value"))
    docs = records_private.select(F.explode(F.col("documentos.descricao")).alias("value"))
    vals = scalars.unionByName(docs).where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    if max_length is not None:
        vals = vals.where(F.length("value") <= F.lit(max_length))
    return vals.distinct()


def private_value_leaks(spark: SparkSession, pub: PublishedSet, records_private: DataFrame) -> DataFrame:
    """Per string column of each published table: cells exactly equal to a private value.

    Each table is unpivoted once into (column, value) cells and semi-joined to
    the private values on equality, a shuffle join on the value.  A private
    value longer than the longest published cell cannot equal any cell, so
    long free texts are dropped before the shuffle.
    """
    string_cols = {}
    cells = None
    for name in TABULAR:
        df = pub.get(name)
        if df is None:
            continue
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        string_cols[name] = cols
        if not cols:
            continue
        part = df.select(*cols).unpivot([], cols, "col", "value").select(F.lit(name).alias("target"), "col", "value")
        cells = part if cells is None else cells.unionByName(part)
    domain = spark.createDataFrame([(t, c) for t, cs in string_cols.items() for c in cs], "target string, col string")
    if cells is not None:
        longest = cells.agg(F.max(F.length("value"))).first()[0] or 0
        candidates = private_values(records_private, max_length=longest)
        hits = cells.join(candidates, "value", "left_semi").groupBy("target", "col").agg(
            F.count("*").alias("observed")
        )
        domain = domain.join(hits, ["target", "col"], "left")
    else:
        domain = domain.withColumn("observed", F.lit(0))
    obs = F.coalesce(F.col("observed"), F.lit(0)).cast("long")
    return domain.select(
        F.lit("no_private_values").alias("check"), "target", "col", obs.alias("observed"), (obs == 0).alias("passed")
    )
