"""Coverage aggregates: counts by unit, job, grade and level, compared with the roster.

Every operator here works on the count tables of ``operators.fact``
(``fact_counts`` and ``roster_counts``), never on raw rows, so the joins run
between aggregates whose size is the number of units or jobs.  Whole-fact
totals arrive as plain numbers computed once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.functions.rates import pct

UNIT_KEYS = ["campus", "tipo_campus"]
JOB_KEYS = ["cargo", "classe_cargo"]
JOB_LEVEL_KEYS = ["cargo", "classe_cargo", "nivel_pretendido", "nivel_reconhecido"]


def count_by(counts: DataFrame, keys, name: str) -> DataFrame:
    """Sum a count table's ``n`` by some of its keys."""
    return counts.groupBy(*keys).agg(F.sum("n").cast("long").alias(name))


def rank_order(col: str, keys) -> list:
    """Sort order of a ranked aggregate: largest count first, ties by key ascending."""
    return [F.col(col).desc(), *[F.col(k).asc() for k in keys]]


def unit_order() -> list:
    return rank_order("total_processos", UNIT_KEYS)


def job_level_order() -> list:
    return rank_order("total_processos", JOB_LEVEL_KEYS)


def _coverage(fc: DataFrame, rc: DataFrame, keys, count_name: str, fact_rows: int) -> DataFrame:
    f = count_by(fc, keys, count_name)
    r = count_by(rc, keys, "total_ativos")
    j = f.join(r, keys, "full")
    n = F.coalesce(F.col(count_name), F.lit(0)).cast("long")
    a = F.coalesce(F.col("total_ativos"), F.lit(0)).cast("long")
    return j.select(
        *keys,
        a.alias("total_ativos"),
        n.alias(count_name),
        pct(n, a).alias("taxa_adesao_pct"),
        pct(n, F.lit(fact_rows)).alias("participacao_pct"),
    )


def unit_coverage(fc: DataFrame, rc: DataFrame, fact_rows: int) -> DataFrame:
    """Per (unit, type) in the fact or the roster: staff, applications, uptake, share and total.

    A full outer join of the two unit aggregates; a side that is missing counts 0.
    """
    df = _coverage(fc, rc, UNIT_KEYS, "total_processos", fact_rows)
    return df.withColumn("total", F.col("total_processos"))


def unit_coverage_without_roster(fc: DataFrame, fact_rows: int) -> DataFrame:
    """Unit applications and share when no roster is available."""
    f = count_by(fc, UNIT_KEYS, "total_processos")
    df = f.select(
        *UNIT_KEYS,
        "total_processos",
        pct("total_processos", F.lit(fact_rows)).alias("participacao_pct"),
        F.col("total_processos").alias("total"),
    )
    return df


def job_coverage(fc: DataFrame, rc: DataFrame, fact_rows: int) -> DataFrame:
    """Per (job, grade) in the fact or the roster: staff, applications, uptake and share."""
    return _coverage(fc, rc, JOB_KEYS, "total_avaliados", fact_rows)


def job_totals_without_roster(fc: DataFrame) -> DataFrame:
    """Applications per (job, grade) when no roster is available."""
    return count_by(fc, JOB_KEYS, "total")


def job_level_counts(fc: DataFrame) -> DataFrame:
    """Applications per job, grade, level requested and level granted."""
    return count_by(fc, JOB_LEVEL_KEYS, "total_processos")


def institution_totals(
    fc: DataFrame, fact_rows: int, roster_rows: int, default_population: int = P.DEFAULT_POPULATION
) -> DataFrame:
    """One row: applications, roster size, coverage, remaining potential, units and jobs in the fact.

    A global aggregate, so the row exists even for an empty fact.
    """
    population = roster_rows if roster_rows > 0 else default_population
    tp, ta = F.lit(fact_rows).cast("long"), F.lit(population).cast("long")
    return fc.agg(
        F.count_distinct("campus").alias("total_campi"), F.count_distinct("cargo").alias("total_cargos")
    ).select(
        tp.alias("total_processos"),
        ta.alias("total_tae_ativos"),
        pct(tp, ta).alias("taxa_cobertura_global_pct"),
        F.greatest(ta - tp, F.lit(0)).cast("long").alias("saldo_potencial_restante"),
        F.col("total_campi").cast("long"),
        F.col("total_cargos").cast("long"),
    )


def grade_coverage(fc: DataFrame, rc: DataFrame | None, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Roster size, applications and uptake for exactly the grades C, D and E."""
    grades = list(prof.grades)
    domain = fc.sparkSession.range(1).select(F.explode(F.array(*[F.lit(g) for g in grades])).alias("classe_cargo"))
    f = count_by(fc.where(F.col("classe_cargo").isin(*grades)), ["classe_cargo"], "total_avaliados")
    out = domain.join(f, "classe_cargo", "left")
    if rc is not None:
        r = count_by(rc.where(F.col("classe_cargo").isin(*grades)), ["classe_cargo"], "total_ativos")
        out = out.join(r, "classe_cargo", "left")
    else:
        out = out.withColumn("total_ativos", F.lit(None).cast("long"))
    v = F.coalesce(F.col("total_avaliados"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("total_ativos"), F.lit(0)).cast("long")
    return out.select(
        "classe_cargo", a.alias("total_ativos"), v.alias("total_avaliados"), pct(v, a).alias("taxa_adesao_pct")
    )


DISTRIBUTION_DIMS = ["nivel_pretendido", "tipo_campus", "classe_cargo"]


def distributions(fc: DataFrame, dims=DISTRIBUTION_DIMS) -> DataFrame:
    """Value counts of several dimensions in one pass: (dimension, value, n)."""
    long = fc.select("n", *dims).unpivot(["n"], list(dims), "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.sum("n").cast("long").alias("n"))


def unit_level_counts(fc: DataFrame) -> DataFrame:
    """Applications by unit and requested level, for the pairs that occur."""
    return fc.groupBy("campus", "nivel_pretendido").agg(F.sum("n").cast("long").alias("n"))


#: Levels that one row of the crosstab's grid holds, on average, before it is unfolded.
LEVELS_PER_CHUNK = 1000


def unit_level_crosstab(fc: DataFrame) -> DataFrame:
    """Unit-by-level counts in long form over every unit and level seen in the fact, zero-filled.

    A level that matches no rule keeps its own text, so there may be many.  They stay in the
    cluster: the levels are dealt over chunks, each unit is paired with every chunk, and the counts are
    joined to the unfolded pairs.
    """
    counts = unit_level_counts(fc)
    levels = fc.select("nivel_pretendido").where("nivel_pretendido is not null").distinct()
    chunks = levels.count() // LEVELS_PER_CHUNK + 1
    chunk = F.pmod(F.xxhash64("nivel_pretendido"), F.lit(chunks)).cast("int").alias("chunk")
    dealt = levels.groupBy(chunk).agg(F.collect_list("nivel_pretendido").alias("levels"))
    units = fc.select("campus").distinct().select("campus", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    grid = units.join(dealt, "chunk").select("campus", F.explode("levels").alias("nivel_pretendido"))
    return grid.join(counts, ["campus", "nivel_pretendido"], "left").select(
        "campus", "nivel_pretendido", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def unit_grade_coverage(fc: DataFrame, rc: DataFrame) -> DataFrame:
    """Per (unit, type, grade) in the fact or the roster: staff, applications and uptake."""
    keys = [*UNIT_KEYS, "classe_cargo"]
    f = count_by(fc, keys, "total_processos")
    r = count_by(rc, keys, "total_ativos")
    j = f.join(r, keys, "full")
    n = F.coalesce(F.col("total_processos"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("total_ativos"), F.lit(0)).cast("long")
    return j.select(*keys, a.alias("total_ativos"), n.alias("total_processos"), pct(n, a).alias("taxa_adesao_pct"))
