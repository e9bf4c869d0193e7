"""Operators over the whole landed history: every batch, not only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.functions import labels
from coverlens.functions.rates import pct
from coverlens.operators.coverage import UNIT_KEYS
from coverlens.sources import landing


def duplicate_ids(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Ids found at two or more elements of one batch (exact copies of an element do not count)."""
    el = landing.element_rows(pages, records)
    ids = el.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    return ids.groupBy("snapshot_id", "id").agg(F.count("*").alias("n")).where(F.col("n") >= 2)


def accepted_batches(manifest: DataFrame) -> DataFrame:
    return manifest.where(F.col("accepted")).select("snapshot_id", "collected_at")


def against_roster(manifest: DataFrame, counts: DataFrame, roster: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Staff, applications, uptake and share by ``keys`` for every accepted batch, all against one roster.

    ``counts`` holds each batch's records by published labels in ``n``, ``roster`` the roster's.  The roster's groups
    are repeated for each accepted batch, then matched to the batch's own with a full outer equi-join.
    """
    acc = accepted_batches(manifest)
    fc = counts.groupBy("snapshot_id", *keys).agg(F.sum("n").alias(name))
    batch_n = fc.groupBy("snapshot_id").agg(F.sum(name).alias("batch_n"))
    ids = F.array(*[F.lit(r[0]) for r in acc.select("snapshot_id").orderBy("snapshot_id").collect()]).cast("array<bigint>")
    staff = roster.groupBy(*keys).agg(F.sum("n").alias("total_ativos"))
    rc = staff.select(F.explode(ids).alias("snapshot_id"), *keys, "total_ativos")
    j = fc.join(rc, ["snapshot_id", *keys], "full").join(batch_n, "snapshot_id", "left").join(acc, "snapshot_id", "left")
    n = F.coalesce(F.col(name), F.lit(0)).cast("long")
    a = F.coalesce(F.col("total_ativos"), F.lit(0)).cast("long")
    return j.select(
        "snapshot_id", "collected_at", *keys, a.alias("total_ativos"), n.alias(name),
        pct(n, a).alias("taxa_adesao_pct"),
        pct(n, F.coalesce(F.col("batch_n"), F.lit(0))).alias("participacao_pct"),
    )


def coverage_history(manifest: DataFrame, counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Unit coverage of every accepted batch against one roster."""
    return against_roster(manifest, counts, roster, UNIT_KEYS, "total_processos")


def institution_history(
    manifest: DataFrame, counts: DataFrame, roster_rows: int, prof: P.Profile = P.DEFAULT_PROFILE
) -> DataFrame:
    """Institution-wide totals of every accepted batch against one roster size."""
    per = counts.groupBy("snapshot_id").agg(
        F.sum("n").alias("total_processos"),
        F.count_distinct("campus").alias("total_campi"),
        F.count_distinct("cargo").alias("total_cargos"),
    )
    population = roster_rows if roster_rows > 0 else prof.default_population
    j = accepted_batches(manifest).join(per, "snapshot_id", "left")
    tp = F.coalesce(F.col("total_processos"), F.lit(0)).cast("long")
    ta = F.lit(population).cast("long")
    return j.select(
        "snapshot_id", "collected_at", tp.alias("total_processos"), ta.alias("total_tae_ativos"),
        pct(tp, ta).alias("taxa_cobertura_global_pct"),
        F.greatest(ta - tp, F.lit(0)).cast("long").alias("saldo_potencial_restante"),
        F.coalesce(F.col("total_campi"), F.lit(0)).cast("long").alias("total_campi"),
        F.coalesce(F.col("total_cargos"), F.lit(0)).cast("long").alias("total_cargos"),
    )


def new_applications(manifest: DataFrame, elements: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Per accepted batch and unit: ids new since the previous accepted batch, and ids gone.

    Batches are ordered by collection time (null times left out), ties by id;
    the previous batch comes from a window over the manifest, one row per batch.
    The set differences are anti-joins on (batch, id).  ``elements`` holds the records of the accepted batches.
    """
    acc = manifest.where(F.col("accepted") & F.col("collected_at").isNotNull()).select("snapshot_id", "collected_at")
    order = Window.orderBy("collected_at", "snapshot_id")
    pairs = acc.select("snapshot_id", F.lag("snapshot_id").over(order).alias("prev_id"))
    el = elements.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    ids = el.select("snapshot_id", "id", labels.unit_code("lotacao", prof).alias("campus"))
    ids = ids.groupBy("snapshot_id", "id").agg(F.min("campus").alias("campus"))
    cur = ids.join(pairs, "snapshot_id", "inner")
    prev_ids = ids.select(F.col("snapshot_id").alias("prev_id"), "id")
    added = cur.join(prev_ids, ["prev_id", "id"], "left_anti").groupBy("snapshot_id", "campus").agg(
        F.count("*").alias("added")
    )
    gone = ids.select(F.col("snapshot_id").alias("prev_id"), "id", "campus").join(
        pairs.where(F.col("prev_id").isNotNull()), "prev_id", "inner"
    )
    removed = gone.join(ids.select("snapshot_id", "id"), ["snapshot_id", "id"], "left_anti").groupBy(
        "snapshot_id", "campus"
    ).agg(F.count("*").alias("removed"))
    j = added.join(removed, ["snapshot_id", "campus"], "full")
    a = F.coalesce(F.col("added"), F.lit(0)).cast("long")
    r = F.coalesce(F.col("removed"), F.lit(0)).cast("long")
    return j.select("snapshot_id", "campus", a.alias("added"), r.alias("removed")).where((F.col("added") > 0) | (F.col("removed") > 0))


def approx_distinct_ids(records: DataFrame, rsd: float = 0.01, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Per unit, an estimate of the distinct ids seen anywhere in the landed history (HyperLogLog++)."""
    r = records.select(
        F.col("id").cast("string").alias("id"),
        labels.unit_code(F.col("identificacao.lotacao"), prof).alias("campus"),
    ).where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    return r.groupBy("campus").agg(F.approx_count_distinct("id", rsd).cast("double").alias("est_ids"))


def _shr(x: F.Column, i: F.Column) -> F.Column:
    """``x >> i`` for a non-negative offset below 2^53 and a column shift (exact in double)."""
    return F.floor(x / F.pow(F.lit(2.0), i)).cast("long")


def _dyadic_prefix_nodes(x: F.Column, bits: int) -> F.Column:
    """Dyadic intervals covering [0, x): for every set bit i of x, node (i, (x >> i) - 1)."""
    return F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(bits - 1)),
            lambda i: F.when(
                _shr(x, i) % 2 == 1,
                F.struct(i.alias("lvl"), (_shr(x, i) - 1).alias("idx")),
            ),
        ),
        lambda s: s.isNotNull(),
    )


def _dyadic_ancestors(x: F.Column, bits: int) -> F.Column:
    """The dyadic intervals that contain x, one per level: node (i, x >> i) covers [k * 2^i, (k + 1) * 2^i)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bits - 1)),
        lambda i: F.struct(i.alias("lvl"), _shr(x, i).alias("idx")),
    )


def late_batches(snapshots: DataFrame) -> DataFrame:
    """Batches that landed after some batch collected later, with how many such batches.

    A two-dimensional dominance count done exactly with equi-joins: times become
    integer offsets from the earliest time, each batch registers in the dyadic
    intervals that contain its landing and collection offsets, and each batch
    queries the intervals that cover "landed earlier" and "collected no later".
    Counting is a join and a sum, so no pair of batches is ever formed.
    """
    s = snapshots.where(F.col("collected_at").isNotNull()).select(
        "snapshot_id", "collected_at", "landed_at",
        F.unix_micros("collected_at").alias("c"), F.unix_micros("landed_at").alias("l"),
    )
    span = s.agg(
        F.min("c").alias("c0"), F.max("c").alias("c1"), F.min("l").alias("l0"), F.max("l").alias("l1")
    ).first()
    if span["c0"] is None:
        return s.select("snapshot_id", F.lit(0).cast("long").alias("newer_batches"), F.lit(0).cast("long").alias("lag_seconds")).limit(0)
    cbits = max(1, int(span["c1"] - span["c0"] + 2).bit_length())
    lbits = max(1, int(span["l1"] - span["l0"] + 1).bit_length())
    s = s.withColumn("ck", F.col("c") - F.lit(span["c0"])).withColumn("lk", F.col("l") - F.lit(span["l0"]))
    # Each batch as a point: the intervals containing its landing and collection offsets.
    lpts = s.select(F.explode(_dyadic_ancestors(F.col("lk"), lbits + 1)).alias("ln"), "ck")
    lcount = lpts.groupBy("ln").agg(F.count("*").alias("lcnt"))
    pts = lpts.select("ln", F.explode(_dyadic_ancestors(F.col("ck"), cbits + 1)).alias("cn"))
    cells = pts.groupBy("ln", "cn").agg(F.count("*").alias("cnt"))
    # Each batch as a query: landed strictly earlier, collected at or before (to subtract).
    qs = s.select("snapshot_id", F.explode(_dyadic_prefix_nodes(F.col("lk"), lbits + 1)).alias("ln"), "ck")
    landed_before = qs.join(lcount, "ln", "left").groupBy("snapshot_id").agg(F.sum("lcnt").alias("a"))
    qc = qs.select("snapshot_id", "ln", F.explode(_dyadic_prefix_nodes(F.col("ck") + 1, cbits + 1)).alias("cn"))
    not_later = qc.join(cells, ["ln", "cn"], "left").groupBy("snapshot_id").agg(F.sum("cnt").alias("b"))
    counts = s.join(landed_before, "snapshot_id", "left").join(not_later, "snapshot_id", "left")
    newer = (F.coalesce(F.col("a"), F.lit(0)) - F.coalesce(F.col("b"), F.lit(0))).cast("long")
    lag = F.floor((F.col("l") - F.col("c")) / F.lit(1_000_000)).cast("long")
    return counts.select("snapshot_id", newer.alias("newer_batches"), lag.alias("lag_seconds")).where(
        F.col("newer_batches") > 0
    )


def grade_history(
    manifest: DataFrame, counts: DataFrame, roster: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE
) -> DataFrame:
    """Roster size, applications and uptake for grades C, D and E in every accepted batch.

    ``counts`` and ``roster`` are as in ``coverage_history``.  Every accepted batch has a row for each grade.
    """
    grades = list(prof.grades)
    fc = counts.where(F.col("classe_cargo").isin(*grades)).groupBy("snapshot_id", "classe_cargo").agg(F.sum("n").alias("total_avaliados"))
    rc = roster.groupBy("classe_cargo").agg(F.sum("n").alias("total_ativos"))
    grid = accepted_batches(manifest).select("*", F.explode(F.array(*[F.lit(g) for g in grades])).alias("classe_cargo"))
    j = grid.join(fc, ["snapshot_id", "classe_cargo"], "left").join(rc, "classe_cargo", "left")
    v = F.coalesce(F.col("total_avaliados"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("total_ativos"), F.lit(0)).cast("long")
    return j.select(
        "snapshot_id", "collected_at", "classe_cargo", a.alias("total_ativos"), v.alias("total_avaliados"),
        pct(v, a).alias("taxa_adesao_pct"),
    )


def unit_level_history(manifest: DataFrame, counts: DataFrame) -> DataFrame:
    """Applications of every accepted batch by unit and requested level; only pairs that occur have a row."""
    per = counts.groupBy("snapshot_id", "campus", "nivel_pretendido").agg(F.sum("n").cast("long").alias("n"))
    return per.join(accepted_batches(manifest), "snapshot_id").select("snapshot_id", "collected_at", "campus", "nivel_pretendido", "n")


def record_gaps(manifest: DataFrame, elements: DataFrame) -> DataFrame:
    """Ids that accepted batches lack although the batches just before and after the stretch hold them.

    Batches are in order of collection (of landing where that time is null), ties by id.  They are numbered, one row
    per batch, and each id then compares the numbers of the batches that hold it.  ``elements`` holds the records of the
    accepted batches; null and empty ids don't count.
    """
    order = Window.orderBy(F.coalesce("collected_at", "landed_at"), "snapshot_id")
    numbered = manifest.where(F.col("accepted")).select("snapshot_id", F.row_number().over(order).alias("n"))
    held = elements.where(F.col("id") != "").select("snapshot_id", "id").distinct().join(numbered, "snapshot_id")
    gaps = held.select("id", "n", F.lag("n").over(Window.partitionBy("id").orderBy("n")).alias("before")).where("n - before > 1")
    first = numbered.select((F.col("n") - 1).alias("before"), F.col("snapshot_id").alias("first_missing"))
    last = numbered.select((F.col("n") + 1).alias("n"), F.col("snapshot_id").alias("last_missing"))
    return gaps.join(first, "before").join(last, "n").select(
        "id", "first_missing", "last_missing", (F.col("n") - F.col("before") - 1).cast("long").alias("missing_batches")
    )


def monthly_series(manifest: DataFrame, elements: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """New applications per unit and calendar month (UTC), with a running total.

    An id counts once, in the month of the earliest accepted batch that holds it and under its unit there; batches without
    a collection time are left out.  Every unit has a row for every month from the first batch to the last.
    """
    def month(time) -> F.Column:
        return F.trunc(F.to_utc_timestamp(time, F.current_timezone()).cast("date"), "month")

    acc = accepted_batches(manifest).where("collected_at is not null")
    first = F.min(F.struct("collected_at", "snapshot_id", "page_no", "page_id", "position", "lotacao")).alias("first")
    new = elements.where(F.col("id") != "").join(acc, "snapshot_id").groupBy("id").agg(first).select(
        labels.unit_code("first.lotacao", prof).alias("campus"), month("first.collected_at").alias("month")
    ).withColumn("tipo_campus", labels.unit_type("campus", prof))
    counts = new.groupBy(*UNIT_KEYS, "month").agg(F.count("*").alias("n"))
    ends = acc.agg(month(F.min("collected_at")).alias("low"), month(F.max("collected_at")).alias("high")).first()
    if ends["low"] is None:
        months = F.array().cast("array<date>")
    else:
        months = F.sequence(F.lit(ends["low"]), F.lit(ends["high"]), F.expr("interval 1 month"))
    grid = counts.select(*UNIT_KEYS).distinct().select("*", F.explode(months).alias("month"))
    n = F.coalesce("n", F.lit(0))
    so_far = Window.partitionBy(*UNIT_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(counts, [*UNIT_KEYS, "month"], "left").select(
        *UNIT_KEYS, F.year("month").alias("ano"), F.month("month").alias("mes"),
        n.cast("long").alias("total_submetidos"), F.sum(n).over(so_far).cast("long").alias("acumulado"),
    )
