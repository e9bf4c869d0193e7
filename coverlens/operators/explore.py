"""Dashboard views answered in batch: one set of figures, rankings and table rows per view request.

A request carries an optional unit-type filter, an optional unit filter, a
search text and a sort.  Matching requests to unit rows is done with
equi-joins only: every unit row is registered under the four filter keys it
satisfies (type and unit, type only, unit only, none), and every request looks
up its one key.  Requests without filters all share the "none" key, so that
key is salted: requests spread over ``salt_buckets`` and the (small) unit
side is repeated once per bucket.  Search looks up one short piece of the text in an
inverted index of the rows' labels and groups, and then tests only the rows found there.

Many requests ask for the same table.  Each distinct table is searched and sorted once, and its rows
are then joined to its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.rates import band, pct
from coverlens.functions.text import strip
from coverlens.functions import labels
from coverlens.session import materialize

KEY = ["has_t", "t", "has_u", "u"]
SALT_BUCKETS = 8

UNIT_NUMERIC = ["total_ativos", "total_processos", "taxa_adesao_pct", "participacao_pct", "total"]
UNIT_TEXT = ["campus", "tipo_campus"]
JOB_NUMERIC = ["total_ativos", "total_avaliados", "taxa_adesao_pct", "participacao_pct"]
JOB_TEXT = ["cargo", "classe_cargo"]


def _given(c) -> F.Column:
    return c.isNotNull() & (c != F.lit(""))


def request_keys(requests: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Each request's filter key and a salt bucket drawn from its id."""
    t, u = F.col("unit_type"), F.col("unit")
    return requests.select(
        "*",
        _given(t).alias("has_t"),
        F.when(_given(t), t).otherwise(F.lit("")).alias("t"),
        _given(u).alias("has_u"),
        F.when(_given(u), u).otherwise(F.lit("")).alias("u"),
        F.pmod(F.xxhash64("request_id"), F.lit(salt_buckets)).cast("int").alias("salt"),
    )


def unit_variants(units: DataFrame) -> DataFrame:
    """Each unit row under the four filter keys it satisfies."""
    variants = F.array(
        F.struct(F.lit(True).alias("has_t"), F.col("tipo_campus").alias("t"), F.lit(True).alias("has_u"), F.col("campus").alias("u")),
        F.struct(F.lit(True).alias("has_t"), F.col("tipo_campus").alias("t"), F.lit(False).alias("has_u"), F.lit("").alias("u")),
        F.struct(F.lit(False).alias("has_t"), F.lit("").alias("t"), F.lit(True).alias("has_u"), F.col("campus").alias("u")),
        F.struct(F.lit(False).alias("has_t"), F.lit("").alias("t"), F.lit(False).alias("has_u"), F.lit("").alias("u")),
    )
    return units.select("*", F.inline(variants))


def _salted(df: DataFrame, salt_buckets: int) -> DataFrame:
    """Repeat a small side once per salt bucket."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt"))


def filter_units(units: DataFrame, requests: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """(request, unit row) for every unit row passing the request's type and unit filters."""
    r = request_keys(requests, salt_buckets).select("request_id", *KEY, "salt")
    v = _salted(unit_variants(units.select("campus", "tipo_campus", "total_processos")), salt_buckets)
    return r.join(v, [*KEY, "salt"], "inner").select("request_id", "campus", "tipo_campus", "total_processos")


def key_stats(units: DataFrame, by=()) -> DataFrame:
    """Per filter key (and the columns ``by``): applications, units passing, and units with at least one application."""
    v = unit_variants(units.select(*by, "campus", "tipo_campus", "total_processos"))
    return v.groupBy(*by, *KEY).agg(
        F.sum("total_processos").cast("long").alias("key_total"),
        F.count("*").alias("key_rows"),
        F.count_if(F.col("total_processos") > 0).cast("long").alias("key_active"),
    )


def filtered_kpis(units: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: applications and active units over the rows passing its filters (0 when none)."""
    r = request_keys(requests).select("request_id", *KEY)
    j = r.join(key_stats(units), KEY, "left")
    return j.select(
        "request_id",
        F.coalesce(F.col("key_total"), F.lit(0)).cast("long").alias("total_processos"),
        F.coalesce(F.col("key_active"), F.lit(0)).cast("long").alias("active_units"),
    )


def _effective_keys(units: DataFrame, requests: DataFrame, salt_buckets: int) -> DataFrame:
    """Each request's key, replaced by the "none" key when nothing passes its filters."""
    r = request_keys(requests, salt_buckets).select("request_id", *KEY, "salt")
    stats = key_stats(units).select(*KEY, "key_rows")
    j = r.join(stats, KEY, "left")
    fallback = F.coalesce(F.col("key_rows"), F.lit(0)) == 0
    return j.select(
        "request_id",
        "salt",
        F.when(fallback, F.lit(False)).otherwise(F.col("has_t")).alias("has_t"),
        F.when(fallback, F.lit("")).otherwise(F.col("t")).alias("t"),
        F.when(fallback, F.lit(False)).otherwise(F.col("has_u")).alias("has_u"),
        F.when(fallback, F.lit("")).otherwise(F.col("u")).alias("u"),
    )


def active_variants(units: DataFrame) -> DataFrame:
    """Per filter key, the units shown in rankings: those with applications, or all when none has any."""
    v = unit_variants(units.select("campus", "tipo_campus", "total_processos"))
    stats = key_stats(units).select(*KEY, "key_active")
    j = v.join(stats, KEY, "inner")
    return j.where((F.col("total_processos") > 0) | (F.col("key_active") == 0)).drop("key_active")


def active_units(units: DataFrame, requests: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Per request, the units its rankings show, with the dashboard's two fallbacks."""
    eff = _effective_keys(units, requests, salt_buckets)
    v = _salted(active_variants(units), salt_buckets)
    return eff.join(v, [*KEY, "salt"], "inner").select("request_id", "campus", "tipo_campus", "total_processos")


def _tier(rank) -> F.Column:
    return (
        F.when(rank <= 1, 1).when(rank <= 3, 2).when(rank <= 7, 3).when(rank <= 11, 4).otherwise(5).cast("int")
    )


def top_units(units: DataFrame, requests: DataFrame, k: int = 15, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Per request, the ``k`` largest active units with rank and display tier.

    The ranking is computed once per filter key (a window over that key's unit
    rows) and each request then joins its key's top ``k``.
    """
    order = Window.partitionBy(*KEY).orderBy(
        F.col("total_processos").desc(), F.col("campus").asc(), F.col("tipo_campus").asc()
    )
    ranked = active_variants(units).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ranked = _salted(ranked, salt_buckets)
    eff = _effective_keys(units, requests, salt_buckets)
    j = eff.join(ranked, [*KEY, "salt"], "inner")
    return j.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "campus", "tipo_campus", "total_processos",
        _tier(F.col("rank")).alias("tier"),
    )


def search_text(c="search") -> F.Column:
    """The normalised search text: Unicode white space stripped from both ends, lower-cased."""
    return F.lower(strip(c))


#: Letters in the longest pieces of text that the search index holds.
PIECE = 3


def _pieces(text: F.Column, lengths) -> F.Column:
    """All distinct pieces of a text with the given lengths."""
    n = F.length(text)

    def pieces(k: int) -> F.Column:
        cut = F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: F.substring(text, i, k))
        return F.when(n >= k, cut).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*[pieces(k) for k in lengths]))


def _search_index(rows: DataFrame) -> DataFrame:
    """Each row under every piece of its lower-cased label and group: at most three for each letter."""
    texts = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("label", "grp")]
    pieces = F.array_distinct(F.concat(*[_pieces(t, range(1, PIECE + 1)) for t in texts]))
    return rows.select("*", F.explode(pieces).alias("piece"))


def _rarest_pieces(texts: DataFrame, index: DataFrame) -> DataFrame:
    """For each distinct search text ``q``, the one of its longest pieces that the fewest rows hold."""
    pieces = F.explode(F.when(F.length("q") <= PIECE, F.array("q")).otherwise(_pieces(F.col("q"), [PIECE])))
    held = index.groupBy("piece").agg(F.count("*").alias("held"))
    asked = texts.select("q").distinct().select("q", pieces.alias("piece"))
    return asked.join(held, "piece", "left").groupBy("q").agg(F.min_by("piece", F.struct(F.coalesce("held", F.lit(0)), "piece")).alias("piece"))


def _matches() -> F.Column:
    return F.lower("label").contains(F.col("q")) | F.lower("grp").contains(F.col("q"))


def candidate_rows(units: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Table rows as (label, grp): units by campus and type, jobs by title and grade."""
    u = units.select(F.col("campus").alias("label"), F.col("tipo_campus").alias("grp"), "campus", "tipo_campus", "total_processos")
    j = jobs.select(F.col("cargo").alias("label"), F.col("classe_cargo").alias("grp"))
    return u, j


def search_rows(units: DataFrame, jobs: DataFrame, requests: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Per request, the table rows its search text matches (all candidate rows when it has none).

    The unit table is filtered by the request's filters; the job table is not.
    """
    r = request_keys(requests, salt_buckets).select("request_id", "tab", *KEY, "salt", search_text().alias("q"))
    u, j = candidate_rows(units, jobs)
    has_q = F.col("q").isNotNull() & (F.col("q") != F.lit(""))
    ru = r.where(F.col("tab") == F.lit("campus"))
    rj = r.where(F.col("tab") == F.lit("cargo"))
    uv = unit_variants(u)
    # Requests without a search text: every candidate row.
    all_u = ru.where(~has_q).join(_salted(uv, salt_buckets), [*KEY, "salt"], "inner").select("request_id", "label", "grp")
    all_j = rj.where(~has_q).join(_salted(j, salt_buckets), "salt", "inner").select("request_id", "label", "grp")
    ui, ji = _search_index(u.distinct()), _search_index(j.distinct())
    asked_u = ru.where(has_q).join(_rarest_pieces(ru.where(has_q), ui), "q")
    asked_j = rj.where(has_q).join(_rarest_pieces(rj.where(has_q), ji), "q")
    hit_u = asked_u.join(unit_variants(ui), [*KEY, "piece"]).where(_matches()).select("request_id", "label", "grp")
    hit_j = asked_j.join(ji, "piece").where(_matches()).select("request_id", "label", "grp")
    return all_u.unionByName(all_j).unionByName(hit_u).unionByName(hit_j)


def table_views(requests: DataFrame) -> DataFrame:
    """Each request with what decides its table, and nothing else: the same values mean the same rows in the same order.

    The job table has no filters, a column that the table lacks means the default order, and an unknown direction
    the column's own.  Missing values are empty texts.
    """
    is_unit = F.col("tab") == F.lit("campus")
    column, direction = F.col("sort_column"), F.lower("sort_direction")
    known = F.when(is_unit, column.isin(*UNIT_NUMERIC, *UNIT_TEXT)).otherwise(column.isin(*JOB_NUMERIC, *JOB_TEXT))
    return requests.select(
        "request_id", "tab",
        *[F.when(is_unit, F.coalesce(c, F.lit(""))).otherwise(F.lit("")).alias(c) for c in ("unit_type", "unit")],
        F.coalesce(search_text(), F.lit("")).alias("search"),
        F.when(known, column).otherwise(F.lit("")).alias("sort_column"),
        F.when(known & direction.isin("asc", "desc"), direction).otherwise(F.lit("")).alias("sort_direction"),
    )


def sorted_views(units: DataFrame, jobs: DataFrame, requests: DataFrame, collation: str) -> tuple[DataFrame, DataFrame]:
    """The requests with the number of their ``view``, and the rows of each distinct view in order."""
    asked = table_views(requests)
    state = [c for c in asked.columns if c != "request_id"]
    views = materialize(asked.select(*state).distinct().withColumn("view", F.monotonically_increasing_id()))
    rows = rank_rows(units, jobs, views.withColumnRenamed("view", "request_id"), collation).withColumnRenamed("request_id", "view")
    return asked.join(views, state).select("request_id", "view"), rows


def sort_table(units: DataFrame, jobs: DataFrame, requests: DataFrame, collation: str = "pt") -> DataFrame:
    """Per request, the rank of each matching table row under the request's sort."""
    asked, rows = sorted_views(units, jobs, requests, collation)
    return asked.join(rows, "view").select("request_id", "rank", "label", "grp")


def _col_or_null(df: DataFrame, name: str, dtype: str) -> F.Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def rank_rows(units: DataFrame, jobs: DataFrame, requests: DataFrame, collation: str) -> DataFrame:
    """The rows of each request's table with their rank.

    An unknown or missing sort column means count descending.  Numbers sort by
    value with null lowest; text sorts trimmed in the given collation.  Ties
    fall back to label then group.  The window is per request, so each task
    sorts only one request's rows.
    """
    matched = search_rows(units, jobs, requests)
    req = requests.select("request_id", "tab", "sort_column", F.lower("sort_direction").alias("dir"))
    u = units.select(
        F.lit("campus").alias("tab"), F.col("campus").alias("label"), F.col("tipo_campus").alias("grp"),
        *[_col_or_null(units, c, "double").alias("n_" + c) for c in UNIT_NUMERIC],
    )
    j = jobs.select(
        F.lit("cargo").alias("tab"), F.col("cargo").alias("label"), F.col("classe_cargo").alias("grp"),
        *[_col_or_null(jobs, c, "double").alias("n_" + c) for c in JOB_NUMERIC],
    )
    all_numeric = sorted(set(UNIT_NUMERIC) | set(JOB_NUMERIC))
    for c in all_numeric:
        if "n_" + c not in u.columns:
            u = u.withColumn("n_" + c, F.lit(None).cast("double"))
        if "n_" + c not in j.columns:
            j = j.withColumn("n_" + c, F.lit(None).cast("double"))
    rows = u.unionByName(j)
    m = matched.join(req, "request_id", "inner").alias("m")
    r = rows.alias("r")
    on = (
        (F.col("m.tab") == F.col("r.tab"))
        & F.col("m.label").eqNullSafe(F.col("r.label"))
        & F.col("m.grp").eqNullSafe(F.col("r.grp"))
    )
    m = m.join(r, on, "inner").select("m.*", *[F.col("r." + c) for c in rows.columns if c.startswith("n_")])
    col = F.col("sort_column")
    is_unit = F.col("tab") == F.lit("campus")
    numeric_ok = F.when(is_unit, col.isin(*UNIT_NUMERIC)).otherwise(col.isin(*JOB_NUMERIC))
    text_ok = F.when(is_unit, col.isin(*UNIT_TEXT)).otherwise(col.isin(*JOB_TEXT))
    default = F.coalesce(~(numeric_ok | text_ok), F.lit(True))
    count_col = F.when(is_unit, F.col("n_total_processos")).otherwise(F.col("n_total_avaliados"))
    num_val = F.coalesce(*[F.when(col == F.lit(c), F.col("n_" + c)) for c in all_numeric]) if all_numeric else F.lit(None)
    text_val = F.when(col.isin("campus", "cargo"), F.col("label")).when(col.isin("tipo_campus", "classe_cargo"), F.col("grp"))
    is_num = default | numeric_ok
    value = F.when(default, count_col).otherwise(num_val)
    asc = F.when(F.col("dir").isin("asc", "desc"), F.col("dir") == F.lit("asc")).otherwise(~is_num)
    asc = F.when(default, F.lit(False)).otherwise(asc)
    k1 = F.when(is_num, F.when(asc, F.when(value.isNull(), 0).otherwise(1)).otherwise(F.when(value.isNull(), 1).otherwise(0)))
    k2 = F.when(is_num, F.when(asc, value).otherwise(-value))
    txt = F.collate(strip(text_val), collation)
    k3 = F.when(~is_num & asc, txt)
    k4 = F.when(~is_num & ~asc, txt)
    keyed = m.select("request_id", "label", "grp", k1.alias("k1"), k2.alias("k2"), k3.alias("k3"), k4.alias("k4"))
    w = Window.partitionBy("request_id").orderBy(
        F.col("k1").asc_nulls_first(), F.col("k2").asc_nulls_first(), F.col("k3").asc_nulls_first(),
        F.col("k4").desc_nulls_last(), F.col("label").asc(), F.col("grp").asc(),
    )
    return keyed.select("request_id", F.row_number().over(w).cast("long").alias("rank"), "label", "grp")


def dashboard_answers(units: DataFrame, jobs: DataFrame, requests: DataFrame, collation: str = "pt") -> DataFrame:
    """Per request: filtered figures, the number of table rows and the first table row."""
    asked, rows = sorted_views(units, jobs, requests, collation)
    first = F.min_by(F.struct("label", "grp"), "rank")
    tables = asked.join(rows.groupBy("view").agg(F.count("*").alias("table_rows"), first.alias("first")), "view")
    return filtered_kpis(units, requests).join(tables, "request_id", "left").select(
        "request_id", "total_processos", "active_units", F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows"),
        F.col("first.label").alias("first_label"), F.col("first.grp").alias("first_grp"),
    )


def resolve_unit_type(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each unit row's type from the lookup (last row per unit wins), else its own, else from its code."""
    last = lookup.groupBy("campus").agg(F.max_by("tipo_campus", "position").alias("lk"))
    j = units.select("campus", "tipo_campus").join(last, "campus", "left")
    resolved = (
        F.when(_given(F.col("lk")), F.col("lk"))
        .when(_given(F.col("tipo_campus")), F.col("tipo_campus"))
        .otherwise(labels.unit_type("campus", other=False))
    )
    return j.select("campus", "tipo_campus", resolved.alias("tipo_resolvido"))


def top_ranked(df: DataFrame, count_col: str, keys, k: int) -> DataFrame:
    """The ``k`` largest rows by a count, ties by keys, numbered 1..k (a top-k, not a full sort)."""
    top = df.orderBy(F.col(count_col).desc(), *[F.col(c).asc() for c in keys]).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), *[F.col(c).asc() for c in keys])
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_unit_levels(units: DataFrame, fc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest units with their counts of levels VI, V and III."""
    top = top_ranked(units.select("campus", "tipo_campus", "total_processos"), "total_processos", ["campus", "tipo_campus"], k)
    lv = fc.where(F.col("nivel_pretendido").isin("RSC-VI", "RSC-V", "RSC-III")).groupBy("campus").agg(
        *[
            F.sum(F.when(F.col("nivel_pretendido") == F.lit(v), F.col("n")).otherwise(0)).cast("long").alias(name)
            for v, name in (("RSC-VI", "n_vi"), ("RSC-V", "n_v"), ("RSC-III", "n_iii"))
        ]
    )
    j = top.join(lv, "campus", "left")
    return j.select(
        "rank", "campus", "tipo_campus",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_vi", "n_v", "n_iii")],
    )


def top_jobs(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with most applications, zero counts kept."""
    t = top_ranked(jobs, "total_avaliados", ["cargo", "classe_cargo"], k)
    return t.select("rank", "cargo", "classe_cargo", "total_ativos", "total_avaliados", "taxa_adesao_pct", "participacao_pct")


def unit_facets(units: DataFrame) -> DataFrame:
    """Unit filter choices labelled ``CODE (n)``, in ranking order.

    The ranking is numbered in parts: a row's rank is its place among the units with the same count, after all
    units with larger counts.
    """
    u = units.where(_given(F.col("campus")))
    sizes = u.groupBy("total_processos").agg(F.count("*").alias("size"))
    # Counts are grouped by their number of binary digits, so that no window sees all of them.
    digits = F.length(F.bin("total_processos"))
    larger = Window.partitionBy("digits").orderBy(F.desc("total_processos")).rowsBetween(Window.unboundedPreceding, -1)
    groups = sizes.withColumn("digits", digits).groupBy("digits").agg(F.sum("size").alias("size"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("digits")).rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("digits", F.coalesce(F.sum("size").over(above), F.lit(0)).alias("above"))
    before = sizes.withColumn("digits", digits).withColumn("larger", F.coalesce(F.sum("size").over(larger), F.lit(0))).join(starts, "digits").select(
        "total_processos", (F.col("above") + F.col("larger")).alias("before")
    )
    same = Window.partitionBy("total_processos").orderBy("campus", "tipo_campus")
    return u.withColumn("place", F.row_number().over(same)).join(before, "total_processos").select(
        (F.col("before") + F.col("place")).cast("long").alias("rank"), "campus", "tipo_campus",
        F.concat(F.col("campus"), F.lit(" ("), F.col("total_processos").cast("string"), F.lit(")")).alias("label"),
    )


def modal_level(dists: DataFrame, fact_rows: int) -> DataFrame:
    """The most frequent requested level (ties to the smallest value) and its share of all applications."""
    d = dists.where(F.col("dimension") == F.lit("nivel_pretendido"))
    top = d.orderBy(F.col("n").desc(), F.col("value").asc()).limit(1)
    return top.select(F.col("value").alias("nivel"), "n", pct(F.col("n"), F.lit(fact_rows)).alias("share_pct"))


def distribution_shares(dists: DataFrame) -> DataFrame:
    """Each value's share of its dimension's total."""
    totals = dists.groupBy("dimension").agg(F.sum("n").alias("dim_n"))
    j = dists.join(totals, "dimension", "inner")
    return j.select("dimension", "value", "n", pct(F.col("n"), F.col("dim_n")).alias("share_pct"))


def headline_kpis(meta: DataFrame, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Unfiltered headline figures, with the data time shown in ``tz`` as ``dd/MM/yyyy, HH:mm``."""
    when = F.coalesce(F.to_timestamp("coletado_em"), F.to_timestamp("gerado_em"))
    # Shift the instant to UTC wall time in the session zone, then to ``tz`` wall time,
    # so the text is the same whatever the session time zone is.
    session_tz = meta.sparkSession.conf.get("spark.sql.session.timeZone")
    when = F.from_utc_timestamp(F.to_utc_timestamp(when, session_tz), tz)
    return meta.select(
        "total_tae_ativos", "taxa_cobertura_global_pct",
        F.col("total_cargos_atendidos").alias("jobs_reached"),
        F.col("total_cargos_existentes").alias("jobs_existing"),
        F.date_format(when, "dd/MM/yyyy, HH:mm").alias("data_time"),
    )


def rate_bands(units: DataFrame, jobs: DataFrame, cuts=(30.0, 50.0)) -> DataFrame:
    """Uptake band of every unit row and job row."""
    u = units.select(
        F.lit("campus").alias("view"), F.col("campus").alias("label"), F.col("tipo_campus").alias("grp"),
        _col_or_null(units, "taxa_adesao_pct", "double").alias("taxa_adesao_pct"),
    )
    j = jobs.select(
        F.lit("cargo").alias("view"), F.col("cargo").alias("label"), F.col("classe_cargo").alias("grp"),
        _col_or_null(jobs, "taxa_adesao_pct", "double").alias("taxa_adesao_pct"),
    )
    both = u.unionByName(j)
    return both.withColumn("band", band("taxa_adesao_pct", cuts))


def _report(df: DataFrame, label: str, grp: str, grp_default: str, count_cols, names) -> DataFrame:
    count = F.coalesce(*[F.col(c) for c in count_cols if c in df.columns]).cast("long")
    ativos = F.when(_col_or_null(df, "total_ativos", "long") > 0, _col_or_null(df, "total_ativos", "long"))
    base = df.select(
        F.col(label).alias(names[0]),
        F.when(_given(F.col(grp)), F.col(grp)).otherwise(F.lit(grp_default)).alias(names[1]),
        ativos.alias(names[2]),
        count.alias(names[3]),
        _col_or_null(df, "taxa_adesao_pct", "double").alias("_taxa"),
        _col_or_null(df, "participacao_pct", "double").alias("_part"),
    )
    total = base.agg(F.sum(names[3]).alias("s")).first()["s"] or 0
    return base.select(
        names[0], names[1], names[2], names[3],
        F.when(F.col(names[2]).isNotNull(), F.col("_taxa")).alias(names[4]),
        F.coalesce(F.col("_part"), pct(F.col(names[3]), F.lit(total))).alias(names[5]),
    )


def unit_report(units: DataFrame) -> DataFrame:
    """The six-column unit table: missing roster figures as null, shares recomputed when absent."""
    return _report(units, "campus", "tipo_campus", "Geral", ["total_processos"],
                   ["campus", "tipo", "ativos", "processos", "taxa", "participacao"])


def job_report(jobs: DataFrame) -> DataFrame:
    """The six-column job table: missing roster figures as null, shares recomputed when absent."""
    return _report(jobs, "cargo", "classe_cargo", "Classe D", ["total_avaliados", "total"],
                   ["cargo", "classe", "ativos", "avaliados", "taxa", "participacao"])
