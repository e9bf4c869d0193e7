"""The anonymised fact, the normalised roster and their shared count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.functions import labels
from coverlens.functions.privacy import pseudonym
from coverlens.session import materialize

FACT_DIMS = ["campus", "tipo_campus", "cargo", "classe_cargo", "nivel_pretendido", "nivel_reconhecido"]
ROSTER_DIMS = ["campus", "tipo_campus", "cargo", "classe_cargo"]


def normalize_units(df: DataFrame, col: str, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Add ``campus`` and ``tipo_campus`` from a posting column."""
    df = df.withColumn("campus", labels.unit_code(col, prof))
    return df.withColumn("tipo_campus", labels.unit_type("campus", prof))


def title_map(titles: DataFrame, raw: str, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Each distinct raw job title with its clean title and grade, written to the shared folder."""
    d = titles.select(F.col(raw).alias("_title_raw")).distinct()
    mapping = d.select(
        "_title_raw",
        labels.job_title("_title_raw", prof).alias("_title_clean"),
        labels.job_grade("_title_raw", prof).alias("_title_grade"),
    )
    return materialize(mapping)


def with_jobs(
    df: DataFrame, raw: str, prof: P.Profile = P.DEFAULT_PROFILE, titles: DataFrame | None = None
) -> DataFrame:
    """Add ``cargo`` and ``classe_cargo`` for the raw job-title column ``raw``.

    The title rules cost dozens of regex passes per text, but a table holds few distinct titles.  These
    are cleaned once and written (``titles`` may give the written map), and joined back; adaptive
    execution picks the join by the map's measured size and splits hot titles.
    """
    side = titles if titles is not None else title_map(df, raw, prof)
    joined = df.join(side, df[raw].eqNullSafe(side["_title_raw"]), "left")
    return (
        joined.drop("_title_raw")
        .withColumnRenamed("_title_clean", "cargo")
        .withColumnRenamed("_title_grade", "classe_cargo")
    )


def build_fact(
    batch: DataFrame, salt: str, prof: P.Profile = P.DEFAULT_PROFILE, keep=(), titles: DataFrame | None = None, scope=None
) -> DataFrame:
    """One anonymised row per input row: pseudonym, unit, job, levels and status; nothing private.

    ``batch`` holds the public fields ``id, lotacao, cargo, nivel``; ``keep``
    names input columns to carry along, and ``scope`` one whose values get salts of their own.  Units,
    levels and pseudonyms are row-by-row expressions; job titles come from the
    written title map of ``with_jobs``.
    """
    rows = batch.select(
        *keep,
        pseudonym("id", salt, scope).alias("id_anonimo"),
        labels.unit_code("lotacao", prof).alias("campus"),
        F.col("cargo").alias("cargo_raw"),
        labels.level("nivel", prof).alias("nivel_pretendido"),
    )
    rows = with_jobs(rows, "cargo_raw", prof, titles=titles)
    return rows.select(
        *keep,
        "id_anonimo",
        "campus",
        labels.unit_type("campus", prof).alias("tipo_campus"),
        "cargo",
        "classe_cargo",
        "nivel_pretendido",
        F.col("nivel_pretendido").alias("nivel_reconhecido"),
        F.lit(P.STATUS_GRANTED).alias("status"),
    )


def roster_titles(roster: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """The roster's raw job titles after the blank-cell rule, as column ``cargo_raw``."""
    return roster.select(labels.blank_cell_to_nan("cargo", prof).alias("cargo_raw"))


def normalize_roster(
    roster: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE, titles: DataFrame | None = None
) -> DataFrame:
    """One row per roster row, repeats kept, with unit and job normalised.

    Blank cells and NA tokens become ``nan`` first, as a CSV export reads them,
    so a blank unit is "Outro" and a blank job is "Nan".
    """
    r = roster.select(
        "id_anonimo",
        labels.unit_code(labels.blank_cell_to_nan("campus", prof), prof).alias("campus"),
        labels.blank_cell_to_nan("cargo", prof).alias("cargo_raw"),
    )
    r = with_jobs(r, "cargo_raw", prof, titles=titles)
    return r.select("id_anonimo", "campus", labels.unit_type("campus", prof).alias("tipo_campus"), "cargo", "classe_cargo")


def label_texts(rows: DataFrame, keys=(), prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Each combination of raw texts with its number of rows ``n`` and its published labels.

    ``rows`` holds the public fields ``lotacao, cargo, nivel``, kept as ``*_raw``.  Equal texts are counted first,
    so the label rules run once for each combination that occurs, not once for each row.
    """
    raw = rows.groupBy(*keys, *[F.col(c).alias(f"{c}_raw") for c in ("lotacao", "cargo", "nivel")]).agg(F.count("*").alias("n"))
    labelled = raw.select(
        "*",
        labels.unit_code("lotacao_raw", prof).alias("campus"),
        labels.job_title("cargo_raw", prof).alias("cargo"),
        labels.job_grade("cargo_raw", prof).alias("classe_cargo"),
        labels.level("nivel_raw", prof).alias("nivel_pretendido"),
    )
    return labelled.withColumn("tipo_campus", labels.unit_type("campus", prof)).withColumn("nivel_reconhecido", F.col("nivel_pretendido"))


def count_labels(rows: DataFrame, keys=(), prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Elements counted by ``keys`` and every published dimension, without building the fact."""
    return label_texts(rows, keys, prof).groupBy(*keys, *FACT_DIMS).agg(F.sum("n").cast("long").alias("n"))


def unmatched_labels(texts: DataFrame, roster: DataFrame | None, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Raw texts whose labels have no counterpart, with the number of records that they distort the rates of.

    ``texts`` comes from ``label_texts``, ``roster`` holds the roster's counts (None: units and jobs can't be compared).
    A unit or job is unmatched when no roster row has the same pair of labels, a level when it is none of the known ones.
    """
    def listed(df: DataFrame, dimension: str, raw: str, label: str, grp) -> DataFrame:
        return df.groupBy(
            F.lit(dimension).alias("dimension"), F.col(raw).alias("raw"), F.col(label).alias("label"), grp.alias("grp")
        ).agg(F.sum("n").cast("long").alias("n"))

    known = [P.LEVEL_PREFIX + numeral for numeral in prof.level_numerals]
    out = listed(texts.where(~F.col("nivel_pretendido").isin(known)), "nivel", "nivel_raw", "nivel_pretendido", F.lit(None).cast("string"))
    if roster is not None:
        for dimension, raw, pair in (("campus", "lotacao_raw", ["campus", "tipo_campus"]), ("cargo", "cargo_raw", ["cargo", "classe_cargo"])):
            alone = texts.join(roster.select(*pair).distinct(), pair, "left_anti")
            out = out.unionByName(listed(alone, dimension, raw, pair[0], F.col(pair[1])))
    return out


def count_roster_labels(roster: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Roster rows, repeats included, counted by unit, unit type, job and grade; equal raw cells are counted first."""
    cells = [labels.blank_cell_to_nan(c, prof).alias(f"_{c}") for c in ("campus", "cargo")]
    raw = roster.groupBy(*cells).agg(F.count("*").alias("_n"))
    labelled = raw.select(
        "_n", labels.unit_code("_campus", prof).alias("campus"),
        labels.job_title("_cargo", prof).alias("cargo"), labels.job_grade("_cargo", prof).alias("classe_cargo"),
    ).withColumn("tipo_campus", labels.unit_type("campus", prof))
    return labelled.groupBy(*ROSTER_DIMS).agg(F.sum("_n").cast("long").alias("n"))


def fact_counts(fact: DataFrame) -> DataFrame:
    """Fact rows counted by every published dimension; all aggregates are sums over it.

    A grouped count with map-side partial aggregation, so a dominant unit never
    lands whole in one task.
    """
    return fact.groupBy(*FACT_DIMS).agg(F.count("*").alias("n"))


def roster_counts(roster_norm: DataFrame) -> DataFrame:
    """Roster rows counted by unit, unit type, job and grade."""
    return roster_norm.groupBy(*ROSTER_DIMS).agg(F.count("*").alias("n"))


def unit_normalization(records: DataFrame, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Each distinct raw posting mapped to its unit code and type."""
    d = records.select(F.col("identificacao.lotacao").alias("lotacao")).distinct()
    return normalize_units(d, "lotacao", prof).select("lotacao", "campus", "tipo_campus")


def job_normalization(records: DataFrame, roster: DataFrame | None, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Each distinct raw job title of the records and the roster mapped to a clean title and grade."""
    raw = records.select(F.col("identificacao.cargo").alias("cargo_raw"))
    if roster is not None:
        raw = raw.unionByName(roster.select(labels.blank_cell_to_nan("cargo", prof).alias("cargo_raw")))
    d = raw.distinct()
    return d.select(
        "cargo_raw",
        labels.job_title("cargo_raw", prof).alias("cargo"),
        labels.job_grade("cargo_raw", prof).alias("classe_cargo"),
    )


def level_normalization(records: DataFrame, strict: bool = False, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
    """Each distinct raw requested level mapped to a level label."""
    d = records.select(F.col("requerimento.nivel_rsc_pretendido").alias("nivel_raw")).distinct()
    fn = labels.level_strict if strict else labels.level
    return d.select("nivel_raw", fn("nivel_raw", prof).alias("nivel"))


def pseudonymize_ids(records: DataFrame, salt: str) -> DataFrame:
    """Each distinct id, null included, with its salted pseudonym."""
    d = records.select(F.col("id").cast("string").alias("id")).distinct()
    return d.select("id", pseudonym("id", salt).alias("id_anonimo"))
