"""The published set: four CSV tables and one JSON summary, written per run and switched atomically.

Layout under a publish root::

    runs/<run_id>/<output>/part-*   outputs of one run (a staging area until published)
    runs/<run_id>/_report/          one row per output with counts and verdict
    journal/                        append-only log of what became of each run

A run is journalled when it starts and again when it ends.  Readers take the newest run whose last
entry says that it was published, so they see either the previous complete set or the new one.  A
run without an end was stopped; it can be discarded, and its leftovers are never read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens import schemas
from coverlens.sources import logs

FACT = "fato_anonimo"
UNITS = "agg_campus_mes"
JOB_LEVELS = "agg_cargo_nivel"
INSTITUTION = "agg_institucional_mes"
SUMMARY = "agg_summary"
OUTPUTS = [FACT, UNITS, JOB_LEVELS, INSTITUTION, SUMMARY]
TABULAR = [FACT, UNITS, JOB_LEVELS, INSTITUTION]

# CSV dialect: UTF-8 with a header, quotes doubled, white space and empty
# strings kept exactly (null is an empty field, the empty string is "").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, only an unquoted empty field is null; a quoted "" stays an empty string.
NULL_TOKEN = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": NULL_TOKEN}

REPORT_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("verdict", T.StringType()),
])

# What becomes of a run: published for readers, held back by a failed check, only staged to be checked, or stopped and given up.
STARTED, PUBLISHED, WITHHELD, STAGED, DISCARDED = "started", "published", "withheld", "staged", "discarded"


def table_schema(name: str, with_roster: bool = True):
    if name == FACT:
        return schemas.FACT
    if name == UNITS:
        return schemas.UNIT_COVERAGE if with_roster else schemas.UNIT_COVERAGE_NO_ROSTER
    if name == JOB_LEVELS:
        return schemas.JOB_LEVEL_COUNTS
    if name == INSTITUTION:
        return schemas.INSTITUTION_TOTALS
    return schemas.SUMMARY


def write_table(df: DataFrame, path: str, single_file: bool = False, order=None) -> None:
    """Overwrite a table as CSV.

    An aggregate (``single_file``) is gathered into one file, sorted by
    ``order`` within it: the gather is one small shuffle that leaves the
    stages before it parallel, and no global sort is needed.
    """
    out = df.repartition(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_summary(doc: DataFrame, path: str) -> None:
    """Write the one-row summary as a single JSON document; non-ASCII text is kept as is."""
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a published CSV with its declared schema; None when it cannot be read."""
    try:
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    except AnalysisException:
        return None


def is_unreadable(error: Exception) -> bool:
    """Whether a read failed because of what is stored, not because of the cluster."""
    return isinstance(error, AnalysisException) or any(c in str(error) for c in ("FAILED_READ_FILE", "MALFORMED_"))


def read_csv_header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names as written in a published CSV's header; None when it cannot be read."""
    try:
        return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path).columns
    except Exception as e:
        if is_unreadable(e):
            return None
        raise


def read_summary(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schemas.SUMMARY).json(path)
    except AnalysisException:
        return None


@dataclass
class PublishedSet:
    """Published outputs read back: DataFrames, or None for an output that cannot be read."""

    tables: dict
    headers: dict

    def get(self, name: str) -> DataFrame | None:
        return self.tables.get(name)


def read_set(spark: SparkSession, run_dir: str) -> PublishedSet:
    """Read one run's outputs back with declared schemas, chosen by the written header."""
    tables, headers = {}, {}
    for name in TABULAR:
        path = f"{run_dir}/{name}"
        header = read_csv_header(spark, path)
        headers[name] = header
        with_roster = header is None or "total_ativos" in header
        tables[name] = read_table(spark, path, table_schema(name, with_roster)) if header else None
    tables[SUMMARY] = read_summary(spark, f"{run_dir}/{SUMMARY}")
    return PublishedSet(tables, headers)


class PublishRoot:
    """Run folders and the journal of runs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def start(self, snapshot_id: int | None, inputs: str) -> tuple[str, str]:
        """Journal a new run over ``inputs``, a digest of what its outputs are made from; its id and folder."""
        run_id = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_") + uuid.uuid4().hex[:8]
        self._enter([(run_id, snapshot_id, inputs, STARTED)])
        return run_id, self.run_dir(run_id)

    def finish(self, run_id: str, state: str) -> bool:
        """Journal how a run ended; False when it was given up meanwhile, and then nothing is published."""
        run = next((r for r in self.runs() if r["run_id"] == run_id), None)
        if run is None or run["state"] != STARTED:
            return False
        self._enter([(run_id, run["snapshot_id"], run["inputs"], state)])
        return True

    def _enter(self, rows: list) -> None:
        logs.append(self.spark.createDataFrame(rows, "run_id string, snapshot_id long, inputs string, state string"), f"{self.root}/journal")

    def runs(self) -> list:
        """The last entry of every run, newest first."""
        journal = logs.latest(self.spark, f"{self.root}/journal", ["run_id"])
        return [] if journal is None else journal.orderBy(F.desc("recorded_at"), F.desc("run_id")).collect()

    def current(self):
        """The newest published run, as a Row, or None before the first publication."""
        return next((r for r in self.runs() if r["state"] == PUBLISHED), None)

    def discard_unfinished(self) -> list[str]:
        """Give up the runs that started and never ended; their ids."""
        stopped = [(r["run_id"], r["snapshot_id"], r["inputs"], DISCARDED) for r in self.runs() if r["state"] == STARTED]
        if stopped:
            self._enter(stopped)
        return [run_id for run_id, *_ in stopped]

    def write_report(self, run_dir: str, report: DataFrame) -> None:
        report.coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/_report")

    def read_report(self, run_id: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(REPORT_SCHEMA).parquet(f"{self.run_dir(run_id)}/_report")
        except AnalysisException:
            return None


LIST_FIELDS = ("ranking_campi", "top_cargos")


def _summary_list_sizes(pub: PublishedSet) -> dict:
    """Lengths of the summary's unit and job lists, read in one pass (0 when missing or unreadable)."""
    s = pub.get(SUMMARY)
    if s is None:
        return {f: 0 for f in LIST_FIELDS}
    try:
        row = s.agg(*[F.max(F.size(F.coalesce(F.col(f), F.array()))).alias(f) for f in LIST_FIELDS]).first()
    except Exception as e:
        if is_unreadable(e):
            return {f: 0 for f in LIST_FIELDS}
        raise
    return {f: max(int(row[f] or 0), 0) for f in LIST_FIELDS}


def _summary_rows(pub: PublishedSet, field: str) -> DataFrame:
    return pub.get(SUMMARY).select(F.inline(F.col(field)))


def view_rows(spark: SparkSession, pub: PublishedSet) -> tuple[DataFrame, DataFrame]:
    """Unit and job rows for exploring: the summary's lists, or the tables when a list is empty."""
    sizes = _summary_list_sizes(pub)
    if sizes["ranking_campi"] > 0:
        units = _summary_rows(pub, "ranking_campi")
    else:
        units = pub.get(UNITS) or spark.createDataFrame([], schemas.UNIT_COVERAGE)
    if sizes["top_cargos"] > 0:
        jobs = _summary_rows(pub, "top_cargos")
    else:
        jobs = pub.get(JOB_LEVELS) or spark.createDataFrame([], schemas.JOB_LEVEL_COUNTS)
    count = F.coalesce(*[F.col(c) for c in ("total_avaliados", "total", "total_processos") if c in jobs.columns])
    keep = [c for c in ("total_ativos", "taxa_adesao_pct", "participacao_pct") if c in jobs.columns]
    jobs = jobs.select("cargo", "classe_cargo", *keep, count.cast("long").alias("total_avaliados"))
    return units, jobs


def reload_views(spark: SparkSession, pub: PublishedSet) -> DataFrame:
    """Per view, whether its rows come from the summary or the table, and how many there are."""
    out = []
    sizes = _summary_list_sizes(pub)
    for view, field, table in (("campus", "ranking_campi", UNITS), ("cargo", "top_cargos", JOB_LEVELS)):
        n = sizes[field]
        if n > 0:
            out.append((view, "summary", n))
        else:
            t = pub.get(table)
            out.append((view, "table", 0 if t is None else t.count()))
    return spark.createDataFrame(out, "view string, source string, rows long")
