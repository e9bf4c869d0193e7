"""The daily refresh: choose the latest accepted batch, build every output, check, then publish.

Outputs are staged in a new run folder, read back and validated there, and
published only on an approving verdict by an entry in the journal of
runs.  A stopped run leaves only a folder that readers never see; the next
resuming run discards it and stages afresh under a new folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.operators import coverage, quality
from coverlens.operators.summary import summary_document, summary_meta_frame
from coverlens.plans.context import Batch, iso_utc, open_batch
from coverlens.session import materialize
from coverlens.session import shared_dir
from coverlens.sources import published as pubio
from coverlens.sources.published import PublishRoot

PUBLISH_DIR_CONF = "spark.coverlens.publishDir"


def publish_root_for(spark: SparkSession, tables_dir: str) -> PublishRoot:
    """The publish root: the session setting when given, else a folder under the shared folder."""
    root = spark.conf.get(PUBLISH_DIR_CONF, None)
    if not root:
        key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
        root = f"{shared_dir(spark)}/published-{key}"
    return PublishRoot(spark, root)


class Outputs:
    """All published outputs of one batch, derived from one fact and the roster counts."""

    def __init__(self, batch: Batch):
        self.batch = batch
        self.fc = batch.fact_counts()
        self.fact_rows = batch.fact_rows()
        self.rc = batch.roster_counts()
        self.with_roster = self.rc is not None
        self.roster_rows = batch.roster_rows()
        self._cache = {}

    def _once(self, key: str, build):
        """Each small output is computed once and written to the shared folder, then reused."""
        if key not in self._cache:
            self._cache[key] = materialize(build())
        return self._cache[key]

    def units(self) -> DataFrame:
        if self.with_roster:
            return self._once("units", lambda: coverage.unit_coverage(self.fc, self.rc, self.fact_rows))
        return self._once("units", lambda: coverage.unit_coverage_without_roster(self.fc, self.fact_rows))

    def jobs(self) -> DataFrame:
        if self.with_roster:
            return self._once("jobs", lambda: coverage.job_coverage(self.fc, self.rc, self.fact_rows))
        return self._once("jobs", lambda: coverage.job_totals_without_roster(self.fc))

    def job_levels(self) -> DataFrame:
        return coverage.job_level_counts(self.fc)

    def institution(self) -> DataFrame:
        return self._once(
            "institution",
            lambda: coverage.institution_totals(
                self.fc, self.fact_rows, self.roster_rows, self.batch.prof.default_population
            ),
        )

    def job_source(self) -> DataFrame:
        """Jobs existing come from the roster, or from the fact when there is no roster."""
        return self.rc if self.with_roster else self.fc

    def meta(self) -> DataFrame:
        return summary_meta_frame(
            self.institution(), self.job_source(), iso_utc(self.batch.run_time), iso_utc(self.batch.collected_at)
        )

    def summary(self) -> DataFrame:
        return summary_document(
            self.units(),
            self.jobs(),
            self.institution(),
            coverage.grade_coverage(self.fc, self.rc, self.batch.prof),
            coverage.distributions(self.fc),
            coverage.unit_level_counts(self.fc),
            generated_at=iso_utc(self.batch.run_time),
            collected_at=iso_utc(self.batch.collected_at),
            job_source=self.job_source(),
        )


def stage_outputs(batch: Batch, run_dir: str) -> Outputs:
    """Write all five outputs of the batch under ``run_dir``.

    The batch is scanned once, to write the fact; the aggregates are then summed
    from the written fact's small count table.
    """
    spark = batch.spark
    fact_path = f"{run_dir}/{pubio.FACT}"
    pubio.write_table(batch.fact(), fact_path)
    written = pubio.read_table(spark, fact_path, pubio.table_schema(pubio.FACT))
    if written is None:
        written = spark.read.schema(pubio.table_schema(pubio.FACT)).options(**pubio.CSV_READ_OPTIONS).csv(fact_path)
    batch.count_tables(written)
    out = Outputs(batch)
    pubio.write_table(out.units(), f"{run_dir}/{pubio.UNITS}", single_file=True, order=coverage.unit_order())
    pubio.write_table(out.job_levels(), f"{run_dir}/{pubio.JOB_LEVELS}", single_file=True, order=coverage.job_level_order())
    pubio.write_table(out.institution(), f"{run_dir}/{pubio.INSTITUTION}", single_file=True)
    pubio.write_summary(out.summary(), f"{run_dir}/{pubio.SUMMARY}")
    return out


def report_of(checks: DataFrame) -> DataFrame:
    """One row per output: rows read back and the verdict."""
    return checks.where(F.col("check") == F.lit("present")).select(
        F.col("target").alias("output"), F.col("observed").alias("row_count"), "verdict"
    )


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], pubio.REPORT_SCHEMA)


def refresh_run(batch: Batch, root: PublishRoot, publish: bool = True) -> tuple[DataFrame, str | None]:
    """Stage and validate one run and, on approval, publish it; the report and the run id.

    With no accepted batch nothing is written, the report is empty and the run
    id is None, so the earlier published set stays in place.
    """
    if batch.chosen is None:
        return empty_report(batch.spark), None
    run_id, run_dir = root.start(batch.snapshot_id, batch.inputs())
    stage_outputs(batch, run_dir)
    checks = quality.validate(batch.spark, pubio.read_set(batch.spark, run_dir), batch.prof.pii_terms)
    root.write_report(run_dir, report_of(checks))
    report = root.read_report(run_id)
    verdicts = {r["verdict"] for r in report.select("verdict").distinct().collect()}
    approved = pubio.PUBLISHED if publish else pubio.STAGED
    root.finish(run_id, approved if verdicts == {P.VERDICT_PASS} else pubio.WITHHELD)
    return report, run_id


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    root: PublishRoot | None = None,
    prof: P.Profile = P.DEFAULT_PROFILE,
) -> DataFrame:
    """Run one refresh and return its report: one row per output with rows and verdict."""
    return refresh_run(open_batch(spark, tables_dir, prof=prof), root or publish_root_for(spark, tables_dir))[0]


def publish_once(batch: Batch, root: PublishRoot) -> DataFrame:
    """Publish a batch unless the current run already holds it, made from the same records, roster and rules; the report."""
    cur = root.current()
    if batch.chosen is not None and cur is not None and cur["inputs"] == batch.inputs():
        report = root.read_report(cur["run_id"])
        if report is not None:
            return report
    return refresh_run(batch, root)[0]


def resume_daily_refresh(
    spark: SparkSession, tables_dir: str, root: PublishRoot | None = None, prof: P.Profile = P.DEFAULT_PROFILE
) -> DataFrame:
    """Finish a refresh that may have stopped part-way, publishing one complete set exactly once.

    Runs that never ended are discarded.  When the current published run holds what a new one would, its report
    is returned and nothing is published again.
    """
    root = root or publish_root_for(spark, tables_dir)
    root.discard_unfinished()
    return publish_once(open_batch(spark, tables_dir, prof=prof), root)


def finished_run(batch: Batch, root: PublishRoot) -> str | None:
    """A finished run that holds the batch's outputs, made from its present records, roster and rules."""
    runs = [r for r in root.runs() if r["state"] in (pubio.PUBLISHED, pubio.WITHHELD, pubio.STAGED)]
    inputs = batch.inputs() if runs and batch.chosen is not None else None
    return next((r["run_id"] for r in runs if r["inputs"] == inputs), None)


def chosen_run(spark: SparkSession, tables_dir: str) -> tuple[PublishRoot, str | None]:
    """A run that holds the chosen batch's outputs.

    Reading never publishes: if there is no such run, the outputs are staged and checked, and the set that
    readers see stays as it is.
    """
    root, batch = publish_root_for(spark, tables_dir), open_batch(spark, tables_dir)
    return root, finished_run(batch, root) or refresh_run(batch, root, publish=False)[1]


def explored_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Unit and job rows for exploring: from the chosen batch's written outputs, or summed anew while there are none."""
    root, batch = publish_root_for(spark, tables_dir), open_batch(spark, tables_dir)
    run = finished_run(batch, root)
    if run is not None:
        return pubio.view_rows(spark, pubio.read_set(spark, root.run_dir(run)))
    out = Outputs(batch)
    return out.units(), out.jobs().withColumnRenamed("total", "total_avaliados") if not out.with_roster else out.jobs()


def chosen_set(spark: SparkSession, tables_dir: str) -> pubio.PublishedSet | None:
    """The outputs of the chosen batch as read back from storage."""
    root, run_id = chosen_run(spark, tables_dir)
    return None if run_id is None else pubio.read_set(spark, root.run_dir(run_id))


def _as_json(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*df.columns)).alias("doc"))


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every output of the chosen batch to a new run folder and compare the read-back rows.

    Each output is first checkpointed, so the rows written and the rows compared
    are the same; comparison is a multiset difference both ways, and the
    summary is compared as its JSON text.
    """
    root = publish_root_for(spark, tables_dir)
    batch = open_batch(spark, tables_dir)
    schema = "output string, rows_written long, rows_read long, same boolean"
    if batch.chosen is None:
        return spark.createDataFrame([], schema)
    run_id, run_dir = root.start(batch.snapshot_id, "round trip")
    fact = materialize(batch.fact())
    batch.count_tables(fact)
    out = Outputs(batch)
    frames = {
        pubio.FACT: fact,
        pubio.UNITS: materialize(out.units()),
        pubio.JOB_LEVELS: materialize(out.job_levels()),
        pubio.INSTITUTION: materialize(out.institution()),
        pubio.SUMMARY: materialize(out.summary()),
    }
    results = []
    for name, df in frames.items():
        path = f"{run_dir}/{name}"
        if name == pubio.SUMMARY:
            pubio.write_summary(df, path)
            back = pubio.read_summary(spark, path)
            a, b = _as_json(df), _as_json(back) if back is not None else None
            same_cols = back is not None and back.columns == df.columns
        else:
            pubio.write_table(df, path, single_file=name != pubio.FACT)
            header = pubio.read_csv_header(spark, path)
            back = pubio.read_table(spark, path, df.schema)
            a, b = df, back
            same_cols = header == df.columns
        written = df.count()
        read = 0 if b is None else b.count()
        same = bool(same_cols) and b is not None and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        results.append((name, written, read, same))
    root.finish(run_id, pubio.STAGED)
    return spark.createDataFrame(results, schema)
