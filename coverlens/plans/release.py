"""A release of the fact in which no named combination of labels stands for fewer than ``k`` applications.

It has a folder of its own, apart from the daily outputs, which keep every label.  A release counts only once its entry
in the log of releases is written, after its tables were read back and checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens import schemas
from coverlens.operators import coverage, grouping
from coverlens.operators.fact import fact_counts
from coverlens.plans.context import Batch, open_batch
from coverlens.plans.landing import new_name
from coverlens.session import fresh_subdir, materialize
from coverlens.sources import logs
from coverlens.sources import published as pubio


class RareLabelsError(ValueError):
    """A release names a combination of labels that too few applications have."""


def release_batch(batch: Batch, out_dir: str, k: int = P.SMALL_CELL_K) -> DataFrame:
    """Write, check and release the batch's fact, unit counts and job-level counts; the released combinations."""
    groups = grouping.group_rare(batch.fact_counts(), k)
    run = new_name()
    path = f"{out_dir}/{run}"
    pubio.write_table(grouping.relabel(batch.fact(), groups), f"{path}/{pubio.FACT}")
    counts = materialize(fact_counts(pubio.read_table(batch.spark, f"{path}/{pubio.FACT}", schemas.FACT)))
    units = coverage.unit_coverage_without_roster(counts, batch.fact_rows())
    pubio.write_table(units, f"{path}/{pubio.UNITS}", single_file=True, order=coverage.UNIT_KEYS)
    pubio.write_table(coverage.job_level_counts(counts), f"{path}/{pubio.JOB_LEVELS}", single_file=True, order=coverage.JOB_LEVEL_KEYS)
    check_release(batch.spark, path, k)
    logs.append(batch.spark.createDataFrame([("release", run, k)], "log string, run string, k int"), f"{out_dir}/released")
    return groups.groupBy("campus", "tipo_campus", "cargo", "classe_cargo", "nivel_pretendido").agg(F.sum("n").cast("long").alias("n"))


def check_release(spark: SparkSession, path: str, k: int) -> None:
    """Raise an error if a written table names anything but others beside a count below ``k``."""
    fact = fact_counts(pubio.read_table(spark, f"{path}/{pubio.FACT}", schemas.FACT))
    units = pubio.read_table(spark, f"{path}/{pubio.UNITS}", schemas.UNIT_COVERAGE_NO_ROSTER)
    jobs = pubio.read_table(spark, f"{path}/{pubio.JOB_LEVELS}", schemas.JOB_LEVEL_COUNTS)
    tables = [(fact, grouping.GROUPED, "n"), (units, coverage.UNIT_KEYS, "total_processos"), (jobs, coverage.JOB_LEVEL_KEYS, "total_processos")]
    for table, labels, count in tables:
        if not grouping.rare_cells(table, labels, count, k).isEmpty():
            raise RareLabelsError(f"{path} has counts below {k} by {', '.join(labels)}")


def latest_release(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest release under ``out_dir``, or None."""
    log = logs.latest(spark, f"{out_dir}/released", ["log"])
    return None if log is None else f"{out_dir}/{log.first()['run']}"


def release(spark: SparkSession, tables_dir: str, k: int = P.SMALL_CELL_K, out_dir: str | None = None) -> DataFrame:
    """Release the latest accepted batch; one row per published combination of labels with its applications."""
    return release_batch(open_batch(spark, tables_dir, use_roster=False), out_dir or fresh_subdir(spark, "release"), k)
