"""The landing job: store the public records of each accepted batch, then record the manifest.

Every version of a batch has a folder of its own, ``records/version=V/snapshot_id=N``, and the manifest says which
one is valid.  Landing again compares digests: only batches that changed are written, and a batch
that is no longer accepted loses its version.  Nothing is ever overwritten, so a reader
never meets a half-written batch, and a stopped run leaves only a folder that no manifest row names.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.operators import fact as fact_ops
from coverlens.session import materialize, shared_dir
from coverlens.sources import landing, logs
from coverlens.sources.tables import Tables

LANDING_DIR_CONF = "spark.coverlens.landingDir"
SOURCES = ("snapshots", "api_pages", "raw_records")


def landing_dir_for(spark: SparkSession, tables_dir: str) -> str:
    """The landing folder: the session setting when given, else a folder under the shared folder."""
    root = spark.conf.get(LANDING_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{shared_dir(spark)}/batches-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


class Landing:
    """The stored batches of one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str | None = None):
        self.spark, self.tables = spark, Tables(spark, tables_dir)
        self.root = (out_dir or landing_dir_for(spark, tables_dir)).rstrip("/")

    def is_current(self) -> bool:
        """Whether the tables' files are those that were last landed."""
        last = logs.latest(self.spark, f"{self.root}/sources", ["source"])
        row = None if last is None else last.first()
        return row is not None and row["stamp"] == self.tables.stamp(*SOURCES)

    def manifest(self) -> DataFrame | None:
        """The recorded manifest with each accepted batch's digest and version; None before the first landing."""
        rows = logs.latest(self.spark, f"{self.root}/manifest", ["snapshot_id"])
        return None if rows is None else rows.where("file_name is not null").drop("recorded_at")

    def land(self) -> DataFrame:
        """Bring the store up to date with the tables; the manifest, one row per batch."""
        if self.is_current():
            return self.manifest()
        stamp, t = self.tables.stamp(*SOURCES), self.tables
        found = materialize(landing.land_collection(t.snapshots(), landing.batch_stats(t.pages(), landing.page_digests(t.records()))))
        known, version = self.manifest(), new_name()
        if known is None:
            known = found.withColumn("version", F.lit(None).cast("string")).limit(0)
        known = materialize(known)
        stored = known.where("version is not null").select("snapshot_id", F.col("digest").alias("_digest"), "version")
        rows = found.join(stored, "snapshot_id", "left").withColumn(
            "version", F.when(F.col("accepted"), F.when(F.col("digest") == F.col("_digest"), F.col("version")).otherwise(F.lit(version)))
        ).select(known.columns)
        rows = materialize(rows)
        changed = rows.where(F.col("version") == F.lit(version)).select("snapshot_id")
        if not changed.isEmpty():
            pages = t.pages().join(changed, "snapshot_id", "left_semi")
            (
                landing.element_rows(pages, landing.rows_of(pages, t.records()))
                .repartition("snapshot_id", F.floor(F.col("position") / 100_000), "page_id")
                .write.partitionBy("snapshot_id").parquet(f"{self.root}/records/version={version}")
            )
        gone = known.join(rows, "snapshot_id", "left_anti").select("snapshot_id")
        logs.append(rows.exceptAll(known).unionByName(gone, allowMissingColumns=True), f"{self.root}/manifest")
        logs.append(self.spark.createDataFrame([("tables", stamp)], "source string, stamp string"), f"{self.root}/sources")
        return rows

    def batch(self, row: Row) -> DataFrame:
        """The stored records of the batch of a manifest row; no other batch's files are read."""
        return self.records(f"version={row['version']}/snapshot_id={row['snapshot_id']}")

    def records(self, *folders: str) -> DataFrame:
        base = f"{self.root}/records"
        rows = self.spark.read.option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return rows.withColumn("snapshot_id", F.col("snapshot_id").cast("long"))

    def accepted_records(self) -> DataFrame:
        """The stored records of all accepted batches, with ``snapshot_id``."""
        manifest = self.land().where("version is not null").select("snapshot_id", "version")
        versions = sorted(r["version"] for r in manifest.select("version").distinct().collect())
        if not versions:
            return landing.element_rows(self.tables.pages(), self.tables.records()).limit(0)
        return self.records(*[f"version={v}" for v in versions]).join(manifest, ["snapshot_id", "version"], "left_semi").drop("version")

    def label_counts(self, prof: P.Profile = P.DEFAULT_PROFILE) -> DataFrame:
        """Records of every accepted batch counted by ``snapshot_id`` and all published labels.

        The counts are stored, by the rules that gave the labels, so only records of batches
        that changed since the last call are read.
        """
        manifest = self.land().where("version is not null").select("snapshot_id", "version")
        versions = {r["version"] for r in manifest.select("version").distinct().collect()}
        if not versions:
            return self.spark.createDataFrame([], "snapshot_id long, " + ", ".join(f"{c} string" for c in fact_ops.FACT_DIMS) + ", n long")
        path = f"{self.root}/counts/rules={hashlib.sha1(repr(prof).encode()).hexdigest()[:12]}"
        log = logs.latest(self.spark, f"{path}/counted", ["version"])
        runs = {} if log is None else {r["version"]: r["run"] for r in log.collect()}
        if missing := versions - set(runs):
            run = new_name()
            rows = self.records(*[f"version={v}" for v in sorted(missing)])
            fact_ops.count_labels(rows, ["snapshot_id", "version"], prof).write.parquet(f"{path}/run={run}")
            logs.append(self.spark.createDataFrame([(v, run) for v in missing], "version string, run string"), f"{path}/counted")
            runs |= dict.fromkeys(missing, run)
        counts = self.spark.read.parquet(*sorted({f"{path}/run={runs[v]}" for v in versions}))
        return counts.join(manifest, ["snapshot_id", "version"], "left_semi").drop("version")


def new_name() -> str:
    """A name for a new folder; the letter keeps Spark from reading it as a number."""
    return f"v{uuid.uuid4().hex}"


def land(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every batch of ``tables_dir``; the manifest rows, one per batch."""
    return Landing(spark, tables_dir, out_dir).land().select(*landing.MANIFEST_COLUMNS)
