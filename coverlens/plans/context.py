"""The shared start of every job: pick the batch, build its fact and count tables once.

Count tables are small (one row per distinct combination of labels) and are
checkpointed to the shared folder, which cuts their lineage so a lost executor
never forces a rescan of the batch, and makes whole-fact totals cheap.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coverlens import profile as P
from coverlens.functions.privacy import draw_salt
from coverlens.operators import fact as fact_ops
from coverlens.plans.landing import Landing
from coverlens.session import materialize
from coverlens.sources import landing
from coverlens.sources.tables import Tables


def iso_utc(ts: datetime | None) -> str | None:
    """ISO-8601 text in UTC, e.g. ``2026-08-22T02:00:00.123456+00:00``.

    Timestamps collected from Spark arrive as naive datetimes in the local time
    of this process; ``astimezone`` reads a naive value as local time.
    """
    if ts is None:
        return None
    return ts.astimezone(timezone.utc).isoformat()


@dataclass
class Batch:
    """The chosen batch and everything derived from it that several outputs share.

    With ``use_roster`` off the roster is never read, and the batch counts as one without a roster.
    """

    tables: Tables
    chosen: Row | None
    salt: str
    run_time: datetime
    prof: P.Profile = P.DEFAULT_PROFILE
    use_roster: bool = True
    stored: DataFrame | None = None
    _written: DataFrame | None = None
    _fact: DataFrame | None = None
    _fc: DataFrame | None = None
    _rc: DataFrame | None = None
    _fact_rows: int = 0
    _roster_rows: int = 0
    _counted: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def snapshot_id(self) -> int | None:
        return None if self.chosen is None else int(self.chosen["snapshot_id"])

    @property
    def collected_at(self) -> datetime:
        """The batch's collection time, or the run's start when the batch has none."""
        c = None if self.chosen is None else self.chosen["collected_at"]
        return c if c is not None else self.run_time

    def records(self) -> DataFrame:
        """Public fields of the chosen batch's elements (no rows when no batch is accepted).

        They come from the batch's own stored files where it was landed, else from the landed tables.
        """
        if self.chosen is None:
            return landing.public_fields(self.tables.records()).limit(0)
        if self.stored is not None:
            return self.stored
        return landing.elements(landing.batch_rows(self.tables.pages(), self.tables.records(), self.snapshot_id))

    def written_records(self) -> DataFrame:
        """The records as a written table, for jobs that read them several times: the landed tables are scanned once."""
        if self._written is None:
            self._written = self.records() if self.stored is not None else materialize(self.records())
        return self._written

    def fact(self) -> DataFrame:
        """The anonymised fact, one row per element; each distinct job title is cleaned once."""
        if self._fact is None:
            self._fact = fact_ops.build_fact(self.written_records(), self.salt, self.prof)
        return self._fact

    def inputs(self) -> str:
        """A digest of all that the batch's outputs are made from: its records, the roster and the rules."""
        roster = self.tables.roster() if self.use_roster else None
        parts = [str(self.snapshot_id), content_digest(self.written_records()), "" if roster is None else content_digest(roster), repr(self.prof)]
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    def count_tables(self, fact: DataFrame | None = None) -> None:
        """Build the fact and roster count tables in one checkpointed job.

        The two grouped counts are stacked with a source tag, written once to
        the shared folder and split again; one small aggregate then gives both
        totals.  ``fact`` replaces the batch's own records, e.g. a fact read back
        after it was written.
        """
        counts = fact_ops.fact_counts(fact) if fact is not None else fact_ops.count_labels(self.records(), prof=self.prof)
        stacked = counts.withColumn("source", F.lit("fact"))
        roster = self.tables.roster() if self.use_roster else None
        if roster is not None:
            staff = fact_ops.count_roster_labels(roster, self.prof).withColumn("source", F.lit("roster"))
            stacked = stacked.unionByName(staff, allowMissingColumns=True)
        both = materialize(stacked)
        totals = {r["source"]: int(r["n"] or 0) for r in both.groupBy("source").agg(F.sum("n").alias("n")).collect()}
        self._fc = both.where(F.col("source") == F.lit("fact")).select(*fact_ops.FACT_DIMS, "n")
        self._fact_rows = totals.get("fact", 0)
        self._roster_rows = totals.get("roster", 0)
        self._rc = both.where(F.col("source") == F.lit("roster")).select(*fact_ops.ROSTER_DIMS, "n") if self._roster_rows else None
        self._counted = True

    def fact_counts(self) -> DataFrame:
        if not self._counted:
            self.count_tables()
        return self._fc

    def fact_rows(self) -> int:
        if not self._counted:
            self.count_tables()
        return self._fact_rows

    def roster_counts(self) -> DataFrame | None:
        """Roster counts, or None when there is no roster or it has no rows."""
        if not self._counted:
            self.count_tables()
        return self._rc

    def roster_rows(self) -> int:
        if not self._counted:
            self.count_tables()
        return self._roster_rows


def content_digest(df: DataFrame) -> str:
    """The number of rows and a sum of their hashes: the same for the same rows in any order."""
    hashed = F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(20,0)"))
    return "{}-{}".format(*df.agg(F.count("*"), hashed).first())


def batch_counts(tables: Tables) -> DataFrame:
    """Per-batch record and page counts, taken anew on each run.

    A batch can still gain records and pages after it was first seen, so no earlier count is trusted.
    Only the keys of the records are scanned: two narrow columns.
    """
    return materialize(landing.batch_stats(tables.pages(), landing.page_element_counts(tables.records())))


def manifest_of(tables: Tables) -> DataFrame:
    """The manifest: the recorded one while the tables' files are those last landed, else from counts taken anew."""
    store = Landing(tables.spark, tables.base)
    if store.is_current():
        return store.manifest()
    return landing.land_collection(tables.snapshots(), batch_counts(tables))


def choose_batch(manifest: DataFrame) -> Row | None:
    """The one-row choice of the batch to process, brought to the driver as a single row."""
    rows = landing.latest_snapshot(manifest).collect()
    return rows[0] if rows else None


def open_batch(
    spark: SparkSession, tables_dir: str, salt: str | None = None, prof: P.Profile = P.DEFAULT_PROFILE, use_roster: bool = True
) -> Batch:
    """Pick the latest accepted batch of the landed tables under ``tables_dir``."""
    tables, store = Tables(spark, tables_dir), Landing(spark, tables_dir)
    manifest = manifest_of(tables)
    chosen = choose_batch(manifest)
    stored = None
    if chosen is not None and "version" in manifest.columns:
        stored = store.batch(manifest.where(F.col("snapshot_id") == chosen["snapshot_id"]).first())
    return Batch(
        tables=tables,
        chosen=chosen,
        salt=salt if salt is not None else draw_salt(),
        run_time=datetime.now(timezone.utc),
        prof=prof,
        use_roster=use_roster,
        stored=stored,
    )


def open_sample_batch(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None, prof: P.Profile = P.DEFAULT_PROFILE
) -> Batch:
    """A locally supplied sample batch (source ``local_file:...``), taken without collection checks.

    Without an id the newest sample batch by landing time is used.  An unknown
    or non-sample id gives a batch with no records.
    """
    tables = Tables(spark, tables_dir)
    samples = tables.snapshots().where(F.col("source_endpoint").startswith("local_file:"))
    if snapshot_id is not None:
        samples = samples.where(F.col("snapshot_id") == F.lit(snapshot_id))
    rows = samples.orderBy(F.col("landed_at").desc(), F.col("snapshot_id").desc()).limit(1).collect()
    return Batch(
        tables=tables,
        chosen=rows[0] if rows else None,
        salt=draw_salt(),
        run_time=datetime.now(timezone.utc),
        prof=prof,
    )
