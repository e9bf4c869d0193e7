"""The compact history: every accepted batch in one table of validity intervals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coverlens.operators import versions
from coverlens.plans.landing import Landing
from coverlens.session import fresh_subdir


@dataclass
class CompactHistory:
    """A written history: the intervals, and beside them which number each batch has."""

    spark: SparkSession
    path: str

    def intervals(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/intervals")

    def batch(self, snapshot_id: int) -> DataFrame:
        """The public records of one accepted batch, rebuilt from the history alone; no rows for any other id."""
        row = self.spark.read.parquet(f"{self.path}/batches").where(f"snapshot_id = {int(snapshot_id)}").first()
        return versions.content_at(self.intervals(), 0 if row is None else row["n"])


def compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> CompactHistory:
    """Write the history of all accepted batches to a new folder.

    Rows are sorted by the stretch that they cover, so that rebuilding a batch skips most of those outside it.
    """
    store = Landing(spark, tables_dir)
    records = store.accepted_records()
    batches = versions.numbered_batches(store.manifest())
    history = CompactHistory(spark, out_dir or fresh_subdir(spark, "history"))
    batches.write.parquet(f"{history.path}/batches")
    intervals = versions.validity_intervals(spark.read.parquet(f"{history.path}/batches"), records)
    intervals.sortWithinPartitions("first_n", "last_n").write.parquet(f"{history.path}/intervals")
    return history
