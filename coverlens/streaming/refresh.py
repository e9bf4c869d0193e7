"""Refresh the published coverage whenever a new batch lands in the manifest.

The manifest is read as a stream.  Each micro-batch adds its rows to the
manifest seen so far, picks the latest accepted batch among them and publishes
that batch's outputs in place of the earlier ones.  Batches are whole collections,
so results are replaced, never added up.  A batch that the current run
already holds is not published again, so a replay changes nothing and a restart
resumes from the checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import schemas
from coverlens.functions.privacy import draw_salt
from coverlens.plans.context import Batch, batch_counts, choose_batch
from coverlens.plans.refresh import publish_once, publish_root_for
from coverlens.sources import landing
from coverlens.sources import published as pubio
from coverlens.sources.published import PublishRoot
from coverlens.sources.tables import Tables
from coverlens.streaming.common import read_batches, run_to_end, stream_dirs, write_batch


def snapshot_stream_refresh(
    spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None, out_dir: str | None = None,
    root: PublishRoot | None = None,
) -> DataFrame:
    """Keep the published set current as batches land; its unit coverage once all input is consumed."""
    tables, root = Tables(spark, tables_dir), root or publish_root_for(spark, tables_dir)
    ckpt, out = stream_dirs(spark, "refresh-stream", checkpoint_dir, out_dir)
    stream = tables.stream("snapshots", schemas.SNAPSHOTS).dropDuplicates(["snapshot_id"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/seen", batch_id)
        seen = read_batches(spark, f"{out}/seen", schemas.SNAPSHOTS).drop("batch_id")
        chosen = choose_batch(landing.land_collection(seen, batch_counts(tables)))
        if chosen is not None:
            publish_once(Batch(tables=tables, chosen=chosen, salt=draw_salt(), run_time=datetime.now(timezone.utc)), root)

    query = (
        stream.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    current = root.current()
    if current is None:
        return spark.createDataFrame([], schemas.UNIT_COVERAGE)
    units = pubio.read_set(spark, root.run_dir(current["run_id"])).get(pubio.UNITS)
    # Without a roster the published table has no staff figures: nobody on the roster, and a rate of 0.
    return units.select(*[
        F.col(f.name) if f.name in units.columns else F.lit(0).cast(f.dataType).alias(f.name) for f in schemas.UNIT_COVERAGE.fields
    ])
