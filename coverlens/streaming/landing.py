"""Land batches continuously as page bodies and records arrive.

Two checkpointed streams land the page rows and the record elements,
each de-duplicated on its key with streaming state and written per micro-batch
(a replayed batch overwrites its own folder).  The manifest is then the batch
landing job over what has landed, so late, out-of-order or repeated arrivals
never change it and a restart never counts a batch twice; rows of batches not
yet recorded are appended to the manifest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlens import schemas
from coverlens.session import materialize
from coverlens.sources import landing, logs
from coverlens.sources.tables import Tables
from coverlens.streaming.common import read_batches, run_to_end, stream_dirs, write_batch

ELEMENT_SCHEMA = "page_id long, position int"


def _land(tables: Tables, name: str, schema, keys, columns, checkpoint_dir: str, out_dir: str):
    stream = tables.stream(name, schema).select(*columns).dropDuplicates(keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def record_manifest(manifest: DataFrame, path: str) -> None:
    """Record the manifest rows that are new or changed."""
    known = logs.latest(manifest.sparkSession, path, ["snapshot_id"])
    logs.append(manifest if known is None else manifest.exceptAll(known.select(manifest.columns)), path)


def snapshot_stream_landing(
    spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Land pages and records from streams; the manifest once all input is consumed."""
    t = Tables(spark, tables_dir)
    ckpt, out = stream_dirs(spark, "landing-stream", checkpoint_dir, out_dir)
    page_cols = [f.name for f in schemas.API_PAGES.fields]
    q_pages = _land(t, "api_pages", schemas.API_PAGES, ["page_id"], page_cols, f"{ckpt}/pages", f"{out}/pages")
    q_records = _land(
        t, "raw_records", schemas.RAW_RECORDS_PUBLIC, landing.ELEMENT_KEY, landing.ELEMENT_KEY,
        f"{ckpt}/records", f"{out}/records",
    )
    run_to_end(q_pages)
    run_to_end(q_records)
    pages = read_batches(spark, f"{out}/pages", schemas.API_PAGES)
    elements = read_batches(spark, f"{out}/records", ELEMENT_SCHEMA)
    manifest = materialize(landing.land_collection(t.snapshots(), landing.batch_stats(pages, landing.page_element_counts(elements))))
    record_manifest(manifest, f"{out}/manifest")
    return manifest.select(*landing.MANIFEST_COLUMNS)
