"""Landing collected JSON files: page bodies of API collections, and sample files supplied by hand.

Below the folder, ``<batch>/*.json`` are the pages of one collection and ``samples/<batch>.json`` is a sample,
which skips the collection checks.  The public fields of all accepted records are stored first, by source; then
one manifest row is recorded for each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.plans.landing import new_name
from coverlens.session import materialize
from coverlens.sources import json_pages, logs

SOURCE = ["kind", "snapshot_id"]


def land_files(spark: SparkSession, folder: str, collections: DataFrame, out_dir: str) -> DataFrame:
    """Land every file under ``folder``; the manifest, one row for each collection and each sample.

    ``collections`` names the endpoint of each batch (snapshot_id, source_endpoint).  Records are stored under
    ``out_dir/records/version=V``, and manifest rows with that version under ``out_dir/manifest``.
    """
    sample = F.regexp_extract("page_file", r"/samples/(\d+)\.json$", 1)
    batch = F.regexp_extract("page_file", r"/(\d+)/[^/]*$", 1)
    pages = materialize(
        json_pages.read_pages(spark, folder)
        .withColumn("kind", F.when(sample != "", F.lit("sample")).otherwise(F.lit("pages")))
        .withColumn("snapshot_id", F.when(sample != "", sample).otherwise(batch).cast("long"))
    )
    version = new_name()
    manifest = json_pages.consolidate_pages(pages, SOURCE).join(collections, "snapshot_id", "left").select(
        *SOURCE,
        F.when(F.col("kind") == "sample", F.format_string("local_file:samples/%d.json", "snapshot_id")).otherwise(F.col("source_endpoint")).alias("source_endpoint"),
        F.current_timestamp().alias("collected_at"), "total_count", "pages_fetched",
        (F.col("accepted") | (F.col("kind") == "sample")).alias("accepted"),
    )
    manifest = materialize(manifest)
    kept = pages.join(manifest.where("accepted").select(*SOURCE), SOURCE, "left_semi")
    records = kept.select(*SOURCE, "page_no", F.posexplode("results").alias("position", "r")).select(
        *SOURCE, "page_no", "position", "r.id", "r.identificacao.lotacao", "r.identificacao.cargo", F.col("r.requerimento.nivel_rsc_pretendido").alias("nivel")
    )
    # Each source's records meet in few tasks, and so in few files; large sources are split.
    records.hint("rebalance", *SOURCE).write.partitionBy(*SOURCE).parquet(f"{out_dir}/records/version={version}")
    logs.append(manifest.withColumn("version", F.when(F.col("accepted"), F.lit(version))), f"{out_dir}/manifest")
    return manifest
