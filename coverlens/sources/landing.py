"""Landed collections: consolidating pages, the batch manifest and the batch to process.

A batch is one collection of the whole data set.  Its records are the
``raw_records`` rows on its ``api_pages``; rows equal in (page_id, position)
are copies of one element, while the same id at two positions counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens import profile as P

ELEMENT_KEY = ["page_id", "position"]


def public_fields(records: DataFrame) -> DataFrame:
    """Flatten the allowed public fields of each record; a null parent block gives nulls."""
    return records.select(
        "page_id",
        "position",
        F.col("id").cast("string").alias("id"),
        F.col("identificacao.lotacao").alias("lotacao"),
        F.col("identificacao.cargo").alias("cargo"),
        F.col("requerimento.nivel_rsc_pretendido").alias("nivel"),
    )


def elements(records: DataFrame) -> DataFrame:
    """One row per element: exact copies with the same (page_id, position) collapse to one.

    Copies are equal in every field, so removing equal rows is the same as
    keeping one row per (page_id, position); as a plain ``distinct`` it is a
    hash aggregate with a map-side partial step, hashed on every column, so a
    very large page still spreads over many tasks.
    """
    return records.distinct()


def page_element_counts(records: DataFrame) -> DataFrame:
    """Number of distinct elements per page."""
    return records.select(*ELEMENT_KEY).distinct().groupBy("page_id").agg(F.count("*").alias("n_records"))


def page_digests(records: DataFrame) -> DataFrame:
    """Number of distinct elements per page, with a digest of their public fields that ignores the order of rows."""
    el = elements(public_fields(records))
    return el.groupBy("page_id").agg(F.count("*").alias("n_records"), F.bit_xor(F.xxhash64(*el.columns)).alias("digest"))


def batch_stats(pages: DataFrame, per_page: DataFrame) -> DataFrame:
    """Per batch with pages: records, pages fetched and the declared count of the lowest page that has one.

    ``per_page`` comes from ``page_element_counts``, or from ``page_digests`` to give each batch a digest too.
    """
    p = pages.select("page_id", "snapshot_id", "page_no", "declared_count").join(per_page, "page_id", "left")
    first_declared = F.min(
        F.when(F.col("declared_count").isNotNull(), F.struct("page_no", "declared_count"))
    ).getField("declared_count")
    digest = [F.bit_xor("digest").alias("digest")] if "digest" in per_page.columns else []
    return p.groupBy("snapshot_id").agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("total_count"),
        F.count("*").alias("pages_fetched"),
        first_declared.alias("declared_count"),
        *digest,
    )


def land_collection(snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """The manifest: one row per landed batch with its counts and acceptance flags.

    A batch is complete when no count was declared or the declared count equals
    the records collected, non-empty when it has a record, and accepted when both.
    ``stats`` has the figures of ``batch_stats``; a digest there is kept.
    """
    m = snapshots.select("snapshot_id", "collected_at", "source_endpoint", "file_name", "landed_at").join(
        stats, "snapshot_id", "left"
    )
    total = F.coalesce(F.col("total_count"), F.lit(0)).cast("long")
    complete = F.col("declared_count").isNull() | (F.col("declared_count") == total)
    non_empty = total > 0
    return m.select(
        "snapshot_id",
        "collected_at",
        "source_endpoint",
        total.alias("total_count"),
        F.coalesce(F.col("pages_fetched"), F.lit(0)).cast("long").alias("pages_fetched"),
        "declared_count",
        complete.alias("complete"),
        non_empty.alias("non_empty"),
        (complete & non_empty).alias("accepted"),
        "file_name",
        "landed_at",
        *[c for c in stats.columns if c == "digest"],
    )


MANIFEST_COLUMNS = [
    "snapshot_id", "collected_at", "source_endpoint", "total_count", "pages_fetched",
    "declared_count", "complete", "non_empty", "accepted",
]


def file_priority(file_name) -> F.Column:
    """1 for the ``raw_latest.json`` copy, 2 for a stamped ``raw_*.json``, 3 for any ``*.json``."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        F.when(f == F.lit(P.LATEST_FILE_NAME), F.lit(1))
        .when(f.startswith("raw_") & f.endswith(".json"), F.lit(2))
        .when(f.endswith(".json"), F.lit(3))
    )


def latest_snapshot(manifest: DataFrame) -> DataFrame:
    """The accepted batch to process: best file-name priority, then newest landing, then largest id.

    The manifest has one row per landed batch, so the top-1 sort is a small
    ``TakeOrderedAndProject``.
    """
    m = manifest.where(F.col("accepted")).withColumn("priority", file_priority("file_name"))
    m = m.where(F.col("priority").isNotNull())
    return (
        m.orderBy(F.col("priority").asc(), F.col("landed_at").desc(), F.col("snapshot_id").desc())
        .limit(1)
        .select("snapshot_id", "file_name", "landed_at", "collected_at", F.col("priority").cast("int"))
    )


def rows_of(pages: DataFrame, records: DataFrame) -> DataFrame:
    """The record rows on some pages, which should be a small part of all.

    Besides the semi-join, the range of page ids is pushed down to the scan, which skips the files
    and row groups outside it: pages of one batch are numbered together.
    """
    ends = pages.agg(F.min("page_id").alias("low"), F.max("page_id").alias("high")).first()
    if ends["low"] is None:
        return records.limit(0)
    return records.where(F.col("page_id").between(ends["low"], ends["high"])).join(pages.select("page_id"), "page_id", "left_semi")


def batch_rows(pages: DataFrame, records: DataFrame, snapshot_id: int) -> DataFrame:
    """Public fields of one batch's record rows, exact copies still present."""
    return public_fields(rows_of(pages.where(F.col("snapshot_id") == F.lit(snapshot_id)), records))


def element_rows(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Public fields of every distinct element, with its batch and page number."""
    p = pages.select("page_id", "snapshot_id", "page_no")
    return elements(public_fields(records)).join(p, "page_id", "inner")


def public_projection(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Allowed public fields of every landed element, private fields dropped."""
    return element_rows(pages, records).select("snapshot_id", "id", "lotacao", "cargo", "nivel")


def consolidated_records(pages: DataFrame, records: DataFrame, chunk: int = 4096) -> DataFrame:
    """All elements of each batch in page order, numbered 1.. within the batch.

    The sequence number is a distributed prefix sum, so no batch is ever sorted
    in one task: each page's element count is offset by the elements of the
    earlier pages, found by chunking pages by page number, and each element adds
    its rank within its own page.
    """
    from pyspark.sql import Window

    el = elements(records.select("page_id", "position", F.col("id").cast("string").alias("id")))
    p = pages.select("page_id", "snapshot_id", "page_no")
    counts = page_element_counts(records).join(p, "page_id", "inner")
    counts = counts.withColumn("chunk", F.floor(F.col("page_no") / F.lit(chunk)))
    order = [F.col("page_no"), F.col("page_id")]
    within = Window.partitionBy("snapshot_id", "chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.withColumn("before_in_chunk", F.coalesce(F.sum("n_records").over(within), F.lit(0)))
    chunk_totals = counts.groupBy("snapshot_id", "chunk").agg(F.sum("n_records").alias("chunk_n"))
    earlier = Window.partitionBy("snapshot_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_totals = chunk_totals.withColumn(
        "before_chunk", F.coalesce(F.sum("chunk_n").over(earlier), F.lit(0))
    )
    offsets = counts.join(chunk_totals, ["snapshot_id", "chunk"]).select(
        "page_id", "snapshot_id", "page_no", (F.col("before_chunk") + F.col("before_in_chunk")).alias("offset")
    )
    in_page = Window.partitionBy("page_id").orderBy("position")
    el = el.withColumn("rank_in_page", F.row_number().over(in_page))
    return el.join(offsets, "page_id", "inner").select(
        "snapshot_id",
        "page_no",
        "position",
        (F.col("offset") + F.col("rank_in_page")).cast("long").alias("seq"),
        "id",
    )
