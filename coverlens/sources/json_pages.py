"""Reading collected API pages stored as JSON files.

The root of a file tells what it is: an object is an envelope ``{count, next, results: [...]}`` (with
``metadata``, if it is a saved snapshot), an array is a bare list of records, and anything else
is an error.  An envelope without ``results`` holds no records.  Private fields are not in the declared
schemas, so they are never parsed into the plan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens.schemas import S, L, TS, struct

RECORD = struct(
    ("id", S), ("identificacao", struct(("lotacao", S), ("cargo", S))), ("requerimento", struct(("nivel_rsc_pretendido", S)))
)

ENVELOPE = struct(
    ("count", L),
    ("next", S),
    ("results", T.ArrayType(RECORD)),
    ("metadata", struct(("collected_at", TS), ("source_endpoint", S))),
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: its page number (the last number in its name), declared count and records.

    Each file is parsed whole in one task, so land many files rather than
    one large one.  A malformed file fails the read instead of being skipped.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    root = F.substring(F.regexp_replace("value", r"^[\s\uFEFF]+", ""), 1, 1)
    strict = {"mode": "FAILFAST"}
    wrong = F.raise_error(F.concat(F.lit("neither an object nor a list of records: "), F.col("page_file")))
    parsed = files.withColumn("page_file", F.col("_metadata.file_path")).withColumn("root", root).select(
        "page_file",
        "root",
        F.when(F.col("root") == "{", F.from_json("value", ENVELOPE, strict)).alias("envelope"),
        F.when(F.col("root") == "[", F.from_json("value", T.ArrayType(RECORD), strict))
        .when(F.col("root") != "{", wrong.cast(T.ArrayType(RECORD))).alias("list"),
    )
    number = F.regexp_extract("page_file", r"(\d+)\D*$", 1)
    return parsed.select(
        "page_file",
        F.when(number != F.lit(""), number.cast("long")).alias("page_no"),
        F.when(F.col("root") == "{", F.lit("envelope")).otherwise(F.lit("list")).alias("body_kind"),
        F.col("envelope.count").alias("declared_count"),
        F.col("envelope.next").alias("next_url"),
        F.col("envelope.metadata.collected_at").alias("collected_at"),
        F.col("envelope.metadata.source_endpoint").alias("source_endpoint"),
        F.coalesce("envelope.results", "list", F.array().cast(T.ArrayType(RECORD))).alias("results"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of every page with its 0-based position; duplicates are kept."""
    return pages.select("page_file", "page_no", F.posexplode("results").alias("position", "r")).select(
        "page_file", "page_no", "position", "r.*"
    )


def read_records(spark: SparkSession, path: str, now: datetime | None = None) -> DataFrame:
    """Records of saved pages or a snapshot, with ``collected_at`` from the envelope or the run time."""
    pages = read_pages(spark, path)
    run_time = F.lit(now or datetime.now(timezone.utc)).cast("timestamp")
    recs = pages.select(
        "page_file", "page_no", F.coalesce("collected_at", run_time).alias("collected_at"),
        F.posexplode("results").alias("position", "r"),
    )
    return recs.select("page_file", "page_no", "position", "r.*", "collected_at")


def consolidate_pages(pages: DataFrame, by=()) -> DataFrame:
    """The batch of a set of pages, or one for each value of ``by``: records collected, pages, and the first declared count.

    The declared count is that of the lowest-numbered page that declares one;
    ``complete`` holds when none is declared or it equals the records collected.
    """
    first = F.min(F.when(F.col("declared_count").isNotNull(), F.struct("page_no", "declared_count")))
    agg = pages.groupBy(*by).agg(
        F.coalesce(F.sum(F.size("results")), F.lit(0)).cast("long").alias("total_count"),
        F.count("*").alias("pages_fetched"),
        first.getField("declared_count").alias("declared_count"),
    )
    complete = F.col("declared_count").isNull() | (F.col("declared_count") == F.col("total_count"))
    return agg.select(
        "*", complete.alias("complete"), (F.col("total_count") > 0).alias("non_empty")
    ).withColumn("accepted", F.col("complete") & F.col("non_empty"))
