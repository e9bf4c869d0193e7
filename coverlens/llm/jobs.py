"""Corpus jobs over whole tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm import html_text, mixing, nearest_vectors, packing, periodic_runs, pii, quality, simhash, vector_groups
from coverlens.llm.toxicity import score_documents


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents, mixed by source."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document: four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), words=4, radius=4)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the exact patterns' spans."""
    found = pii.find_personal_data(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(pii.span_text("base"), 256).alias("base_sha256"), pii.span_text("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from two co-trained classifiers."""
    return quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all vectors that have a label in common and a cosine of 0.93 or more."""
    return vector_groups.group_vectors(read(spark, tables_dir, "embeddings"), threshold=0.93)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product found for every twentieth vector."""
    return nearest_vectors.nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def run_digest(found: DataFrame) -> DataFrame:
    """Per document, the number of its periodic runs, the longest of them, and digests of all runs and of the collapsed text."""
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), F.concat(r["period"].cast("string"), F.lit("\n"))))
    length = -F.col("first.shorter")
    return found.withColumn("first", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "first.start", length.alias("length"), "first.period",
        F.floor(1000 * length / F.col("first.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
