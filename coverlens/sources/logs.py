"""Append-only logs: small tables to which each run adds rows, the latest row of a key being the valid one."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append(rows: DataFrame, path: str) -> None:
    """Add rows in one file, so that readers see all of them or none; without rows nothing is written."""
    rows = rows.withColumn("recorded_at", F.current_timestamp())
    if not rows.isEmpty():
        rows.coalesce(1).write.mode("append").parquet(path)


def latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    """The last row of each key, or None when nothing is recorded yet."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return None
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max_by(F.struct(*rows.columns), "recorded_at").alias("row")).select("row.*")
