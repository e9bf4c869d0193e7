"""Shared pieces of the streaming jobs: folders, idempotent micro-batch sinks and runs to completion."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from coverlens.session import fresh_subdir


def stream_dirs(spark: SparkSession, kind: str, checkpoint_dir: str | None, out_dir: str | None) -> tuple[str, str]:
    """Checkpoint and output folders: fresh ones under the shared folder, unless a checkpoint is given to restart from.

    The output stays beside its checkpoint unless it has a folder of its own, so a restart finds its earlier answers.
    """
    if checkpoint_dir is None:
        checkpoint_dir = f"{out_dir or fresh_subdir(spark, kind)}/checkpoint"
    return checkpoint_dir, out_dir or f"{checkpoint_dir.rstrip('/')}-out"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch under its own id, overwriting a replay of the same batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All micro-batches written under a folder (none yet gives no rows)."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to consume all input, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
