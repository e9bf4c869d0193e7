"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload on any cluster: adaptive execution re-plans
# joins and partition counts from runtime sizes, and timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "coverlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development, tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("COVERLENS_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediates, results and stored batches.

    It is the one named by ``spark.checkpoint.dir``, or else the one given to ``SparkContext.setCheckpointDir``.
    On a cluster either must name storage that every executor can reach.  Only a local session with
    neither gets a fresh folder of its own, which later calls find again.
    """
    context = spark.sparkContext
    named = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not named and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="coverlens-shared-"))
    # Spark checkpoints to a folder of the session's own inside the one it was given.
    return (named or context.getCheckpointDir().rstrip("/").rpartition("/")[0]).rstrip("/")


def fresh_subdir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder name under the shared folder (not created until written)."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def materialize(df):
    """Write an intermediate to the shared checkpoint folder and continue from the written copy.

    This cuts the lineage, so a lost executor re-reads the written copy instead
    of recomputing everything before it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
