"""A session without any setting of its own can run the jobs that store intermediate tables."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from coverlens.plans import jobs
from coverlens.session import shared_dir

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
if sys.argv[2]:
    spark.sparkContext.setCheckpointDir(sys.argv[2])
rows = jobs.institution_totals(spark, sys.argv[1]).count()
assert shared_dir(spark) == shared_dir(spark)
print("ROWS", rows, shared_dir(spark))
"""


def _run(tables: str, folder: str) -> str:
    # An empty folder of settings hides those of this machine.
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="coverlens-conf-")}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, tables, folder], env=env | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300
    )
    assert "ROWS 1 " in done.stdout, done.stderr[-2000:]
    return done.stdout.split()[-1]


def test_fresh_session_without_settings(data_dir):
    assert "coverlens-shared-" in _run(f"{data_dir}/sf0.001", "")


def test_folder_given_to_the_context(data_dir, scratch):
    assert _run(f"{data_dir}/sf0.001", scratch).removeprefix("file:") == scratch
