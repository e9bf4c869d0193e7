"""Answer dashboard view requests as they arrive on a stream.

The published aggregates are a static table; each micro-batch of new requests
is answered against it and written under its batch id.  Request ids are
de-duplicated with streaming state kept in the checkpoint, so a request that
arrives twice, late or out of order is answered exactly once, also across a
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlens import schemas
from coverlens.operators import explore
from coverlens.session import materialize
from coverlens.sources.tables import Tables
from coverlens.streaming.common import read_batches, run_to_end, stream_dirs, write_batch

ANSWER_COLUMNS = ["request_id", "total_processos", "active_units", "table_rows", "first_label", "first_grp"]
ANSWER_SCHEMA = (
    "request_id long, total_processos long, active_units long, table_rows long, first_label string, first_grp string"
)


def answer_stream(
    tables: Tables,
    units: DataFrame,
    jobs: DataFrame,
    checkpoint_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming query that answers requests read from ``requests_path``."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    requests = tables.stream("view_requests", schemas.VIEW_REQUESTS, **options).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch(explore.dashboard_answers(units, jobs, batch), out_dir, batch_id)

    return (
        requests.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_dashboard_answers(
    spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Answer every view request of the stream; the answers once all input is consumed."""
    from coverlens.plans.refresh import explored_rows

    ckpt, out = stream_dirs(spark, "dashboard-stream", checkpoint_dir, out_dir)
    units, jobs = explored_rows(spark, tables_dir)
    units, jobs = materialize(units), materialize(jobs)
    run_to_end(answer_stream(Tables(spark, tables_dir), units, jobs, ckpt, out))
    answers = read_batches(spark, out, ANSWER_SCHEMA)
    return answers.select(*ANSWER_COLUMNS)
