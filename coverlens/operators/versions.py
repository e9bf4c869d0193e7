"""What the landed data set held, and what was public, at any point of its history.

Each batch is a full copy of the data set, and most records stay the same from one to the next.  Validity
intervals store each record once for as long as it stays, and the batch that was public at a given
time follows from the landing times alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators import explore
from coverlens.sources.landing import file_priority

CONTENT = ["id", "lotacao", "cargo", "nivel"]
DAY = 86_400_000_000


def numbered_batches(manifest: DataFrame) -> DataFrame:
    """The accepted batches numbered from 1 in order of collection (of landing where that time is null), ties by id."""
    order = Window.orderBy(F.coalesce("collected_at", "landed_at"), "snapshot_id")
    return manifest.where("accepted").select("snapshot_id", F.row_number().over(order).cast("long").alias("n"))


def validity_intervals(batches: DataFrame, elements: DataFrame) -> DataFrame:
    """One row for each longest run of consecutive batches that hold the same content equally often.

    ``batches`` comes from ``numbered_batches``; ``elements`` holds their records.  Besides the run's first and last
    batch, ``first_n`` and ``last_n`` give their numbers.  Texts are compared exactly, and null equals null.
    """
    held = elements.groupBy("snapshot_id", *CONTENT).agg(F.count("*").alias("copies")).join(batches, "snapshot_id")
    # Within a run the batch's number and its row number grow together, so their difference stays the same.
    same = Window.partitionBy(*CONTENT, "copies").orderBy("n")
    runs = held.withColumn("_run", F.col("n") - F.row_number().over(same)).groupBy(*CONTENT, "copies", "_run")
    ends = runs.agg(F.min(F.struct("n", "snapshot_id")).alias("a"), F.max(F.struct("n", "snapshot_id")).alias("b"))
    return ends.select(
        *CONTENT, F.col("a.snapshot_id").alias("first_snapshot_id"), F.col("b.snapshot_id").alias("last_snapshot_id"),
        "copies", (F.col("b.n") - F.col("a.n") + 1).alias("batches"), F.col("a.n").alias("first_n"), F.col("b.n").alias("last_n"),
    )


def content_at(intervals: DataFrame, n: int) -> DataFrame:
    """The records of batch number ``n``, each as often as the batch held it."""
    valid = intervals.where((F.col("first_n") <= n) & (F.col("last_n") >= n))
    return valid.select(*CONTENT, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")


def public_periods(manifest: DataFrame) -> DataFrame:
    """From when to when (microseconds, the end excluded, null if open) which batch was the one to process.

    At each landing the choice is made anew among the accepted batches landed so far, by file-name
    priority, then newest landing, then largest id.
    """
    m = manifest.where("accepted").withColumn("_rank", -file_priority("file_name")).where("_rank is not null")
    so_far = Window.orderBy("landed_at").rangeBetween(Window.unboundedPreceding, 0)
    best = F.max(F.struct("_rank", "landed_at", "snapshot_id", "total_count")).over(so_far)
    chosen = m.select(F.unix_micros("landed_at").alias("since"), best.alias("best")).distinct()
    return chosen.select("since", F.lead("since").over(Window.orderBy("since")).alias("until"), "best.snapshot_id", "best.total_count")


def figures_as_of(manifest: DataFrame, counts: DataFrame, requests: DataFrame) -> DataFrame:
    """For every view request, the figures of the batch that was public when it was made.

    ``counts`` holds each accepted batch's records by published labels in ``n``.  Periods are matched to
    requests by day and then by time, so no request meets more periods than began or ended on its day.
    A request before the first landing gets nulls; one whose filters nothing passes gets zeros.
    """
    asked = explore.request_keys(requests).select("request_id", *explore.KEY, F.unix_micros("requested_at").alias("at"))
    asked = asked.withColumn("day", F.floor(F.col("at") / DAY))
    last = asked.agg(F.max("day")).first()[0] or 0
    first_day = F.floor(F.col("since") / DAY)
    last_day = F.least(F.floor(F.col("until") / DAY), F.lit(last))
    periods = public_periods(manifest).where(first_day <= last).withColumn("day", F.explode(F.sequence(first_day, last_day)))
    during = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found = asked.alias("r").join(periods.alias("p"), (F.col("r.day") == F.col("p.day")) & during, "left").drop("day")
    units = counts.groupBy("snapshot_id", "campus", "tipo_campus").agg(F.sum("n").alias("total_processos"))
    figures = explore.key_stats(units, ["snapshot_id"])

    def known(figure: str) -> F.Column:
        return F.when(F.col("snapshot_id").isNotNull(), F.coalesce(figure, F.lit(0))).cast("long")

    return found.join(figures, ["snapshot_id", *explore.KEY], "left").select(
        "request_id", "snapshot_id", F.col("total_count").alias("total_geral"),
        known("key_total").alias("total_processos"), known("key_active").alias("active_units"),
    )
