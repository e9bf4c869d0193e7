"""Rebuild the published outputs of every accepted batch, after a change of rules or roster.

All batches are built together: each output is one table with a partition for each batch, under
``history/runs/R/<output>/snapshot_id=N``.  A batch's set becomes valid by its row in the log ``history/sets``, written after
all outputs are checked, so it is complete or absent.  The set published for readers stays as it is.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlens import profile as P
from coverlens.functions.privacy import draw_salt
from coverlens.operators import coverage, history
from coverlens.operators import fact as fact_ops
from coverlens.operators.summary import summary_document
from coverlens.plans.context import iso_utc
from coverlens.plans.landing import Landing
from coverlens.plans.refresh import publish_root_for
from coverlens.session import materialize
from coverlens.sources import logs
from coverlens.sources import published as pubio
from coverlens.sources.published import PublishRoot
from coverlens.sources.tables import Tables

BATCH = ["snapshot_id"]


def iso_text(time: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC, with microseconds where there are any."""
    text = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, r"\.000000$", ""), F.lit("+00:00"))


def outputs_by_batch(manifest: DataFrame, records: DataFrame, counts: DataFrame, roster: DataFrame, prof: P.Profile) -> dict[str, DataFrame]:
    """The five outputs of all accepted batches, each with ``snapshot_id``; pseudonyms have a salt for each batch."""
    staff = roster.agg(F.sum("n")).first()[0] or 0
    now = datetime.now(timezone.utc)
    units = history.coverage_history(manifest, counts, roster).withColumn("total", F.col("total_processos")).drop("collected_at")
    jobs = history.against_roster(manifest, counts, roster, coverage.JOB_KEYS, "total_avaliados").drop("collected_at")
    if not staff:
        units = units.drop("total_ativos", "taxa_adesao_pct")
        jobs = counts.groupBy(*BATCH, *coverage.JOB_KEYS).agg(F.sum("n").cast("long").alias("total"))
    institution = history.institution_history(manifest, counts, staff, prof).withColumn(
        "coletado_em", iso_text(F.coalesce("collected_at", F.lit(now).cast("timestamp")))
    ).drop("collected_at")
    long = counts.select(*BATCH, "n", *coverage.DISTRIBUTION_DIMS).unpivot([*BATCH, "n"], coverage.DISTRIBUTION_DIMS, "dimension", "value")
    # Every batch's jobs hold all those of the roster.
    job_source = jobs.where("total_ativos > 0") if staff else counts
    levels = counts.groupBy(*BATCH, "campus", "nivel_pretendido").agg(F.sum("n").cast("long").alias("n"))
    units, jobs, institution = materialize(units), materialize(jobs), materialize(institution)
    summary = summary_document(
        units, jobs, institution, history.grade_history(manifest, counts, roster, prof),
        long.groupBy(*BATCH, "dimension", "value").agg(F.sum("n").cast("long").alias("n")), levels,
        generated_at=iso_utc(now), collected_at=F.col("coletado_em"), job_source=job_source, by=BATCH,
    )
    return {
        pubio.FACT: fact_ops.build_fact(records, draw_salt(), prof, keep=BATCH, scope=BATCH[0]),
        pubio.UNITS: units,
        pubio.JOB_LEVELS: counts.groupBy(*BATCH, *coverage.JOB_LEVEL_KEYS).agg(F.sum("n").cast("long").alias("total_processos")),
        pubio.INSTITUTION: institution.drop("coletado_em"),
        pubio.SUMMARY: summary,
    }


def write_by_batch(outputs: dict[str, DataFrame], run_dir: str) -> None:
    """Write each output once for all batches; an aggregate has one sorted file for each batch."""
    orders = {pubio.UNITS: coverage.unit_order(), pubio.JOB_LEVELS: coverage.job_level_order()}
    for name, df in outputs.items():
        spread = [F.pmod(F.xxhash64("id_anonimo"), F.lit(64))] if name == pubio.FACT else []
        rows = df.repartition(*BATCH, *spread).sortWithinPartitions(*BATCH, *orders.get(name, []))
        writer = rows.write.partitionBy(*BATCH)
        if name == pubio.SUMMARY:
            writer.json(f"{run_dir}/{name}")
        else:
            writer.options(**pubio.CSV_OPTIONS).csv(f"{run_dir}/{name}")


def read_by_batch(spark: SparkSession, run_dir: str, with_roster: bool) -> dict[str, DataFrame]:
    """The outputs of a run as stored, with ``snapshot_id``."""
    out = {}
    for name in pubio.OUTPUTS:
        schema = T.StructType([*pubio.table_schema(name, with_roster).fields, T.StructField(BATCH[0], T.LongType())])
        reader = spark.read.schema(schema)
        out[name] = reader.json(f"{run_dir}/{name}") if name == pubio.SUMMARY else reader.options(**pubio.CSV_READ_OPTIONS).csv(f"{run_dir}/{name}")
    return out


def check_by_batch(stored: dict[str, DataFrame], batches: DataFrame, terms=P.PII_TERMS) -> DataFrame:
    """One row per batch and output: rows read back, and the batch's verdict from the blocking checks.

    All five outputs must have rows, no column may suggest personal data, approval rates must lie in
    0..100, and each aggregate and the summary must add up to the batch's fact.
    """
    figures = None
    for name, df in stored.items():
        total = F.max("meta.total_geral_avaliados") if name == pubio.SUMMARY else F.sum("total_processos") if "total_processos" in df.columns else F.count("*")
        private = name != pubio.SUMMARY and any(term in c.lower() for c in df.columns for term in terms)
        bad = F.count_if(~F.col("taxa_deferimento").between(0, 100)) if "taxa_deferimento" in df.columns else F.lit(0)
        part = df.groupBy(*BATCH).agg(
            F.count("*").alias("row_count"), total.cast("long").alias("total"), (F.lit(not private) & (bad == 0)).alias("fine")
        ).withColumn("output", F.lit(name))
        figures = part if figures is None else figures.unionByName(part)
    expected = batches.select(*BATCH, F.explode(F.array(*[F.lit(n) for n in stored])).alias("output"))
    one = Window.partitionBy(*BATCH)
    fact_rows = F.max(F.when(F.col("output") == pubio.FACT, F.col("row_count"))).over(one)
    rows = expected.join(figures, [*BATCH, "output"], "left").withColumn("passed", F.col("fine") & (F.col("total") == fact_rows))
    approved = F.min(F.coalesce("passed", F.lit(False)).cast("int")).over(one) == 1
    return rows.select(
        *BATCH, "output", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.when(approved, F.lit(P.VERDICT_PASS)).otherwise(F.lit(P.VERDICT_FAIL)).alias("verdict"),
    )


def republish_history(
    spark: SparkSession, tables_dir: str, root: PublishRoot | None = None, prof: P.Profile = P.DEFAULT_PROFILE
) -> DataFrame:
    """Rebuild the outputs of every accepted batch with the present rules and roster; rows and verdict for each output.

    A batch that fails its checks, or is no longer accepted, has no valid set afterwards.
    """
    root = root or publish_root_for(spark, tables_dir)
    store, staff = Landing(spark, tables_dir), Tables(spark, tables_dir).roster()
    counts, records = store.label_counts(prof), store.accepted_records()
    manifest = materialize(store.manifest())
    batches = history.accepted_batches(manifest)
    if batches.isEmpty():
        return spark.createDataFrame([], "snapshot_id long, output string, row_count long, verdict string")
    roster = materialize(fact_ops.count_roster_labels(staff, prof)) if staff is not None else counts.select(*fact_ops.ROSTER_DIMS, "n").limit(0)
    run = f"r{uuid.uuid4().hex}"
    run_dir = f"{root.root}/history/runs/{run}"
    write_by_batch(outputs_by_batch(manifest, records, counts, roster, prof), run_dir)
    report = materialize(check_by_batch(read_by_batch(spark, run_dir, not roster.isEmpty()), batches, prof.pii_terms))
    valid = report.groupBy(*BATCH).agg(F.when(F.min("verdict") == P.VERDICT_PASS, F.lit(run)).alias("run"))
    known = logs.latest(spark, f"{root.root}/history/sets", BATCH)
    if known is not None:
        valid = valid.unionByName(known.join(valid, BATCH, "left_anti").select(*BATCH, F.lit(None).cast("string").alias("run")))
    logs.append(materialize(valid), f"{root.root}/history/sets")
    return report


def stored_set(root: PublishRoot, snapshot_id: int) -> dict[str, DataFrame] | None:
    """The valid outputs of one batch, or None where it has none."""
    sets = logs.latest(root.spark, f"{root.root}/history/sets", BATCH)
    row = None if sets is None else sets.where((F.col("snapshot_id") == snapshot_id) & F.col("run").isNotNull()).first()
    if row is None:
        return None
    run_dir = f"{root.root}/history/runs/{row['run']}"
    header = pubio.read_csv_header(root.spark, f"{run_dir}/{pubio.UNITS}") or []
    tables = read_by_batch(root.spark, run_dir, "total_ativos" in header)
    return {name: df.where(F.col("snapshot_id") == snapshot_id).drop("snapshot_id") for name, df in tables.items()}
