"""Runnable jobs: each takes a session and the folder of landed tables and returns a DataFrame.

Jobs that need the processed batch open it with ``open_batch``, which picks the
latest accepted batch, draws a fresh salt and checkpoints the small count
tables that the aggregates are summed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens import schemas
from coverlens.operators import coverage
from coverlens.operators import fact as fact_ops
from coverlens.plans.context import open_batch
from coverlens.plans.landing import Landing, land
from coverlens.session import materialize
from coverlens.sources import landing
from coverlens.sources.tables import Tables


# Landing -----------------------------------------------------------------------------------------


def land_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every batch (records of accepted ones stored by batch) and return its manifest rows."""
    return land(spark, tables_dir)


def consolidated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every batch, numbered in page order within its batch."""
    t = Tables(spark, tables_dir)
    return landing.consolidated_records(t.pages(), t.records())


def public_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public fields of every landed element; private fields are never read."""
    t = Tables(spark, tables_dir)
    return landing.public_projection(t.pages(), t.records())


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted batch that a daily refresh processes."""
    from coverlens.plans.context import manifest_of

    return landing.latest_snapshot(manifest_of(Tables(spark, tables_dir)))


def latest_snapshot_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public raw fields of the chosen batch's records, the input of the fact."""
    b = open_batch(spark, tables_dir, use_roster=False)
    return b.records().select(
        "id", "lotacao", "cargo", "nivel", F.lit(b.collected_at).cast("timestamp").alias("collected_at")
    )


# Normalisation -----------------------------------------------------------------------------------


def unit_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw posting with its unit code and type."""
    return fact_ops.unit_normalization(Tables(spark, tables_dir).records())


def job_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw job title of records and roster with its clean title and grade."""
    t = Tables(spark, tables_dir)
    return fact_ops.job_normalization(t.records(), t.roster())


def level_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw requested level with its label, substring order kept."""
    return fact_ops.level_normalization(Tables(spark, tables_dir).records())


def level_normalization_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw requested level with its label by whole Roman numerals."""
    return fact_ops.level_normalization(Tables(spark, tables_dir).records(), strict=True)


def normalized_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster with units and jobs normalised; empty when there is no roster."""
    r = Tables(spark, tables_dir).roster()
    return fact_ops.normalize_roster(r if r is not None else spark.createDataFrame([], schemas.STAFF_ROSTER))


def pseudonymize_ids(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Each distinct record id with a salted pseudonym; a fresh salt when none is given."""
    from coverlens.functions.privacy import draw_salt

    return fact_ops.pseudonymize_ids(Tables(spark, tables_dir).records(), salt or draw_salt())


def anonymized_fact(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """The anonymised fact of the chosen batch: one row per record, nothing private."""
    return open_batch(spark, tables_dir, salt=salt, use_roster=False).fact()


def unmatched_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw unit, job and level texts of the chosen batch that the rules leave without a counterpart."""
    b = open_batch(spark, tables_dir)
    staff = roster_counts(spark, tables_dir)
    return fact_ops.unmatched_labels(fact_ops.label_texts(b.records()), None if staff.isEmpty() else staff)


# Aggregates --------------------------------------------------------------------------------------


def fact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows counted by every published dimension."""
    return open_batch(spark, tables_dir, use_roster=False).fact_counts()


def roster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows counted by unit, type, job and grade."""
    r = Tables(spark, tables_dir).roster()
    return fact_ops.count_roster_labels(r if r is not None else spark.createDataFrame([], schemas.STAFF_ROSTER))


def unit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: staff on the roster, assessed applications, uptake and share of all applications."""
    b = open_batch(spark, tables_dir)
    rc = b.roster_counts()
    if rc is None:
        rc = b.fact_counts().limit(0).select(*fact_ops.ROSTER_DIMS, "n")
    return coverage.unit_coverage(b.fact_counts(), rc, b.fact_rows())


def unit_coverage_without_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: applications and share, with no roster read."""
    b = open_batch(spark, tables_dir, use_roster=False)
    return coverage.unit_coverage_without_roster(b.fact_counts(), b.fact_rows())


def unit_grade_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and grade: staff on the roster, applications and uptake."""
    b = open_batch(spark, tables_dir)
    rc = b.roster_counts()
    if rc is None:
        rc = b.fact_counts().limit(0).select(*fact_ops.ROSTER_DIMS, "n")
    return coverage.unit_grade_coverage(b.fact_counts(), rc)


def job_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and grade: staff on the roster, applications, uptake and share."""
    b = open_batch(spark, tables_dir)
    rc = b.roster_counts()
    if rc is None:
        rc = b.fact_counts().limit(0).select(*fact_ops.ROSTER_DIMS, "n")
    return coverage.job_coverage(b.fact_counts(), rc, b.fact_rows())


def job_totals_without_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per job and grade, with no roster read."""
    return coverage.job_totals_without_roster(open_batch(spark, tables_dir, use_roster=False).fact_counts())


def job_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per job, grade, level requested and level granted."""
    return coverage.job_level_counts(open_batch(spark, tables_dir, use_roster=False).fact_counts())


def institution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of institution-wide figures."""
    b = open_batch(spark, tables_dir)
    return coverage.institution_totals(b.fact_counts(), b.fact_rows(), b.roster_rows())


def grade_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster size, applications and uptake for grades C, D and E."""
    b = open_batch(spark, tables_dir)
    return coverage.grade_coverage(b.fact_counts(), b.roster_counts())


def distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of requested level, unit type and grade."""
    return coverage.distributions(open_batch(spark, tables_dir, use_roster=False).fact_counts())


def unit_level_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-by-level counts over the units and levels seen, zero-filled, in long form."""
    return coverage.unit_level_crosstab(open_batch(spark, tables_dir, use_roster=False).fact_counts())


# Landing checks and history -----------------------------------------------------------------------


def completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch with pages: records collected against the count the API declared."""
    from coverlens.operators import quality
    from coverlens.plans.context import batch_counts

    return quality.completeness(batch_counts(Tables(spark, tables_dir)))


def empty_batch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rejected when it holds no record."""
    from coverlens.operators import quality

    from coverlens.plans.context import manifest_of

    return quality.not_empty(manifest_of(Tables(spark, tables_dir)))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that occur at two or more elements of one batch."""
    from coverlens.operators import history

    t = Tables(spark, tables_dir)
    return history.duplicate_ids(t.pages(), t.records())


def late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that landed after a batch collected later."""
    from coverlens.operators import history

    return history.late_batches(Tables(spark, tables_dir).snapshots())


def _history(spark: SparkSession, tables_dir: str):
    """The manifest and every accepted batch's counts, brought up to date, and the roster's counts."""
    store = Landing(spark, tables_dir)
    counts = store.label_counts()
    return store.manifest(), counts, roster_counts(spark, tables_dir)


def coverage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit coverage for every accepted batch."""
    from coverlens.operators import history

    return history.coverage_history(*_history(spark, tables_dir))


def institution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institution-wide coverage for every accepted batch."""
    from coverlens.operators import history

    manifest, counts, roster = _history(spark, tables_dir)
    return history.institution_history(manifest, counts, roster.agg(F.sum("n")).first()[0] or 0)


def new_applications_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted batch and unit: applications new since the previous batch, and those gone."""
    from coverlens.operators import history

    store = Landing(spark, tables_dir)
    records = store.accepted_records()
    return history.new_applications(store.manifest(), records)


def record_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications that accepted batches lack although earlier and later ones hold them."""
    from coverlens.operators import history

    store = Landing(spark, tables_dir)
    records = store.accepted_records()
    return history.record_gaps(store.manifest(), records)


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New applications per unit and calendar month, with a running total."""
    from coverlens.operators import history

    store = Landing(spark, tables_dir)
    records = store.accepted_records()
    return history.monthly_series(store.manifest(), records)


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted batches as one table of validity intervals, from which each can be rebuilt."""
    from coverlens.plans import versions

    return versions.compact(spark, tables_dir).intervals().drop("first_n", "last_n")


def figures_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, the figures that were public when it was made."""
    from coverlens.operators import versions

    store = Landing(spark, tables_dir)
    counts = store.label_counts()
    return versions.figures_as_of(store.manifest(), counts, store.tables.view_requests())


def approx_distinct_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, the estimated number of distinct applications in the whole landed history."""
    from coverlens.operators import history

    return history.approx_distinct_ids(Tables(spark, tables_dir).records())


# Dashboard views ---------------------------------------------------------------------------------


def _coverage_rows(spark: SparkSession, tables_dir: str):
    """The batch, its unit rows and its job rows (roster figures included)."""
    b = open_batch(spark, tables_dir)
    rc = b.roster_counts()
    if rc is None:
        rc = b.fact_counts().limit(0).select(*fact_ops.ROSTER_DIMS, "n")
    # Both tables are small and each view joins them several times: keep them written once.
    units = materialize(coverage.unit_coverage(b.fact_counts(), rc, b.fact_rows()))
    jobs = materialize(coverage.job_coverage(b.fact_counts(), rc, b.fact_rows()))
    return b, units, jobs


def filter_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, the unit rows passing its type and unit filters."""
    from coverlens.operators import explore

    b, units, _ = _coverage_rows(spark, tables_dir)
    return explore.filter_units(units, b.tables.view_requests())


def search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, the table rows its search text matches."""
    from coverlens.operators import explore

    b, units, jobs = _coverage_rows(spark, tables_dir)
    return explore.search_rows(units, jobs, b.tables.view_requests())


def active_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, the units its rankings show."""
    from coverlens.operators import explore

    b, units, _ = _coverage_rows(spark, tables_dir)
    return explore.active_units(units, b.tables.view_requests())


def top_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, the 15 largest active units with rank and tier."""
    from coverlens.operators import explore

    b, units, _ = _coverage_rows(spark, tables_dir)
    return explore.top_units(units, b.tables.view_requests())


def filtered_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, filtered applications and active units."""
    from coverlens.operators import explore

    b, units, _ = _coverage_rows(spark, tables_dir)
    return explore.filtered_kpis(units, b.tables.view_requests())


def sort_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every view request, the order of its table rows under its sort."""
    from coverlens.operators import explore

    b, units, jobs = _coverage_rows(spark, tables_dir)
    return explore.sort_table(units, jobs, b.tables.view_requests())


def resolve_unit_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit row with a type from the lookup table, its own, or its code."""
    from coverlens.operators import explore

    b, units, _ = _coverage_rows(spark, tables_dir)
    return explore.resolve_unit_type(units, b.tables.unit_types())


def top_unit_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest units with their counts of levels VI, V and III."""
    from coverlens.operators import explore

    b, units, _ = _coverage_rows(spark, tables_dir)
    return explore.top_unit_levels(units, b.fact_counts())


def top_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten jobs with most applications."""
    from coverlens.operators import explore

    _, _, jobs = _coverage_rows(spark, tables_dir)
    return explore.top_jobs(jobs)


def unit_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit filter choices labelled with their counts."""
    from coverlens.operators import explore

    _, units, _ = _coverage_rows(spark, tables_dir)
    return explore.unit_facets(units)


def rate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uptake band of every unit and job row."""
    from coverlens.operators import explore

    _, units, jobs = _coverage_rows(spark, tables_dir)
    return explore.rate_bands(units, jobs)


def unit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column unit report (the no-roster figures when there is no roster)."""
    from coverlens.operators import explore

    b = open_batch(spark, tables_dir)
    rc = b.roster_counts()
    units = (
        coverage.unit_coverage(b.fact_counts(), rc, b.fact_rows())
        if rc is not None
        else coverage.unit_coverage_without_roster(b.fact_counts(), b.fact_rows())
    )
    return explore.unit_report(units)


def job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column job report (the no-roster figures when there is no roster)."""
    from coverlens.operators import explore

    b = open_batch(spark, tables_dir)
    rc = b.roster_counts()
    jobs = (
        coverage.job_coverage(b.fact_counts(), rc, b.fact_rows())
        if rc is not None
        else coverage.job_totals_without_roster(b.fact_counts())
    )
    return explore.job_report(jobs)


def modal_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent requested level and its share of all applications."""
    from coverlens.operators import explore

    b = open_batch(spark, tables_dir, use_roster=False)
    return explore.modal_level(coverage.distributions(b.fact_counts()), b.fact_rows())


def distribution_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value's share within its dimension."""
    from coverlens.operators import explore

    return explore.distribution_shares(coverage.distributions(open_batch(spark, tables_dir, use_roster=False).fact_counts()))


def summary_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline block of the summary as one row."""
    from coverlens.plans.refresh import Outputs

    b = open_batch(spark, tables_dir)
    return Outputs(b).meta().select("meta.*")


def headline_kpis(spark: SparkSession, tables_dir: str, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Unfiltered headline figures with the data time in a local time zone."""
    from coverlens.operators import explore

    return explore.headline_kpis(summary_meta(spark, tables_dir), tz)


# Refresh and the published set -------------------------------------------------------------------


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, check and publish the outputs of the latest accepted batch; one report row per output."""
    from coverlens.plans import refresh

    return refresh.daily_refresh(spark, tables_dir)


def republish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the published outputs of every accepted batch with the present rules and roster."""
    from coverlens.plans import republish

    return republish.republish_history(spark, tables_dir)


def k_anonymous_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the latest batch with rare combinations of labels grouped, and return what is published."""
    from coverlens.plans import release

    return release.release(spark, tables_dir)


def summary_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single value of the published summary document, one row each."""
    from coverlens.operators.summary import document_values
    from coverlens.sources.published import SUMMARY

    doc = _published(spark, tables_dir).get(SUMMARY)
    return document_values(doc if doc is not None else spark.createDataFrame([], schemas.SUMMARY))


def resume_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish an interrupted refresh, publishing one complete set exactly once."""
    from coverlens.plans import refresh

    return refresh.resume_daily_refresh(spark, tables_dir)


def sample_file_refresh(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Unit coverage of a locally supplied sample batch, without the collection checks."""
    from coverlens.plans.context import open_sample_batch

    b = open_sample_batch(spark, tables_dir, snapshot_id)
    rc = b.roster_counts()
    if rc is None:
        rc = b.fact_counts().limit(0).select(*fact_ops.ROSTER_DIMS, "n")
    out = coverage.unit_coverage(b.fact_counts(), rc, b.fact_rows())
    return out if b.chosen is not None else out.limit(0)


def _published(spark: SparkSession, tables_dir: str):
    from coverlens.plans import refresh
    from coverlens.sources.published import PublishedSet

    pub = refresh.chosen_set(spark, tables_dir)
    return pub if pub is not None else PublishedSet({}, {})


def outputs_present_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the five published outputs exists and has rows."""
    from coverlens.operators import quality

    return quality.outputs_present(spark, _published(spark, tables_dir)).drop("expected")


def pii_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No published table has a column whose name suggests personal data."""
    from coverlens.operators import quality
    from coverlens.sources.published import TABULAR

    pub = _published(spark, tables_dir)
    return quality.no_pii_columns(spark, {n: pub.headers.get(n) or [] for n in TABULAR}).drop("expected")


def totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published aggregate's application counts add up to the fact's rows."""
    from coverlens.operators import quality

    return quality.totals_match(spark, _published(spark, tables_dir))


def rate_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any approval-rate column of the published tables lies in 0..100."""
    from coverlens.operators import quality

    return quality.rate_range(spark, _published(spark, tables_dir)).drop("expected")


def summary_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary's headline total equals the fact's rows."""
    from coverlens.operators import quality

    return quality.summary_total(spark, _published(spark, tables_dir)).drop("target")


def publish_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All blocking checks over the published outputs with one verdict."""
    from coverlens.operators import quality

    return quality.validate(spark, _published(spark, tables_dir))


def small_cell_check(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Advisory list of published aggregate cells below ``k`` applications."""
    from coverlens.operators import quality
    from coverlens.sources.published import JOB_LEVELS, UNITS

    pub = _published(spark, tables_dir)
    if pub.get(UNITS) is None or pub.get(JOB_LEVELS) is None:
        return spark.createDataFrame([], "target string, label string, grp string, n long")
    return quality.small_cells(pub.get(UNITS), pub.get(JOB_LEVELS), k)


def published_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each dashboard view takes from the summary, or from its table when the list is empty."""
    from coverlens.sources.published import reload_views

    return reload_views(spark, _published(spark, tables_dir))


def published_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outputs to a fresh run folder and compare what is read back with what was written."""
    from coverlens.plans import refresh

    return refresh.round_trip(spark, tables_dir)


def private_value_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No private value of the chosen batch appears as a cell of a published table."""
    from coverlens.operators import quality
    from coverlens.plans.context import choose_batch, manifest_of

    t = Tables(spark, tables_dir)
    chosen = choose_batch(manifest_of(t))
    pub = _published(spark, tables_dir)
    private = t.records(private=True)
    if chosen is None:
        private = private.limit(0)
    else:
        pages = t.pages().where(F.col("snapshot_id") == F.lit(chosen["snapshot_id"]))
        private = private.join(pages.select("page_id"), "page_id", "left_semi")
    return quality.private_value_leaks(spark, pub, private)


def dashboard_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged view request from the published aggregates."""
    from coverlens.operators import explore
    from coverlens.plans import refresh

    units, jobs = refresh.explored_rows(spark, tables_dir)
    return explore.dashboard_answers(units, jobs, Tables(spark, tables_dir).view_requests())


def grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uptake of grades C, D and E for every accepted batch, against one roster."""
    from coverlens.operators import history

    return history.grade_history(*_history(spark, tables_dir))


def unit_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested-level counts per unit for every accepted batch."""
    from coverlens.operators import history

    manifest, counts, _ = _history(spark, tables_dir)
    return history.unit_level_history(manifest, counts)