"""Ready-to-run jobs over a folder of the service's tables.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet`` and returns the
job's result as a DataFrame. Jobs with side outputs (ledger versions, rejects, reports, archives,
deliveries) write them under a fresh run folder in the cluster's shared checkpoint directory before
returning. The parameters each job fixes (time zone, top-k size, quotas, demonstration secrets) are
stated in its docstring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import hashing, requests as req, text, times
from cohortspark.operators import archive as ar
from cohortspark.operators import catalog as ca
from cohortspark.operators import cohort as co
from cohortspark.operators import deid as dd
from cohortspark.operators import pixels as px
from cohortspark.operators import private_tags as pt
from cohortspark.operators import pseudonyms as ps
from cohortspark.operators import quality as qu
from cohortspark.operators import selection as se
from cohortspark.operators import tagrules as tr
from cohortspark.operators import ledger as lg
from cohortspark.operators import salts as sl
from cohortspark.plans import deidentify as di
from cohortspark.plans import export as ex
from cohortspark.plans import populate as pop
from cohortspark.plans import release as rl
from cohortspark.plans import report as rp
from cohortspark.plans import reviews as rv
from cohortspark.streaming import audit as sa
from cohortspark.streaming import export as se_
from cohortspark.streaming import requests as sr
from cohortspark.plans.outputs import JobOutputs
from cohortspark.sources.ledger_store import LedgerStore
from cohortspark.sources.omop import join_omop_cohort, read_omop_extract, stamp_extract
from cohortspark.sources.tables import Tables
from cohortspark.workspace import list_names, new_run_dir

# Demonstration secrets for the bundled jobs; production callers pass their own HashSecrets.
DEMO_SECRETS = hashing.HashSecrets(key="demo-hash-key", local_salt="site-salt-1")


def demo_salts(projects: DataFrame) -> DataFrame:
    """Project salts of the demonstration settings: ``salt-`` followed by the project name."""
    return projects.select("project_name").distinct().withColumn(
        "salt", F.concat(F.lit("salt-"), F.col("project_name"))
    )


def _run(spark: SparkSession, name: str) -> tuple[str, JobOutputs]:
    root = new_run_dir(spark, name)
    return root, JobOutputs(spark, root + "/outputs")


def _next_run(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str, JobOutputs]:
    """The work folder of a job that later runs continue, and this run's own folder and outputs in it.
    Without ``work_dir`` a new one is begun."""
    work = (work_dir or new_run_dir(spark, name)).rstrip("/")
    root = f"{work}/runs/{len(list_names(spark, work + '/runs')) + 1:06d}"
    return work, root, JobOutputs(spark, root + "/outputs")


def _store(spark: SparkSession, t: Tables, root: str) -> LedgerStore:
    return LedgerStore(spark, root + "/ledger", t.images, t.extracts)


# ---------------------------------------------------------------- cohort


def read_cohort_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cohort rows from the cohort CSV cells; lines failing strict parsing go to rejects."""
    rows, rejects = co.read_cohort_rows(Tables(spark, tables_dir).cohort_lines)
    _, out = _run(spark, "read_cohort_csv")
    out.write("rejects", rejects)
    return rows.select(
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        "series_uid",
        "study_date",
        "procedure_occurrence_id",
        "extract_generated_timestamp",
        "pseudo_patient_id",
    )


def conform_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort CSV cells under the canonical column names, values unchanged."""
    return co.conform_cohort(Tables(spark, tables_dir).cohort_lines, "csv")


def clean_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort cells with trimmed study keys, rows that identify no study dropped."""
    return co.clean_cohort(Tables(spark, tables_dir).cohort_lines).select(*co.CSV_CELLS)


def dedupe_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cohort row per study key, the earliest study date winning."""
    cells = Tables(spark, tables_dir).cohort_lines
    typed = co.typed_cohort(co.conform_cohort(cells, "csv"))
    rows = co.identifies_study(
        typed.where(F.col("study_date").isNotNull() & F.col("procedure_occurrence_id").isNotNull())
    ).withColumn("pseudo_patient_id", F.coalesce("pseudo_patient_id", F.lit("")))
    return co.dedupe_cohort(rows).select(
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        "study_date",
        "procedure_occurrence_id",
        "series_uid",
        F.col("pseudo_patient_id").alias("participant_id"),
    )


def join_omop_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OMOP procedures joined to patient and procedure links, imaging procedures only."""
    t = Tables(spark, tables_dir)
    return join_omop_cohort(t.person_links, t.procedure_occurrence, t.procedure_occurrence_links)


def stamp_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every OMOP procedure stamped with the extract's project slug and time."""
    extract = read_omop_extract(spark, tables_dir)
    row = extract.summary_row()
    return stamp_extract(extract.procedures, row["cdm_source_name"], row["datetime"]).select(
        "procedure_occurrence_id",
        "procedure_date",
        "project_name",
        "extract_generated_timestamp",
        "pseudo_patient_id",
        "series_uid",
    )


def to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows that parse, as study request records with their query level."""
    rows, _ = co.read_cohort_rows(Tables(spark, tables_dir).cohort_lines)
    return co.to_requests(rows)


def order_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every study request with its dispatch rank."""
    return co.order_worklist(Tables(spark, tables_dir).study_requests)


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort date and extract-time texts, parsed strictly."""
    cells = Tables(spark, tables_dir).cohort_lines
    pairs = cells.select(
        text.trim_ws("study_date").alias("study_date_text"),
        text.trim_ws("extract_generated_timestamp").alias("timestamp_text"),
    ).distinct()
    return pairs.select(
        "study_date_text",
        "timestamp_text",
        times.parse_date("study_date_text").alias("study_date"),
        times.parse_zulu_timestamp("timestamp_text").alias("extract_generated_timestamp"),
    ).withColumn(
        "ok", F.col("study_date").isNotNull() & F.col("extract_generated_timestamp").isNotNull()
    )


def slugify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs of project names and extract times."""
    t = Tables(spark, tables_dir)
    s = t.extract_summary
    values = (
        t.cohort_lines.select(F.col("project_name").alias("value"))
        .unionByName(s.select(F.col("cdm_source_name").alias("value")))
        .unionByName(s.select(F.col("datetime").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", text.slugify("value").alias("slug"))


def split_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backslash-joined series lists as arrays."""
    t = Tables(spark, tables_dir)
    values = (
        t.study_requests.select(F.col("series_uid").alias("value"))
        .unionByName(t.cohort_lines.select(F.col("series_uid").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", text.split_series("value").alias("series"))


def request_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request as JSON, and whether it reads back unchanged."""
    r = Tables(spark, tables_dir).study_requests.dropDuplicates(["message_id", "attempt"])
    j = r.withColumn("json", req.request_json())
    back = req.parse_request_json(F.col("json"))
    same = F.lit(True)
    for f in req.REQUEST_FIELDS:
        same = same & back[f].eqNullSafe(F.col(f))
    return j.select("message_id", "attempt", "json", same.alias("roundtrip"))


def _hashed_mrns(t: Tables, algorithm: str) -> DataFrame:
    """Every trimmed MRN under every project with its digests of 64 and 16 characters."""
    values = (
        t.person_links.select(text.trim_ws("PrimaryMrn").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # Every value under every project: the projects side is a size-checked policy table.
    projects = demo_salts(t.project_policies)
    pairs = values.crossJoin(projects)
    long, short = (
        hashing.with_keyed_hash(pairs, "value", "salt", "digest", DEMO_SECRETS, length, algorithm).select(
            "project_name", "value", F.lit(length).alias("length"), "digest"
        )
        for length in (64, 16)
    )
    return long.unionByName(short)


def keyed_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed BLAKE2b hashes of every trimmed MRN under every project, at lengths 64 and 16.

    Demonstration secrets: key ``demo-hash-key``, local salt ``site-salt-1``, project salt
    ``salt-<project>``.
    """
    return _hashed_mrns(Tables(spark, tables_dir), "blake2b")


def keyed_hash_hmac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashes of ``keyed_hash`` as HMAC-SHA256, computed without Python workers."""
    return _hashed_mrns(Tables(spark, tables_dir), "hmac-sha256")


def ensure_salts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every cohort and policy project with its salt; missing salts minted and stored first. Later runs
    in the same ``work_dir`` find them there."""
    t = Tables(spark, tables_dir)
    projects = t.cohort_lines.select(text.trim_ws("project_name").alias("project_name")).unionByName(
        t.project_policies.select("project_name")
    )
    work = (work_dir or new_run_dir(spark, "ensure_salts")).rstrip("/")
    return sl.ensure_salts(projects, work + "/salts", 16)


# ---------------------------------------------------------------- ledger


def _ledger(t: Tables) -> DataFrame:
    return lg.read_ledger(t.images, t.extracts)


def _csv_keys(t: Tables) -> DataFrame:
    keys, _ = pop.csv_cohort_keys(t.cohort_lines)
    return keys


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-table ledger as one table with project slugs."""
    return _ledger(Tables(spark, tables_dir))


def new_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort study keys not yet in their project's ledger."""
    t = Tables(spark, tables_dir)
    return lg.new_studies(_csv_keys(t), _ledger(t)).select(
        "project_name", "mrn", "accession_number", "study_uid", "study_date", "procedure_occurrence_id"
    )


def pending_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort study keys new to the ledger or registered but not exported; ambiguous keys are
    written to a report."""
    t = Tables(spark, tables_dir)
    pending, ambiguous = lg.pending_studies(_csv_keys(t), _ledger(t))
    _, out = _run(spark, "pending_studies")
    out.write("ambiguous_keys", ambiguous)
    return pending.select(
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        "study_date",
        "procedure_occurrence_id",
        "registered",
    )


def register_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next ledger with every new cohort study registered, written as a new version."""
    t = Tables(spark, tables_dir)
    root, _ = _run(spark, "register_studies")
    store = _store(spark, t, root)
    images, extracts = store.tables()
    next_images, next_extracts, _ = lg.register_studies(_csv_keys(t), images, extracts)
    version = store.commit(next_images, next_extracts)
    new_images, new_extracts = store.tables(version)
    old_ids = images.select("image_id")
    view = lg.read_ledger(new_images, new_extracts)
    return view.join(old_ids.withColumn("_old", F.lit(True)), "image_id", "left").select(
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        "study_date",
        "pseudo_study_uid",
        "pseudo_patient_id",
        "exported_at",
        F.col("_old").isNull().alias("is_new"),
    )


def exported_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported ledger rows of every project that has an extract."""
    t = Tables(spark, tables_dir)
    return lg.exported_studies(_ledger(t), t.extracts.select(F.col("slug").alias("project_name"))).select(
        "image_id",
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        "pseudo_study_uid",
        "pseudo_patient_id",
        "exported_at",
    )


def export_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported and total ledger rows per project, plus the total row."""
    return lg.export_progress(_ledger(Tables(spark, tables_dir)))


def mark_exported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply delivery receipts for every pseudonymised study (and one unknown receipt,
    ``2.25.0``), all at 2025-02-01T00:00:00Z; writes the next ledger and the rejects."""
    t = Tables(spark, tables_dir)
    receipts = (
        t.images.where(F.col("pseudo_study_uid").isNotNull())
        .select("pseudo_study_uid")
        .distinct()
        .unionByName(spark.createDataFrame([("2.25.0",)], "pseudo_study_uid string"))
        .withColumn("exported_at", F.lit("2025-02-01T00:00:00Z").cast("timestamp"))
    )
    root, out = _run(spark, "mark_exported")
    store = _store(spark, t, root)
    images, extracts = store.tables()
    next_images, outcomes, rejects = lg.mark_exported(images, receipts)
    out.write("rejects", rejects)
    result = out.write("outcomes", outcomes)
    store.commit(next_images, extracts)
    return result


def build_linker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The radiology linker for the OMOP extract's project."""
    t = Tables(spark, tables_dir)
    return ex.linker_for_extract(read_omop_extract(spark, tables_dir), _ledger(t))


def pseudonym_collision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymous study UIDs shared by several ledger rows."""
    return lg.pseudonym_collisions(_ledger(Tables(spark, tables_dir)))


# ---------------------------------------------------------------- populate and export


def populate_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The populate job on the cohort CSV cells."""
    t = Tables(spark, tables_dir)
    root, out = _run(spark, "populate_from_csv")
    return pop.populate_from_csv(t.cohort_lines, _store(spark, t, root), out)


def populate_from_omop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The populate job on the OMOP extract."""
    t = Tables(spark, tables_dir)
    root, out = _run(spark, "populate_from_omop")
    extract = read_omop_extract(spark, tables_dir)
    return pop.populate_from_omop(extract, _store(spark, t, root), out, root + "/exports")


def plan_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All projects' pending work from the CSV cohort and the OMOP extract."""
    t = Tables(spark, tables_dir)
    work, ambiguous = pop.plan_extraction(
        _csv_keys(t), pop.omop_cohort_keys(read_omop_extract(spark, tables_dir)), _ledger(t)
    )
    _, out = _run(spark, "plan_extraction")
    out.write("ambiguous_keys", ambiguous)
    return work


def publish_public_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the OMOP extract's public tables; returns the manifest."""
    root, _ = _run(spark, "publish_public_extract")
    return ex.publish_public_extract(read_omop_extract(spark, tables_dir), root + "/exports")


def export_patient_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the radiology linker inside the published extract, then deliver the
    extract's tables to the project's table destination."""
    t = Tables(spark, tables_dir)
    root, out = _run(spark, "export_patient_data")
    extract = read_omop_extract(spark, tables_dir)
    return ex.export_patient_data(
        extract, _ledger(t), t.project_policies, root + "/exports", root + "/delivery", out
    )


# ---------------------------------------------------------------- archives and cache

ARCHIVE_TIME_ZONE = "Europe/London"


def match_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies each request's archive holds, by UID else by MRN and accession."""
    t = Tables(spark, tables_dir)
    return ar.match_studies(t.study_requests, t.dicom_instances)


def match_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series each request's archive holds, limited to the listed series."""
    t = Tables(spark, tables_dir)
    return ar.match_series(t.study_requests, t.dicom_instances)


def resolve_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request resolved through the primary-then-secondary cascade."""
    t = Tables(spark, tables_dir)
    return ar.resolve_archive(t.study_requests, t.dicom_instances)


def missing_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch list: archive instances of resolved requests that the cache lacks."""
    t = Tables(spark, tables_dir)
    return ar.missing_instances(t.study_requests, t.dicom_instances)


def cache_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and cache instance counts per resolved request's study."""
    t = Tables(spark, tables_dir)
    return ar.cache_completeness(t.study_requests, t.dicom_instances)


def cohort_not_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort CSV rows whose accession the cache lacks."""
    t = Tables(spark, tables_dir)
    return ar.cohort_not_cached(t.cohort_lines, t.dicom_instances).select(
        "procedure_id", "mrn", "accession_number", "project_name", "study_date", "study_uid"
    )


def flag_secondary_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary-archive requests deferred by the Europe/London daytime and weekend window."""
    t = Tables(spark, tables_dir)
    return ar.flag_secondary_window(t.study_requests, ARCHIVE_TIME_ZONE).select(
        "message_id", "attempt", "archive", "requested_at", "deferred"
    )


def route_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every request attempt; each outcome is also written to its own output."""
    t = Tables(spark, tables_dir)
    _, out = _run(spark, "route_outcomes")
    routed = out.write(
        "outcomes", ar.route_outcomes(t.study_requests, t.dicom_instances, ARCHIVE_TIME_ZONE),
        partition_by=["outcome"],
    )
    return routed.select("message_id", "attempt", "outcome", "next_priority")


def request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished messages waiting per archive queue."""
    t = Tables(spark, tables_dir)
    return ar.request_backlog(t.study_requests, t.dicom_instances)


def select_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached studies dated from 2023-01-01 up to but excluding 2024-01-01."""
    return ca.select_backfill(
        Tables(spark, tables_dir).dicom_instances, dt.date(2023, 1, 1), dt.date(2024, 1, 1)
    )


def latest_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog: latest copy per store and instance."""
    return ca.latest_instances(Tables(spark, tables_dir).dicom_instances).select(
        "store", "sop_uid", "received_at", "study_uid", "series_uid", "size_bytes", "path"
    )


def newest_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most recently updated cached studies."""
    return ca.newest_studies(Tables(spark, tables_dir).dicom_instances, 10)


def purge_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cache catalog without its 10 least recently updated studies; the purged studies are
    written as a side output."""
    remaining, purged = ca.purge_oldest(Tables(spark, tables_dir).dicom_instances, 10)
    _, out = _run(spark, "purge_oldest")
    out.write("purged_studies", purged)
    return remaining.select("sop_uid", "study_uid", "series_uid", "received_at", "path")


def retention_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached patients to recycle under a 200-patient quota and no byte quota."""
    return ca.retention_plan(Tables(spark, tables_dir).dicom_instances, max_bytes=0, max_patients=200)


# ---------------------------------------------------------------- selection


def _cached(t: Tables) -> DataFrame:
    return ca.cached_instances(t.dicom_instances)


def _under_policies(t: Tables) -> DataFrame:
    slim = _cached(t).select(*di.SELECTION_COLUMNS)
    return se.with_policy_checks(
        se.under_every_policy(slim, t.project_policies), slim, t.project_policies
    )


def filter_requested_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests paired with the cached instances of their studies, kept when the series is listed."""
    t = Tables(spark, tables_dir)
    return se.requested_pairs(t.study_requests, _cached(t))


def filter_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cached instance under every policy: is its manufacturer allowed?"""
    return _under_policies(Tables(spark, tables_dir)).select(
        "project_name", "sop_uid", "manufacturer", F.col("manufacturer_ok").alias("keep")
    )


def filter_series_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cached instance under every policy: does its series description pass the filters?"""
    return _under_policies(Tables(spark, tables_dir)).select(
        "project_name", "sop_uid", "series_description", F.col("description_ok").alias("keep")
    )


def filter_series_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cached instance under every policy: does its series number pass?"""
    return _under_policies(Tables(spark, tables_dir)).select(
        "project_name", "sop_uid", "series_number", F.col("number_ok").alias("keep")
    )


def filter_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cached instance under every policy: is its modality one of the project's?"""
    return _under_policies(Tables(spark, tables_dir)).select(
        "project_name", "sop_uid", "modality", F.col("modality_ok").alias("keep")
    )


def undersized_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached series smaller than a project's minimum series size."""
    t = Tables(spark, tables_dir)
    return se.undersized_series(_cached(t).select(*di.SELECTION_COLUMNS), t.project_policies)


def _deid(spark: SparkSession, t: Tables, images: DataFrame | None = None,
          extracts: DataFrame | None = None, instances: DataFrame | None = None,
          out: JobOutputs | None = None, salts: DataFrame | None = None) -> di.Deidentification:
    if out is None:
        _, out = _run(spark, "deidentification")
    return di.Deidentification(
        stage=out.stage,
        requests=t.study_requests,
        instances=instances if instances is not None else t.dicom_instances,
        pixel_frames=t.pixel_frames,
        policies=t.project_policies,
        tag_rules=t.tag_rules,
        images=images if images is not None else t.images,
        extracts=extracts if extracts is not None else t.extracts,
        salts=salts if salts is not None else demo_salts(t.project_policies),
        secrets=DEMO_SECRETS,
    )


def classify_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested cached instance with its first failing reason, or kept; requests whose
    project has no policy are written to a report."""
    t = Tables(spark, tables_dir)
    d = _deid(spark, t)
    _, out = _run(spark, "classify_instances")
    out.write("no_policy", d.no_policy)
    return d.classified.select("project_name", "sop_uid", "study_uid", "reason", "kept")


def skip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped instances per project, study and reason."""
    t = Tables(spark, tables_dir)
    return se.skip_summary(_deid(spark, t).classified)


def merge_tag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective operation per project, manufacturer (and none) and tag."""
    t = Tables(spark, tables_dir)
    manufacturers = (
        t.dicom_instances.select("manufacturer")
        .where(F.col("manufacturer").isNotNull())
        .unionByName(spark.createDataFrame([(None,)], "manufacturer string"))
    )
    return tr.merge_tag_rules(tr.rule_table(t.tag_rules), manufacturers).select(
        "project_name", "manufacturer", "tag", "op"
    )


def _annotated_all(t: Tables, projects: DataFrame) -> DataFrame:
    """Every cached instance under every given project, annotated with its effective rules."""
    pairs = _cached(t).crossJoin(projects.select("project_name").distinct())
    manufacturers = t.dicom_instances.select("manufacturer")
    return dd.with_annotations(tr.attach_rules(pairs, tr.rule_table(t.tag_rules), manufacturers))


def _acted_all(t: Tables) -> DataFrame:
    return di.act_on_headers(_cached(t), t.tag_rules, demo_salts(t.tag_rules), DEMO_SECRETS)


def enforce_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving header elements of every cached instance under every project's rules."""
    t = Tables(spark, tables_dir)
    rows = dd.element_rows(
        _annotated_all(t, t.tag_rules.select("project_name")), ["project_name", "sop_uid"]
    )
    return rows.select("project_name", "sop_uid", "path", "tag", "vr")


def apply_tag_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each surviving element's operation and new values."""
    return _acted_all(Tables(spark, tables_dir)).select(
        "project_name", "sop_uid", "path", "op", "vals", "new_uid"
    )


def replace_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements replaced by a dummy that suits their VR."""
    return (
        _acted_all(Tables(spark, tables_dir))
        .where(F.col("act") == "replace")
        .select("project_name", "sop_uid", "path", "vr", "vals")
    )


def remap_uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source UID marked for replacement, with its new UID per project."""
    t = Tables(spark, tables_dir)
    projects = t.tag_rules.select("project_name").distinct()
    rows = dd.element_rows(_annotated_all(t, projects), ["project_name", "sop_uid"])
    sources = (
        rows.where(F.col("act") == "replace_UID")
        .select("project_name", F.explode("source_vals").alias("source_uid"))
        .where(F.col("source_uid").isNotNull())
        .distinct()
        .join(demo_salts(projects), "project_name")
    )
    return sources.select(
        "project_name", "source_uid", hashing.derived_uid(F.col("source_uid"), F.col("salt"), DEMO_SECRETS).alias("new_uid")
    )


def hash_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements marked for keyed hashing with their hashed values; wrong-VR instances skipped."""
    return (
        _acted_all(Tables(spark, tables_dir))
        .where(F.col("op") == "secure-hash")
        .select("project_name", "sop_uid", "path", "vals", "skipped")
    )


def add_private_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every cached instance, under every project, with the project name in the private
    block of creator ``DEID RELEASE`` (group 0009, offset 01, required block 10)."""
    t = Tables(spark, tables_dir)
    pairs = _cached(t).crossJoin(t.project_policies.select("project_name"))
    return pt.add_private_tags(pairs, "0009", "DEID RELEASE", "01", "10", F.col("project_name")).select(
        "project_name", "sop_uid", "block", "added_tag", "outcome"
    )


def pixel_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ultrasound region rectangles of each instance's newest copy."""
    return px.pixel_regions(ca.newest_copy(Tables(spark, tables_dir).dicom_instances))


def mask_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked ultrasound frames, compressed or mis-sized data rejected."""
    t = Tables(spark, tables_dir)
    headers = ca.newest_copy(t.dicom_instances).where(F.col("modality") == "US")
    return px.mask_pixels(t.pixel_frames, headers)


# ---------------------------------------------------------------- quality and identity


def validate_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required attributes missing or empty in cached instances."""
    return qu.validate_instances(_cached(Tables(spark, tables_dir)))


def _introduced(t: Tables) -> DataFrame:
    ann = _annotated_all(t, t.project_policies.select("project_name"))
    return ann.select(
        "project_name", "sop_uid", "study_uid", F.explode(qu.introduced_issue_array(ann)).alias("i")
    ).select("project_name", "sop_uid", "study_uid", "i.module", "i.tag", "i.kind")


def introduced_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation issues de-identification introduces, per project and instance."""
    return _introduced(Tables(spark, tables_dir)).select(
        "project_name", "sop_uid", "module", "tag", "kind"
    )


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Introduced issues per project, study and module."""
    issues = _introduced(Tables(spark, tables_dir))
    return qu.validation_summary(
        issues.drop("study_uid"), issues.select("sop_uid", "study_uid").distinct()
    )


def shared_study_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level tags with one value across each cached study."""
    return qu.shared_study_tags(_cached(Tables(spark, tables_dir)))


def study_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient id, accession and study UID from every instance row's header."""
    return qu.study_identity(Tables(spark, tables_dir).dicom_instances)


def study_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cached study's identity from its first file."""
    return qu.study_header(Tables(spark, tables_dir).dicom_instances)


def audit_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per instance row; the rows are also appended to a CSV audit log."""
    audit = qu.audit_headers(Tables(spark, tables_dir).dicom_instances)
    root, _ = _run(spark, "audit_headers")
    # Every cell quoted; an empty value stays "" and a null would be \N, so the log reads back exactly.
    audit.write.mode("append").options(header="true", quoteAll="true", escape='"', nullValue="\\N").csv(
        root + "/audit_log"
    )
    return audit


# ---------------------------------------------------------------- de-identification pipeline


def resolve_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept study matched to its ledger row, with its outcome."""
    return _deid(spark, Tables(spark, tables_dir)).resolved


def assign_study_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reused or minted pseudonymous study UIDs; minted values are stored in a new ledger version
    before anything is released."""
    t = Tables(spark, tables_dir)
    d = _deid(spark, t)
    root, out = _run(spark, "assign_study_pseudonyms")
    assigned = out.write("study_pseudonyms", d.study_pseudonyms)
    ps.check_study_pseudonyms(assigned, d.ledger)
    store = _store(spark, t, root)
    store.commit(ps.ledger_with_pseudonyms(t.images, assigned, assigned.limit(0).select(
        "image_id", F.lit(None).cast("string").alias("pseudo_patient_id"))), t.extracts)
    return assigned.select("image_id", "project_name", "pseudo_study_uid", "reused")


def assign_patient_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger or hashed patient pseudonyms per ledger study, stored in a new ledger version."""
    t = Tables(spark, tables_dir)
    d = _deid(spark, t)
    root, out = _run(spark, "assign_patient_pseudonyms")
    assigned = out.write("patient_pseudonyms", d.patient_pseudonyms)
    store = _store(spark, t, root)
    store.commit(ps.ledger_with_pseudonyms(t.images, assigned.limit(0).select(
        "image_id", F.lit(None).cast("string").alias("pseudo_study_uid")), assigned), t.extracts)
    return assigned


def stamp_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept instances of ledger-resolved studies with the study UID and patient id they carry out."""
    d = _deid(spark, Tables(spark, tables_dir))
    ok = d.instance_outcomes.where(F.col("outcome") == "ok").select("project_name", "sop_uid", "image_id")
    return ok.join(d.study_pseudonyms.select("image_id", "pseudo_study_uid"), "image_id", "left").join(
        d.patient_pseudonyms.select("image_id", "pseudo_patient_id"), "image_id", "left"
    ).select(
        "project_name",
        "sop_uid",
        "image_id",
        F.col("pseudo_study_uid").alias("study_uid_out"),
        F.col("pseudo_patient_id").alias("patient_id_out"),
    )


def run_deidentification(d: di.Deidentification, store: LedgerStore, out: JobOutputs) -> DataFrame:
    """Write the private and released outputs of a de-identification run; returns its status rows.

    The new ledger version with pseudonyms is written first, so nothing is released under a
    pseudonym the ledger does not hold.
    """
    pseudo = out.write("study_pseudonyms", d.study_pseudonyms)
    ps.check_study_pseudonyms(pseudo, d.ledger)
    _, extracts = store.tables()
    store.commit(d.next_images, extracts)
    status = out.write("status", d.status)
    out.write("skips", status.where(F.col("status") != di.RELEASED))
    out.write("introduced_issues", d.introduced_issues)
    # What leaves the service lies apart from the private tables and holds no source value.
    public = JobOutputs(out.spark, out.root + "-released")
    new_values = dd.released_value_texts(F.col("vals"), F.col("new_uid")).alias("vals")
    public.write(
        "headers",
        d.released_elements.select("project_name", "new_sop_uid", "path", "tag", "vr", new_values, "bytes"),
        partition_by=["project_name"],
    )
    released = status.where(F.col("status") == di.RELEASED).select("project_name", "sop_uid")
    new_keys = d.released_elements.select("project_name", "sop_uid", "new_sop_uid").distinct()
    masking = d.policies.where("mask_pixels").select("project_name")
    public.write(
        "pixels",
        d.masked_pixels.where(F.col("status") == "masked")
        .join(released.join(masking, "project_name", "left_semi").join(new_keys, ["project_name", "sop_uid"]), "sop_uid")
        .select("project_name", "new_sop_uid", "masked_sum", "pixel_data"),
    )
    return status


def deidentify_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole de-identification job; one status row per requested cached instance."""
    t = Tables(spark, tables_dir)
    root, out = _run(spark, "deidentify_studies")
    store = _store(spark, t, root)
    images, extracts = store.tables()
    d = _deid(spark, t, images, extracts, out=out)
    status = run_deidentification(d, store, out)
    return status.select("project_name", "sop_uid", "study_uid", "status", "pseudo_study_uid", "pseudo_patient_id")


def export_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released studies per project and ledger row, and whether each can be sent."""
    d = _deid(spark, Tables(spark, tables_dir))
    return rl.export_units(d.status).select(
        "project_name", "image_id", "n_instances", "n_patients", "sendable"
    )


def route_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery manifest, also written partitioned by destination and project."""
    t = Tables(spark, tables_dir)
    d = _deid(spark, t)
    routes = rl.route_exports(rl.export_units(d.status), t.project_policies)
    _, out = _run(spark, "route_exports")
    written = out.write("manifest", routes, partition_by=["destination", "project_name"])
    return written.select("project_name", "image_id", "destination", "delivered", "subject", "experiment")


def write_study_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ZIP per sendable study under its project folder; returns the archive manifest."""
    t = Tables(spark, tables_dir)
    d = _deid(spark, t)
    root, out = _run(spark, "write_study_archives")
    units = rl.export_units(d.status).where("sendable")
    return rl.write_study_archives(d, units, root + "/archives", out.path("archives_manifest"))


def release_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source identifiers surviving in released header values (a clean release gives none)."""
    return rl.release_leak_check(_deid(spark, Tables(spark, tables_dir)))


def preview_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cohort study would get from the archives, and why the rest would be dropped."""
    t = Tables(spark, tables_dir)
    return rv.preview_extraction(_csv_keys(t), t.dicom_instances, t.project_policies)


def review_tag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each project's rules do to every header tag, and which tags identify patients."""
    t = Tables(spark, tables_dir)
    return rv.review_tag_rules(_cached(t), t.tag_rules, t.dicom_instances.select("manufacturer"))


def find_late_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported studies with images that arrived only after their export."""
    t = Tables(spark, tables_dir)
    return rv.find_late_instances(_ledger(t), t.dicom_instances, t.project_policies)


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether references between released images still lead to a released image."""
    return rv.check_references(_deid(spark, Tables(spark, tables_dir)))


# ---------------------------------------------------------------- streams and whole jobs


def stream_requests(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The streaming fetch job over the request queue: the instances to copy into the cache. A later run
    in the same ``work_dir`` reads only requests that arrived since and adds to the same list."""
    t = Tables(spark, tables_dir)
    work = (work_dir or new_run_dir(spark, "stream_requests")).rstrip("/")
    return sr.stream_requests(spark, f"{tables_dir}/study_requests.parquet", t.dicom_instances, work)


def stream_header_audit(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The streaming header audit over arriving instance rows. A later run in the same ``work_dir``
    audits only rows that arrived since."""
    t = Tables(spark, tables_dir)
    work = (work_dir or new_run_dir(spark, "stream_header_audit")).rstrip("/")
    return sa.stream_header_audit(
        spark, f"{tables_dir}/dicom_instances.parquet", t.dicom_instances.schema, work
    )


def _export(spark: SparkSession, t: Tables, d: di.Deidentification, status: DataFrame,
            store: LedgerStore, streams: str, out: JobOutputs) -> DataFrame:
    """Queue the released studies behind those of earlier runs and deliver what the stream under
    ``streams`` has not delivered yet."""
    routes = out.write("routes", rl.route_exports(rl.export_units(status), t.project_policies))
    routes.write.mode("append").parquet(streams + "/routes")

    def deliver(units: DataFrame, batch_id: int) -> None:
        rl.write_study_archives(d, units, streams + "/delivery", out.path(f"delivered/batch={batch_id}"))

    return se_.stream_export_once(spark, streams + "/routes", routes.schema, store, deliver, streams + "/export")


def _release(spark: SparkSession, t: Tables, requests: DataFrame, requests_path: str, store: LedgerStore,
             streams: str, out: JobOutputs, salts: DataFrame | None = None) -> DataFrame:
    """Fetch, de-identify, route and export once; returns the ledger rows newly exported. The fetch and
    export streams keep their place under ``streams``."""
    fetch = sr.stream_requests(spark, requests_path, t.dicom_instances, streams + "/fetch")
    instances = rl.cache_after_fetch(fetch, t.dicom_instances)
    images0, extracts0 = store.tables()
    d = _deid(spark, t, images0, extracts0, instances=instances, out=out, salts=salts)
    d.requests = requests
    status = run_deidentification(d, store, out)
    _export(spark, t, d, status, store, streams, out)
    after_images, after_extracts = store.tables()
    return rl.newly_exported(
        lg.read_ledger(images0, extracts0), lg.read_ledger(after_images, after_extracts)
    )


def release_requested_studies(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole request-to-release job: fetch, de-identify, deliver and mark the ledger. A later run in
    the same ``work_dir`` goes on from its ledger and streams and exports only what is new."""
    t = Tables(spark, tables_dir)
    work, _, out = _next_run(spark, "release_requested_studies", work_dir)
    requests_path = f"{tables_dir}/study_requests.parquet"
    return _release(spark, t, t.study_requests, requests_path, _store(spark, t, work), work, out)


def stream_export_once(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming export of routed studies, each once per project, over all runs in ``work_dir``."""
    t = Tables(spark, tables_dir)
    work, _, out = _next_run(spark, "stream_export_once", work_dir)
    store = _store(spark, t, work)
    d = _deid(spark, t, *store.tables(), out=out)
    return _export(spark, t, d, run_deidentification(d, store, out), store, work, out)


def retry_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds of requesting the pending cohort studies again until the exported count stops
    changing, at most five; one row per round run."""
    t = Tables(spark, tables_dir)
    root, out = _run(spark, "retry_until_stable")
    store = _store(spark, t, root)
    keys = _csv_keys(t)
    previous, rounds = 0, []
    for r in range(1, 6):
        images, extracts = store.tables()
        pending, _ = lg.pending_studies(keys, lg.read_ledger(images, extracts))
        round_out = JobOutputs(spark, f"{root}/round-{r}")
        pending = round_out.write("pending", pending)
        n_pending = pending.count()
        next_images, next_extracts, _ = lg.register_studies(keys, images, extracts)
        store.commit(next_images, next_extracts, tag=f"register-round-{r}")
        requests = round_out.write("requests", pop.requests_for_round(pending, r))
        _release(spark, t, requests, round_out.path("requests"), store, f"{root}/round-{r}", round_out)
        now_images, now_extracts = store.tables()
        n_exported = now_images.where(F.col("exported_at").isNotNull()).count()
        rounds.append((r, n_pending, n_exported))
        if n_exported == previous:
            break
        previous = n_exported
    return spark.createDataFrame(rounds, "round int, n_pending bigint, n_exported bigint")


def extract_omop_project(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """A project's whole run from its OMOP extract to the linked release; one row per linked procedure.

    Studies new to the ledger are registered, pending ones are fetched, de-identified and delivered, and
    the extract goes out with a linker to everything exported so far. ``newly_exported`` tells what this
    run added. Ledger, salts and extracts stay in ``work_dir``: a later run there goes on from them,
    exports only what is still pending and replaces the linker. Without ``work_dir`` a new one is begun.
    """
    t = Tables(spark, tables_dir)
    work, root, out = _next_run(spark, "extract_omop_project", work_dir)
    store = _store(spark, t, work)
    extract = read_omop_extract(spark, tables_dir)
    salts = sl.ensure_salts(t.project_policies, work + "/salts").select("project_name", "salt")
    pending = pop.populate_from_omop(extract, store, out, work + "/exports")
    requests = out.write("first_attempts", pop.requests_for_round(pending, 1))
    outcome = _release(spark, t, requests, out.path("first_attempts"), store, root, out, salts)
    ledger = store.view()
    linker = ex.export_patient_data(extract, ledger, t.project_policies, work + "/exports", root + "/delivery", out)
    added = (
        ledger.join(outcome.where("newly_exported").select("image_id"), "image_id", "left_semi")
        .select("pseudo_study_uid").distinct().withColumn("_new", F.lit(True))
    )
    return linker.join(added, "pseudo_study_uid", "left").select(
        "procedure_occurrence_id", "pseudo_study_uid", F.col("_new").isNotNull().alias("newly_exported")
    )


def explain_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each requested study ended: released, held back and why, or not there."""
    t = Tables(spark, tables_dir)
    d = _deid(spark, t)
    return rp.explain_requests(
        t.study_requests, d.cached, ar.resolve_archive(t.study_requests, t.dicom_instances), t.project_policies, d.status
    )


def extraction_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: cohort, registered, exported, pending and not-found counts, and policy."""
    t = Tables(spark, tables_dir)
    return rp.extraction_status_report(
        _csv_keys(t), _ledger(t), t.study_requests, t.dicom_instances, t.project_policies
    )
