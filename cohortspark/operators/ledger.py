"""The study ledger: which studies each project has registered, pseudonymised and released.

The ledger is two tables: ``extracts(extract_id, slug)`` and ``images(image_id, extract_id, mrn,
accession_number, study_uid, study_date, pseudo_study_uid, pseudo_patient_id, exported_at)``. Joined,
each image row gets its project (the slug). There is no unique business key: the same study key may be
registered twice in one project, which the operators report instead of hiding.

Study keys compare exactly, and a null ledger UID equals a blank cohort UID. Every lookup first
aggregates the ledger to one row per key, so a join never multiplies cohort rows and a key held by
many ledger rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.text import sql_trim
from cohortspark.operators.cohort import COHORT_KEYS_SQL, STUDY_KEY
from cohortspark.sources.omop import JOIN_OMOP_COHORT_SQL
from cohortspark.operators.frames import ranked

LEDGER_COLUMNS = [
    "image_id",
    "project_name",
    "mrn",
    "accession_number",
    "study_uid",
    "study_date",
    "pseudo_study_uid",
    "pseudo_patient_id",
    "exported_at",
]

IMAGE_COLUMNS = [
    "image_id",
    "extract_id",
    "mrn",
    "accession_number",
    "study_uid",
    "study_date",
    "pseudo_study_uid",
    "pseudo_patient_id",
    "exported_at",
]


def read_ledger(images: DataFrame, extracts: DataFrame, project: str | None = None) -> DataFrame:
    """Every image row with its project slug; optionally one project's rows only."""
    out = images.join(extracts, "extract_id").withColumnRenamed("slug", "project_name")
    if project is not None:
        out = out.where(F.col("project_name") == project)
    return out.select(*LEDGER_COLUMNS)


def _uid_key(c: str = "study_uid"):
    return F.coalesce(F.col(c), F.lit(""))


def ledger_key_stats(ledger: DataFrame) -> DataFrame:
    """One row per ledger study key: how many rows hold it, how many are exported, and the row."""
    return (
        ledger.withColumn("_uid", _uid_key())
        .groupBy("project_name", "mrn", "accession_number", "_uid")
        .agg(
            F.count(F.lit(1)).alias("_n_rows"),
            F.count("exported_at").alias("_n_exported"),
            F.min("image_id").alias("_image_id"),
        )
    )


def _with_ledger_stats(cohort_keys: DataFrame, ledger: DataFrame) -> DataFrame:
    stats = ledger_key_stats(ledger)
    joined = cohort_keys.withColumn("_uid", _uid_key()).join(
        stats, ["project_name", "mrn", "accession_number", "_uid"], "left"
    )
    return joined.withColumn("_n_rows", F.coalesce("_n_rows", F.lit(0))).withColumn(
        "_n_exported", F.coalesce("_n_exported", F.lit(0))
    )


def new_studies(cohort_keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cohort keys with no ledger row of the same project."""
    keys = cohort_keys.withColumn("_uid", _uid_key())
    held = ledger.select(
        "project_name", "mrn", "accession_number", _uid_key().alias("_uid")
    ).distinct()
    return keys.join(held, ["project_name", "mrn", "accession_number", "_uid"], "left_anti").drop(
        "_uid"
    )


def pending_studies(cohort_keys: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys still to extract, and keys the ledger holds more than once.

    A key with no ledger row is pending (``registered`` false); a key with exactly one row is pending
    while that row is not exported. Keys held by two or more rows are not returned but reported, since
    the ledger has no unique business key and guessing would export twice or never.
    """
    j = _with_ledger_stats(cohort_keys, ledger)
    cols = [c for c in cohort_keys.columns]
    pending = j.where(
        (F.col("_n_rows") == 0) | ((F.col("_n_rows") == 1) & (F.col("_n_exported") == 0))
    ).select(*cols, (F.col("_n_rows") == 1).alias("registered"))
    ambiguous = j.where(F.col("_n_rows") >= 2).select(
        *STUDY_KEY, F.col("_n_rows").alias("n_ledger_rows")
    )
    return pending, ambiguous


def key_status(cohort_keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cohort keys with ``registered``, ``exported`` and ``pending`` flags, for reports."""
    j = _with_ledger_stats(cohort_keys, ledger)
    return j.select(
        *cohort_keys.columns,
        (F.col("_n_rows") >= 1).alias("registered"),
        (F.col("_n_exported") >= 1).alias("exported"),
        ((F.col("_n_rows") == 0) | ((F.col("_n_rows") == 1) & (F.col("_n_exported") == 0))).alias(
            "pending"
        ),
    )


def register_studies(
    cohort_keys: DataFrame, images: DataFrame, extracts: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The next ledger: existing rows unchanged plus one row per cohort key it lacks.

    ``cohort_keys`` holds one row per study key with ``study_date`` and ``pseudo_patient_id``. New rows
    take fresh image ids after the largest existing one, in key order, and a project without an
    extract gets a new extract. Returns ``(next_images, next_extracts, ledger_view)`` where the view
    has the project name and ``is_new``. Registering the result again adds nothing.
    """
    ledger = read_ledger(images, extracts)
    new = new_studies(cohort_keys, ledger)
    max_image = images.agg(F.max("image_id")).first()[0] or 0
    max_extract = extracts.agg(F.max("extract_id")).first()[0] or 0

    new_projects = new.select("project_name").distinct().join(
        extracts.withColumnRenamed("slug", "project_name"), "project_name", "left_anti"
    )
    added_extracts = ranked(new_projects, [F.col("project_name")], "_pos").select(
        (F.col("_pos") + F.lit(max_extract)).alias("extract_id"), F.col("project_name").alias("slug")
    )
    next_extracts = extracts.select("extract_id", "slug").unionByName(added_extracts)

    order = [F.col(c).asc() for c in STUDY_KEY]
    added = (
        ranked(new, order, "_pos")
        .join(next_extracts.withColumnRenamed("slug", "project_name"), "project_name")
        .select(
            (F.col("_pos") + F.lit(max_image)).alias("image_id"),
            "extract_id",
            "mrn",
            "accession_number",
            "study_uid",
            "study_date",
            F.lit(None).cast("string").alias("pseudo_study_uid"),
            F.col("pseudo_patient_id").cast("string"),
            F.lit(None).cast("timestamp").alias("exported_at"),
        )
    )
    next_images = images.select(*IMAGE_COLUMNS).withColumn("_new", F.lit(False)).unionByName(
        added.withColumn("_new", F.lit(True))
    )
    view = (
        next_images.join(next_extracts, "extract_id")
        .withColumnRenamed("slug", "project_name")
        .select(*LEDGER_COLUMNS, F.col("_new").alias("is_new"))
    )
    return next_images.drop("_new"), next_extracts, view


def exported_studies(ledger: DataFrame, projects: DataFrame | list[str]) -> DataFrame:
    """Ledger rows of the given projects that have been exported."""
    if isinstance(projects, list):
        sel = ledger.where(F.col("project_name").isin(projects))
    else:
        sel = ledger.join(projects.select("project_name").distinct(), "project_name", "left_semi")
    return sel.where(F.col("exported_at").isNotNull())


def export_progress(ledger: DataFrame) -> DataFrame:
    """Exported rows and all rows per project, plus a total row with a null project."""
    return ledger.rollup("project_name").agg(
        F.count("exported_at").alias("n_exported"), F.count(F.lit(1)).alias("n_rows")
    )


def mark_exported(images: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Record delivery receipts ``(pseudo_study_uid, exported_at)`` in the ledger.

    A row takes the receipt time when exactly one ledger row has that pseudonym and it was not yet
    exported. Returns ``(next_images, outcomes, rejects)``: outcomes per image row are ``marked``,
    ``already_exported``, ``ambiguous`` or ``none``; receipts that match no row are rejects with outcome
    ``unknown``. Applying the same receipts again changes nothing.
    """
    r = receipts.groupBy("pseudo_study_uid").agg(F.min("exported_at").alias("_receipt_at"))
    counts = (
        images.where(F.col("pseudo_study_uid").isNotNull())
        .groupBy("pseudo_study_uid")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    j = images.join(r, "pseudo_study_uid", "left").join(counts, "pseudo_study_uid", "left")
    outcome = (
        F.when(F.col("_receipt_at").isNull(), F.lit("none"))
        .when(F.col("_holders") > 1, F.lit("ambiguous"))
        .when(F.col("exported_at").isNotNull(), F.lit("already_exported"))
        .otherwise(F.lit("marked"))
    )
    j = j.withColumn("outcome", outcome).withColumn(
        "exported_at",
        F.when(F.col("outcome") == "marked", F.col("_receipt_at")).otherwise(F.col("exported_at")),
    )
    next_images = j.select(*IMAGE_COLUMNS)
    outcomes = j.select("image_id", "exported_at", "outcome")
    rejects = r.join(counts, "pseudo_study_uid", "left_anti").select(
        "pseudo_study_uid", F.col("_receipt_at").alias("exported_at"), F.lit("unknown").alias("outcome")
    )
    return next_images, outcomes, rejects


def build_linker(cohort: DataFrame, exported: DataFrame) -> DataFrame:
    """Procedure id to pseudonymous study, joined on trimmed MRN and accession (not the UID).

    Every join result is kept: two procedures sharing a study both link.
    """
    from cohortspark.functions.text import trim_ws

    left = cohort.select(
        "procedure_occurrence_id", trim_ws("mrn").alias("mrn"), trim_ws("accession_number").alias("acc")
    )
    right = exported.select(
        trim_ws("mrn").alias("mrn"), trim_ws("accession_number").alias("acc"), "pseudo_study_uid"
    )
    return left.join(right, ["mrn", "acc"]).select("procedure_occurrence_id", "pseudo_study_uid")


def pseudonym_collisions(ledger: DataFrame) -> DataFrame:
    """Pseudonymous study UIDs held by two or more ledger rows, with the projects sharing them."""
    return (
        ledger.where(F.col("pseudo_study_uid").isNotNull())
        .groupBy("pseudo_study_uid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("project_name").alias("n_projects"),
        )
        .where(F.col("n_rows") >= 2)
    )


# Reference SQL (DuckDB, tables as views under their names) for the ledger reports above.
READ_LEDGER_SQL = """
SELECT i.image_id, e.slug AS project_name, i.mrn, i.accession_number, i.study_uid, i.study_date,
       i.pseudo_study_uid, i.pseudo_patient_id, i.exported_at
FROM images i JOIN extracts e USING (extract_id)
"""

EXPORTED_STUDIES_SQL = """
SELECT i.image_id, e.slug AS project_name, i.mrn, i.accession_number, i.study_uid,
       i.pseudo_study_uid, i.pseudo_patient_id, i.exported_at
FROM images i JOIN extracts e USING (extract_id)
WHERE i.exported_at IS NOT NULL
"""

EXPORT_PROGRESS_SQL = """
SELECT e.slug AS project_name, count(i.exported_at) AS n_exported, count(*) AS n_rows
FROM images i JOIN extracts e USING (extract_id)
GROUP BY ROLLUP (e.slug)
"""

PSEUDONYM_COLLISIONS_SQL = """
SELECT i.pseudo_study_uid, count(*) AS n_rows, count(DISTINCT e.slug) AS n_projects
FROM images i JOIN extracts e USING (extract_id)
WHERE i.pseudo_study_uid IS NOT NULL
GROUP BY i.pseudo_study_uid
HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): cohort keys absent from their project's ledger (null UID equals blank).
NEW_STUDIES_SQL = f"""
WITH k AS ({COHORT_KEYS_SQL}),
l AS (SELECT e.slug AS project_name, i.mrn, i.accession_number, coalesce(i.study_uid, '') AS uid
      FROM images i JOIN extracts e USING (extract_id))
SELECT project_name, mrn, accession_number, study_uid, study_date, procedure_occurrence_id
FROM k
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.project_name = k.project_name AND l.mrn = k.mrn
                  AND l.accession_number = k.accession_number AND l.uid = k.study_uid)
"""

# Reference SQL (DuckDB): new keys, and keys held once and not yet exported.
PENDING_STUDIES_SQL = f"""
WITH k AS ({COHORT_KEYS_SQL}),
l AS (SELECT e.slug AS project_name, i.mrn, i.accession_number, coalesce(i.study_uid, '') AS uid,
             count(*) AS n, count(i.exported_at) AS n_exported
      FROM images i JOIN extracts e USING (extract_id) GROUP BY ALL)
SELECT k.project_name, k.mrn, k.accession_number, k.study_uid, k.study_date,
       k.procedure_occurrence_id, l.n IS NOT NULL AS registered
FROM k LEFT JOIN l ON l.project_name = k.project_name AND l.mrn = k.mrn
  AND l.accession_number = k.accession_number AND l.uid = k.study_uid
WHERE l.n IS NULL OR (l.n = 1 AND l.n_exported = 0)
"""

MARK_EXPORTED_SQL = """
WITH h AS (SELECT pseudo_study_uid, count(*) AS n FROM images
           WHERE pseudo_study_uid IS NOT NULL GROUP BY 1)
SELECT i.image_id,
       CASE WHEN i.pseudo_study_uid IS NOT NULL AND h.n = 1 AND i.exported_at IS NULL
            THEN TIMESTAMPTZ '2025-02-01 00:00:00+00' ELSE i.exported_at END AS exported_at,
       CASE WHEN i.pseudo_study_uid IS NULL THEN 'none' WHEN h.n > 1 THEN 'ambiguous'
            WHEN i.exported_at IS NOT NULL THEN 'already_exported' ELSE 'marked' END AS outcome
FROM images i LEFT JOIN h USING (pseudo_study_uid)
"""

# The project slug of the extract summary, in DuckDB.
_PROJECT_SLUG_SQL = """regexp_replace(regexp_replace(lower(strip_accents(cdm_source_name)),
                   '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')"""

BUILD_LINKER_SQL = f"""
WITH c AS ({JOIN_OMOP_COHORT_SQL}),
s AS (SELECT {_PROJECT_SLUG_SQL} AS slug FROM extract_summary),
x AS (SELECT i.* FROM images i JOIN extracts e USING (extract_id) JOIN s ON e.slug = s.slug
      WHERE i.exported_at IS NOT NULL)
SELECT c.procedure_occurrence_id, x.pseudo_study_uid
FROM c JOIN x ON {sql_trim('c.PrimaryMrn')} = {sql_trim('x.mrn')}
             AND {sql_trim('c.AccessionNumber')} = {sql_trim('x.accession_number')}
"""

# OMOP study keys as the populate job keeps them.
OMOP_KEYS_SQL = f"""
WITH c AS ({JOIN_OMOP_COHORT_SQL}),
s AS (SELECT {_PROJECT_SLUG_SQL} AS project_name,
             CAST(datetime || 'Z' AS TIMESTAMPTZ) AS extract_generated_timestamp FROM extract_summary),
k AS (SELECT s.project_name, {sql_trim('c.PrimaryMrn')} AS mrn,
             {sql_trim('c.AccessionNumber')} AS accession_number,
             coalesce({sql_trim('c.StudyUid_X')}, '') AS study_uid, c.procedure_date AS study_date,
             CAST(c.procedure_occurrence_id AS BIGINT) AS procedure_occurrence_id,
             s.extract_generated_timestamp
      FROM c CROSS JOIN s WHERE c.PrimaryMrn IS NOT NULL)
SELECT * FROM k
QUALIFY row_number() OVER (PARTITION BY project_name, mrn, accession_number, study_uid
                           ORDER BY study_date, procedure_occurrence_id) = 1
"""

_LEDGER_KEYS_SQL = """
SELECT e.slug AS project_name, i.mrn, i.accession_number, coalesce(i.study_uid, '') AS uid,
       count(*) AS n, count(i.exported_at) AS n_exported
FROM images i JOIN extracts e USING (extract_id) GROUP BY ALL
"""


def _pending_sql(keys_sql: str, columns: str) -> str:
    return f"""
WITH k AS ({keys_sql}), l AS ({_LEDGER_KEYS_SQL})
SELECT {columns}
FROM k LEFT JOIN l ON l.project_name = k.project_name AND l.mrn = k.mrn
  AND l.accession_number = k.accession_number AND l.uid = k.study_uid
WHERE l.n IS NULL OR (l.n = 1 AND l.n_exported = 0)
"""


POPULATE_FROM_CSV_SQL = _pending_sql(
    COHORT_KEYS_SQL,
    "k.project_name, k.mrn, k.accession_number, k.study_uid, k.series_uid, k.study_date, "
    "k.procedure_occurrence_id, k.extract_generated_timestamp, 1 AS priority",
)

POPULATE_FROM_OMOP_SQL = _pending_sql(
    OMOP_KEYS_SQL,
    "k.project_name, k.mrn, k.accession_number, k.study_uid, '' AS series_uid, k.study_date, "
    "k.procedure_occurrence_id, k.extract_generated_timestamp, 1 AS priority",
)

_PLAN_COLUMNS = "k.project_name, k.mrn, k.accession_number, k.study_uid, k.study_date, k.procedure_occurrence_id"
PLAN_EXTRACTION_SQL = (
    f"SELECT 'csv' AS source, * FROM ({_pending_sql(COHORT_KEYS_SQL, _PLAN_COLUMNS)})\n"
    f"UNION ALL\nSELECT 'omop', * FROM ({_pending_sql(OMOP_KEYS_SQL, _PLAN_COLUMNS)})"
)

# Reference SQL (DuckDB): the next ledger with every new cohort key registered.
REGISTER_STUDIES_SQL = f"""
WITH k AS ({COHORT_KEYS_SQL}),
l AS (SELECT i.*, e.slug AS project_name FROM images i JOIN extracts e USING (extract_id))
SELECT project_name, mrn, accession_number, study_uid, study_date, pseudo_study_uid,
       pseudo_patient_id, exported_at, false AS is_new
FROM l
UNION ALL
SELECT k.project_name, k.mrn, k.accession_number, k.study_uid, k.study_date, NULL, nullif(k.participant_id, ''),
       NULL, true
FROM k
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.project_name = k.project_name AND l.mrn = k.mrn
                  AND l.accession_number = k.accession_number
                  AND coalesce(l.study_uid, '') = k.study_uid)
"""

STAMP_EXTRACT_SQL = f"""
SELECT p.procedure_occurrence_id, p.procedure_date, {_PROJECT_SLUG_SQL} AS project_name,
       CAST(s.datetime || 'Z' AS TIMESTAMPTZ) AS extract_generated_timestamp,
       NULL::VARCHAR AS pseudo_patient_id, '' AS series_uid
FROM procedure_occurrence p CROSS JOIN extract_summary s
"""
