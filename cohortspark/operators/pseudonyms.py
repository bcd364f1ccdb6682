"""Matching de-identified studies to the ledger and assigning their pseudonyms.

A study (project, study UID, MRN, accession from its header) matches the ledger row of its project
with the same study UID; only when no row has that UID, the row with the same MRN and accession.
Several rows at the deciding step is ``ambiguous``; a single exported row is ``already_exported``.

Pseudonymous study UIDs are reused from the ledger or minted as ``2.25.<decimal>`` from a keyed hash
of the ledger row id, so a retried task or a rerun mints the same value, and a collision check runs
before anything is stored. Patient pseudonyms come from the ledger when it has one (for example a
CSV participant id), otherwise from the keyed hash of the study's patient id; they are held per study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.hashing import HashSecrets, derived_uid, keyed_hash
from cohortspark.operators.catalog import CACHED_INSTANCES_SQL
from cohortspark.operators.ledger import IMAGE_COLUMNS
from cohortspark.operators.selection import CLASSIFY_INSTANCES_SQL

STUDY_COLUMNS = ["project_name", "study_uid", "mrn", "accession_number"]


class PseudonymCollisionError(RuntimeError):
    """A minted pseudonymous UID equals another ledger or minted value."""


def _stats(ledger: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(prefix + "n"),
        F.min("image_id").alias(prefix + "image"),
        (F.count("exported_at") > 0).alias(prefix + "exported"),
    )


def resolve_ledger(studies: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(project_name, study_uid, mrn, accession_number, outcome, image_id)`` per study.

    Both lookups are aggregated per key first, so each is a plain equi-join.
    """
    by_uid = _stats(ledger.where(F.col("study_uid").isNotNull()), ["project_name", "study_uid"], "_u")
    by_ident = _stats(ledger, ["project_name", "mrn", "accession_number"], "_i")
    j = studies.select(*STUDY_COLUMNS).distinct().join(
        by_uid, ["project_name", "study_uid"], "left"
    ).join(by_ident, ["project_name", "mrn", "accession_number"], "left")
    use_uid = F.coalesce(F.col("_un"), F.lit(0)) > 0
    n = F.when(use_uid, F.col("_un")).otherwise(F.coalesce(F.col("_in"), F.lit(0)))
    image = F.when(use_uid, F.col("_uimage")).otherwise(F.col("_iimage"))
    exported = F.when(use_uid, F.col("_uexported")).otherwise(F.col("_iexported"))
    outcome = (
        F.when(n == 0, F.lit("not_found"))
        .when(n > 1, F.lit("ambiguous"))
        .when(exported, F.lit("already_exported"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        *STUDY_COLUMNS,
        outcome.alias("outcome"),
        F.when(n == 1, image).alias("image_id"),
    )


def assign_study_pseudonyms(
    resolved: DataFrame, ledger: DataFrame, salts: DataFrame, secrets: HashSecrets
) -> DataFrame:
    """``(image_id, project_name, pseudo_study_uid, reused)`` for every ``ok`` ledger row."""
    ok = resolved.where(F.col("outcome") == "ok").select("image_id", "project_name").distinct()
    rows = ok.join(ledger.select("image_id", "pseudo_study_uid"), "image_id").join(
        salts, "project_name"
    )
    minted = derived_uid(F.concat(F.lit("study:"), F.col("image_id").cast("string")), F.col("salt"), secrets)
    return rows.select(
        "image_id",
        "project_name",
        F.coalesce(F.col("pseudo_study_uid"), minted).alias("pseudo_study_uid"),
        F.col("pseudo_study_uid").isNotNull().alias("reused"),
    )


def check_study_pseudonyms(assigned: DataFrame, ledger: DataFrame) -> None:
    """Fail when a minted UID equals a ledger value or another minted value."""
    minted = assigned.where(~F.col("reused")).select("image_id", "pseudo_study_uid")
    held = ledger.where(F.col("pseudo_study_uid").isNotNull()).select(
        F.col("image_id").alias("_other"), "pseudo_study_uid"
    )
    clash_ledger = (
        minted.join(held, "pseudo_study_uid")
        .where(F.col("image_id") != F.col("_other"))
        .select("pseudo_study_uid")
    )
    clash_minted = (
        minted.groupBy("pseudo_study_uid").count().where(F.col("count") > 1).select("pseudo_study_uid")
    )
    if not clash_ledger.unionByName(clash_minted).isEmpty():
        raise PseudonymCollisionError("a minted pseudonymous study UID is not unique")


def assign_patient_pseudonyms(
    resolved_kept: DataFrame, ledger: DataFrame, salts: DataFrame, secrets: HashSecrets
) -> DataFrame:
    """``(image_id, project_name, pseudo_patient_id, from_ledger)`` for every ``ok`` ledger row.

    ``resolved_kept`` holds the kept instances with their study's ``outcome``, ``image_id`` and the
    source patient id ``_patient_id`` from the header.
    """
    ok = resolved_kept.where(F.col("outcome") == "ok")
    smallest = ok.groupBy("image_id", "project_name").agg(F.min("_patient_id").alias("_pid"))
    rows = smallest.join(ledger.select("image_id", "pseudo_patient_id"), "image_id").join(
        salts, "project_name"
    )
    hashed = keyed_hash(F.col("_pid"), F.col("salt"), secrets, 64)
    return rows.select(
        "image_id",
        "project_name",
        F.coalesce(F.col("pseudo_patient_id"), hashed).alias("pseudo_patient_id"),
        F.col("pseudo_patient_id").isNotNull().alias("from_ledger"),
    )


def ledger_with_pseudonyms(images: DataFrame, studies: DataFrame, patients: DataFrame) -> DataFrame:
    """The next ``images`` table: stored pseudonyms kept, new ones filled in."""
    s = studies.select("image_id", F.col("pseudo_study_uid").alias("_s"))
    p = patients.select("image_id", F.col("pseudo_patient_id").alias("_p"))
    return (
        images.join(s, "image_id", "left")
        .join(p, "image_id", "left")
        .withColumn("pseudo_study_uid", F.coalesce("pseudo_study_uid", "_s"))
        .withColumn("pseudo_patient_id", F.coalesce("pseudo_patient_id", "_p"))
        .select(*IMAGE_COLUMNS)
    )


# Reference SQL (DuckDB): kept studies, with header identity, matched to the ledger.
RESOLVE_LEDGER_SQL = f"""
WITH k AS ({CLASSIFY_INSTANCES_SQL}),
c AS ({CACHED_INSTANCES_SQL}),
st AS (SELECT DISTINCT k.project_name,
         list_filter(c.elements, lambda e: len(e.ancestors) = 0 AND e.tag = '0020000D')[1].vals[1] AS study_uid,
         list_filter(c.elements, lambda e: len(e.ancestors) = 0 AND e.tag = '00100020')[1].vals[1] AS mrn,
         list_filter(c.elements, lambda e: len(e.ancestors) = 0 AND e.tag = '00080050')[1].vals[1] AS accession_number
       FROM k JOIN c USING (sop_uid) WHERE k.kept),
l AS (SELECT i.*, e.slug AS project_name FROM images i JOIN extracts e USING (extract_id)),
u AS (SELECT project_name, study_uid, count(*) AS n, min(image_id) AS img, count(exported_at) > 0 AS x
      FROM l WHERE study_uid IS NOT NULL GROUP BY 1, 2),
d AS (SELECT project_name, mrn, accession_number, count(*) AS n, min(image_id) AS img,
             count(exported_at) > 0 AS x FROM l GROUP BY 1, 2, 3),
j AS (SELECT st.*, coalesce(u.n, 0) > 0 AS by_uid,
             CASE WHEN coalesce(u.n, 0) > 0 THEN u.n ELSE coalesce(d.n, 0) END AS n,
             CASE WHEN coalesce(u.n, 0) > 0 THEN u.img ELSE d.img END AS img,
             CASE WHEN coalesce(u.n, 0) > 0 THEN u.x ELSE d.x END AS x
      FROM st LEFT JOIN u ON u.project_name = st.project_name AND u.study_uid = st.study_uid
      LEFT JOIN d ON d.project_name = st.project_name AND d.mrn = st.mrn
        AND d.accession_number = st.accession_number)
SELECT project_name, study_uid, mrn, accession_number,
       CASE WHEN n = 0 THEN 'not_found' WHEN n > 1 THEN 'ambiguous'
            WHEN x THEN 'already_exported' ELSE 'ok' END AS outcome,
       CASE WHEN n = 1 THEN img END AS image_id
FROM j
"""
