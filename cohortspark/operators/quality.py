"""Header quality and identity: required attributes, issues introduced by de-identification,
study identity, audit rows and tags shared across a study."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import dicom
from cohortspark.functions.text import is_blank
from cohortspark.operators.catalog import CACHED_INSTANCES_SQL
from cohortspark.operators.deid import NUMBER_VRS, TEXT_VRS, _element_rules_sql, after_nonblank

# Required top-level attributes: (tag, module, may the value be empty).
REQUIREMENTS = [
    ("00100010", "Patient", True),
    ("00100020", "Patient", True),
    ("00100030", "Patient", True),
    ("00100040", "Patient", True),
    ("0020000D", "General Study", False),
    ("00080020", "General Study", True),
    ("00080050", "General Study", True),
    ("00080060", "General Series", False),
    ("0020000E", "General Series", False),
    ("00080016", "SOP Common", False),
    ("00080018", "SOP Common", False),
    ("00080070", "General Equipment", True),
]

# Header tags recorded for every arriving instance, by number, with their audit column names.
AUDIT_TAGS = [
    ("00080070", "manufacturer"),
    ("00081090", "model_name"),
    ("00181020", "software_version"),
    ("00280301", "burned_in_annotation"),
    ("0008103E", "series_description"),
    ("00180024", "sequence_name"),
]


def _requirements() -> Column:
    return F.array(
        *[
            F.struct(F.lit(t).alias("tag"), F.lit(m).alias("module"), F.lit(e).alias("may_be_empty"))
            for t, m, e in REQUIREMENTS
        ]
    )


def issue_array(top: Column, nonblank: Callable) -> Column:
    """Issues ``{module, tag, kind}`` of one header: ``missing`` (absent) or ``empty`` (present
    without a non-blank value where a value is required). ``top`` is the top-level elements and
    ``nonblank(e)`` says whether an element has a non-blank value."""
    def check(r: Column) -> Column:
        present = F.exists(top, lambda e: e["tag"] == r["tag"])
        filled = F.exists(top, lambda e: (e["tag"] == r["tag"]) & nonblank(e))
        kind = F.when(~present, F.lit("missing")).when(
            ~r["may_be_empty"] & ~filled, F.lit("empty")
        )
        return F.struct(r["module"].alias("module"), r["tag"].alias("tag"), kind.alias("kind"))

    return F.filter(F.transform(_requirements(), check), lambda i: i["kind"].isNotNull())


def _source_nonblank(e: Column) -> Column:
    return F.exists(e["vals"], lambda v: ~is_blank(v))


def with_source_issues(instances: DataFrame) -> DataFrame:
    """Add ``_before``: the issues of the source header (top-level elements only)."""
    return instances.withColumn(
        "_before", issue_array(dicom.top_elements("elements"), _source_nonblank)
    )


def validate_instances(cached: DataFrame) -> DataFrame:
    """One row per issue: ``(sop_uid, study_uid, module, tag, kind)``. Issues warn, never block."""
    return with_source_issues(cached).select(
        "sop_uid", "study_uid", F.explode("_before").alias("i")
    ).select("sop_uid", "study_uid", "i.module", "i.tag", "i.kind")


def introduced_issue_array(annotated: DataFrame) -> Column:
    """Issues present after de-identification and not before, for rows with ``_surv`` and
    ``_hash_skip``."""
    after_top = F.filter("_surv", lambda e: F.size(e["ancestors"]) == 0)
    after = issue_array(after_top, lambda e: after_nonblank(e, F.col("_hash_skip")))
    before = issue_array(dicom.top_elements("elements"), _source_nonblank)
    return F.array_except(after, before)


def study_identity(instances: DataFrame) -> DataFrame:
    """Patient id, accession and study UID from each instance's top-level header."""
    ids = F.col("_ids")
    return instances.select(
        "sop_uid", dicom.top_subset("elements", [dicom.PATIENT_ID, dicom.ACCESSION, dicom.STUDY_UID]).alias("_ids")
    ).select(
        "sop_uid",
        dicom.first_value(ids, dicom.PATIENT_ID).alias("mrn"),
        dicom.first_value(ids, dicom.ACCESSION).alias("accession_number"),
        dicom.first_value(ids, dicom.STUDY_UID).alias("study_uid"),
    )


def study_header(instances: DataFrame) -> DataFrame:
    """A cached study's identity from its first file (smallest path).

    The identity is lifted per row first and the minimum taken by partial aggregation, so the
    header bytes never reach the shuffle and a huge study is reduced on the map side.
    """
    lifted = instances.where(F.col("store") == "cache").select(
        "study_uid",
        F.struct(
            F.col("path"),
            F.col("sop_uid"),
            dicom.first_value("elements", dicom.PATIENT_ID).alias("mrn"),
            dicom.first_value("elements", dicom.ACCESSION).alias("accession_number"),
        ).alias("_f"),
    )
    return lifted.groupBy("study_uid").agg(F.min("_f").alias("_f")).select(
        "study_uid", "_f.sop_uid", "_f.mrn", "_f.accession_number"
    )


def audit_headers(instances: DataFrame) -> DataFrame:
    """One audit row per instance row with the recorded tags; ``NA`` when absent or empty."""
    recorded = instances.select(
        "sop_uid", dicom.top_subset("elements", [t for t, _ in AUDIT_TAGS]).alias("_rec")
    )
    return recorded.select(
        "sop_uid", *[dicom.joined_values("_rec", tag).alias(name) for tag, name in AUDIT_TAGS]
    )


def shared_study_tags(cached: DataFrame) -> DataFrame:
    """Top-level, non-sequence tags with one value array across every cached instance of a study.

    ``has_identity`` marks studies whose shared tags include the study UID and the patient id,
    which export needs.
    """
    per_study = cached.groupBy("study_uid").agg(F.count_distinct("sop_uid").alias("_n"))
    tags = cached.select(
        "study_uid",
        "sop_uid",
        F.explode(
            F.filter("elements", lambda e: (F.size(e["ancestors"]) == 0) & (e["vr"] != "SQ"))
        ).alias("e"),
    ).select("study_uid", "sop_uid", "e.tag", F.coalesce("e.vals", F.array()).alias("vals"))
    agg = tags.groupBy("study_uid", "tag").agg(
        F.count_distinct("sop_uid").alias("_with"),
        F.min("vals").alias("_lo"),
        F.max("vals").alias("_hi"),
    )
    shared = agg.join(per_study, "study_uid").where(
        (F.col("_with") == F.col("_n")) & (F.col("_lo") == F.col("_hi"))
    )
    identity = shared.groupBy("study_uid").agg(
        (
            F.bool_or(F.col("tag") == dicom.STUDY_UID) & F.bool_or(F.col("tag") == dicom.PATIENT_ID)
        ).alias("has_identity")
    )
    return shared.join(identity, "study_uid").select(
        "study_uid", "tag", F.array_join("_lo", "\\").alias("vals"), "has_identity"
    )


def validation_summary(issues: DataFrame, studies: DataFrame) -> DataFrame:
    """Introduced issues per project, study and module: the sorted union of ``tag kind`` texts
    over the study's instances, and how many instances contribute."""
    return (
        issues.join(studies, "sop_uid")
        .groupBy("project_name", "study_uid", "module")
        .agg(
            F.sort_array(F.collect_set(F.concat_ws(" ", "tag", "kind"))).alias("issues"),
            F.count_distinct("sop_uid").alias("n_instances"),
        )
    )



# Reference SQL (DuckDB) for lifting the study identity from the top-level header.
STUDY_IDENTITY_SQL = """
SELECT sop_uid,
  list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '00100020')[1].vals[1] AS mrn,
  list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '00080050')[1].vals[1] AS accession_number,
  list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '0020000D')[1].vals[1] AS study_uid
FROM dicom_instances
"""

_REQUIREMENT_ROWS = ", ".join(f"('{t}', '{m}', {str(e).lower()})" for t, m, e in REQUIREMENTS)

# Reference SQL (DuckDB): required top-level attributes missing or empty in cached instances.
VALIDATE_INSTANCES_SQL = f"""
WITH c AS ({CACHED_INSTANCES_SQL}),
r(tag, module, may_be_empty) AS (VALUES {_REQUIREMENT_ROWS}),
x AS (
  SELECT c.sop_uid, c.study_uid, r.module, r.tag,
    len(list_filter(c.elements, lambda e: len(e.ancestors) = 0 AND e.tag = r.tag)) > 0 AS present,
    len(list_filter(c.elements, lambda e: len(e.ancestors) = 0 AND e.tag = r.tag
        AND len(list_filter(e.vals, lambda v: coalesce(trim(v), '') <> '')) > 0)) > 0 AS filled,
    r.may_be_empty
  FROM c CROSS JOIN r)
SELECT sop_uid, study_uid, module, tag,
       CASE WHEN NOT present THEN 'missing' ELSE 'empty' END AS kind
FROM x WHERE NOT present OR (NOT may_be_empty AND NOT filled)
"""

_AUDIT_COLUMNS = ",\n".join(
    f"""  CASE WHEN coalesce(len(list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '{t}')[1].vals), 0) > 0
       THEN array_to_string(list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '{t}')[1].vals, '\\')
       ELSE 'NA' END AS {name}"""
    for t, name in AUDIT_TAGS
)

AUDIT_HEADERS_SQL = f"""
SELECT sop_uid,
{_AUDIT_COLUMNS}
FROM dicom_instances
"""

STUDY_HEADER_SQL = """
SELECT study_uid, f.sop_uid, f.mrn, f.accession_number
FROM (
  SELECT study_uid, arg_min(struct_pack(
      sop_uid := sop_uid,
      mrn := list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '00100020')[1].vals[1],
      accession_number := list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.tag = '00080050')[1].vals[1]),
    path) AS f
  FROM dicom_instances WHERE store = 'cache' GROUP BY study_uid)
"""

SHARED_STUDY_TAGS_SQL = f"""
WITH c AS ({CACHED_INSTANCES_SQL}),
n AS (SELECT study_uid, count(DISTINCT sop_uid) AS n FROM c GROUP BY 1),
t AS (SELECT study_uid, sop_uid,
             unnest(list_filter(elements, lambda e: len(e.ancestors) = 0 AND e.vr <> 'SQ')) AS e
      FROM c),
a AS (SELECT study_uid, e.tag AS tag, count(DISTINCT sop_uid) AS w,
             min(coalesce(e.vals, [])) AS lo, max(coalesce(e.vals, [])) AS hi
      FROM t GROUP BY 1, 2),
s AS (SELECT a.* FROM a JOIN n USING (study_uid) WHERE w = n AND lo = hi)
SELECT study_uid, tag, array_to_string(lo, '\\') AS vals,
       bool_or(tag = '0020000D') OVER (PARTITION BY study_uid)
       AND bool_or(tag = '00100020') OVER (PARTITION BY study_uid) AS has_identity
FROM s
"""

_DUMMY_VRS = ", ".join(f"'{v}'" for v in TEXT_VRS + NUMBER_VRS + ["DA", "TM", "DT"])

# Reference SQL (DuckDB): issues present after de-identification under each policy project and not
# before, from the allow-list survivors and the values their operations leave.
INTRODUCED_ISSUES_SQL = f"""
WITH s AS ({_element_rules_sql("SELECT project_name FROM project_policies")}),
sk AS (SELECT project_name, sop_uid, bool_or(survives AND op = 'secure-hash' AND vr <> 'LO') AS skipped
       FROM s GROUP BY 1, 2),
t AS (SELECT s.*, sk.skipped,
        CASE WHEN op = 'keep' AND under_replaced THEN 'replace'
             WHEN op = 'replace_UID' AND vr <> 'UI' THEN 'replace' ELSE op END AS act,
        len(list_filter(vals, lambda v: coalesce(trim(v), '') <> '')) > 0 AS source_nonblank,
        len(list_filter(vals, lambda v: v IS NOT NULL)) > 0 AS has_value
      FROM s JOIN sk USING (project_name, sop_uid)
      WHERE s.survives AND s.path = s.tag),
a AS (SELECT *, CASE WHEN act = 'keep' THEN source_nonblank
                     WHEN act = 'replace' THEN vr IN ({_DUMMY_VRS}) OR (vr = 'SQ' AND source_nonblank)
                     WHEN act = 'replace_UID' THEN vals[1] IS NOT NULL
                     WHEN act = 'secure-hash' THEN NOT skipped AND has_value
                     ELSE source_nonblank END AS nonblank
      FROM t),
r(tag, module, may_be_empty) AS (VALUES {_REQUIREMENT_ROWS}),
pairs AS (SELECT DISTINCT project_name, sop_uid FROM sk),
after AS (
  SELECT pairs.project_name, pairs.sop_uid, r.module, r.tag,
         CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.project_name = pairs.project_name
                               AND a.sop_uid = pairs.sop_uid AND a.tag = r.tag) THEN 'missing'
              WHEN NOT r.may_be_empty AND NOT EXISTS (
                SELECT 1 FROM a WHERE a.project_name = pairs.project_name AND a.sop_uid = pairs.sop_uid
                AND a.tag = r.tag AND a.nonblank) THEN 'empty' END AS kind
  FROM pairs CROSS JOIN r),
before AS ({VALIDATE_INSTANCES_SQL})
SELECT project_name, sop_uid, module, tag, kind FROM after
WHERE kind IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM before b WHERE b.sop_uid = after.sop_uid AND b.module = after.module
                  AND b.tag = after.tag AND b.kind = after.kind)
"""

VALIDATION_SUMMARY_SQL = f"""
WITH i AS ({INTRODUCED_ISSUES_SQL}),
c AS ({CACHED_INSTANCES_SQL})
SELECT i.project_name, c.study_uid, i.module,
       list_sort(list(DISTINCT i.tag || ' ' || i.kind)) AS issues, count(DISTINCT i.sop_uid) AS n_instances
FROM i JOIN c USING (sop_uid)
GROUP BY 1, 2, 3
"""
