"""Reviews around a release: what an extraction would bring, what the rules do to every header tag,
which released studies have grown since, and whether released images still refer to each other.

None of them fetches, registers or releases anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions import dicom
from cohortspark.functions.text import is_blank, series_list, sql_trim
from cohortspark.operators import selection, tagrules
from cohortspark.operators.archive import ARCHIVES, RESOLVE_ARCHIVE_SQL, archive_instances, resolve_archive
from cohortspark.operators.catalog import CACHED_INSTANCES_SQL
from cohortspark.operators.cohort import COHORT_KEYS_SQL, STUDY_KEY
from cohortspark.operators.deid import op_of, released_value_texts
from cohortspark.operators.frames import spread_join
from cohortspark.operators.tagrules import MERGE_TAG_RULES_SQL
from cohortspark.plans.deidentify import RELEASED, Deidentification
from cohortspark.plans.release import held_identifiers

#: What decides whether a policy takes an instance, besides its series' size.
POLICY_COLUMNS = ["series_uid", "manufacturer", "series_description", "series_number", "modality"]
REFERENCE = "00081155"


# ---------------------------------------------------------------- before an extraction


def preview_extraction(cohort_keys: DataFrame, instances: DataFrame, policies: DataFrame) -> DataFrame:
    """What each study key of a cohort would get from the archives, and why the rest would be dropped.

    One row per key and outcome with ``n_instances`` and ``n_bytes``. The outcome is ``kept``, the first
    selection reason that applies, ``no_policy`` for a project without one, or ``not_found``.

    Instances that a policy cannot tell apart are counted together before any key meets them, so the
    joins see a few rows per series however large a study is.
    """
    key = F.struct(*STUDY_KEY).alias("message_id")
    wanted = cohort_keys.select(key, F.lit(1).alias("attempt"), F.lit(ARCHIVES[0]).alias("archive"), *STUDY_KEY, "series_uid")
    found = resolve_archive(wanted, instances).select("message_id", "archive", F.col("study_uid").alias("_study"))
    listed = wanted.select("message_id", series_list("series_uid").alias("_series"))

    alike = ["store", "study_uid", *POLICY_COLUMNS]
    series = Window.partitionBy("store", "study_uid", "series_uid")
    held = (
        archive_instances(instances.select("sop_uid", "received_at", "size_bytes", *alike))
        .groupBy(*alike)
        .agg(F.count(F.lit(1)).alias("n_instances"), F.sum("size_bytes").alias("n_bytes"))
        .withColumn("n", F.sum("n_instances").over(series))
        .withColumnsRenamed({"store": "archive", "study_uid": "_study"})
    )
    rows = found.join(held, ["archive", "_study"], "left").join(listed, "message_id")
    rows = rows.select(
        F.col("message_id.project_name").alias("project_name"),
        *rows.columns,
        ((F.size("_series") == 0) | F.array_contains("_series", F.col("series_uid"))).alias("requested"),
    )
    known = policies.select("project_name", F.lit(True).alias("_known"))
    checked = selection.with_policy_checks(rows, instances, policies, how="left").join(known, "project_name", "left")
    outcome = (
        F.when(F.col("archive") == "not_found", "not_found")
        .when(F.col("_known").isNull(), "no_policy")
        .otherwise(F.coalesce(selection.first_reason(), F.lit("kept")))
    )
    return (
        checked.groupBy("message_id", outcome.alias("outcome"))
        .agg(
            F.coalesce(F.sum("n_instances"), F.lit(0)).alias("n_instances"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"),
        )
        .select("message_id.*", "outcome", "n_instances", "n_bytes")
    )


# ---------------------------------------------------------------- before a release


def review_tag_rules(cached: DataFrame, tag_rules: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """What each project's rules do to every header tag that occurs, and which tags identify patients.

    One row per ``(project_name, manufacturer, tag_path)``: ``op`` (``removed`` when the allow-list drops
    the element), ``n_instances`` with such an element, and ``n_identifying``, those where one of its
    source values contains an identifier of the instance. A tag that is kept although it identifies
    somebody would leak.

    Neither count depends on a project, so headers are counted once and only the counts meet the rules.
    """

    def identifies(e: Column) -> Column:
        return F.exists(
            F.coalesce(e["vals"], F.array().cast("array<string>")),
            lambda v: F.exists("_ids", lambda i: F.coalesce(F.contains(F.upper(v), F.upper(i["value"])), F.lit(False))),
        )

    found = F.transform(
        "elements",
        lambda e: F.struct(F.array_append(e["ancestors"], e["tag"]).alias("tags"), identifies(e).alias("identifying")),
    )
    # An instance counts once for a tag, whichever of its elements identifies somebody.
    telling = F.transform(F.filter("_found", lambda e: e["identifying"]), lambda e: e["tags"])
    counts = (
        cached.withColumn("_ids", held_identifiers())
        .select("manufacturer", found.alias("_found"))
        .select(
            "manufacturer",
            F.array_distinct(telling).alias("_telling"),
            F.explode(F.array_distinct(F.transform("_found", lambda e: e["tags"]))).alias("tags"),
        )
        .groupBy("manufacturer", "tags")
        .agg(
            F.count(F.lit(1)).alias("n_instances"),
            F.count_if(F.array_contains("_telling", F.col("tags"))).alias("n_identifying"),
        )
    )
    projects = tag_rules.select("project_name").distinct()
    ruled = tagrules.attach_rules(counts.crossJoin(projects), tagrules.rule_table(tag_rules), manufacturers)
    rules, own = F.col("_rules"), op_of(F.col("_rules"), F.element_at("tags", -1))
    around = F.slice("tags", F.lit(1), F.size("tags") - 1)
    op = (
        F.when(F.exists("tags", lambda t: op_of(rules, t) == "delete"), "removed")
        .when((own == "keep") & F.exists(around, lambda t: op_of(rules, t) == "replace"), "replace")
        .otherwise(own)
    )
    return ruled.select(
        "project_name",
        "manufacturer",
        F.array_join("tags", ".").alias("tag_path"),
        op.alias("op"),
        "n_instances",
        "n_identifying",
    )


# ---------------------------------------------------------------- after a release


def find_late_instances(ledger: DataFrame, instances: DataFrame, policies: DataFrame) -> DataFrame:
    """Exported studies with images that arrived after the export and so never went out.

    One row per ``image_id`` that has such an image: ``n_in_time`` and ``n_late`` count the instances
    that the project's policy takes, ``first_late`` is the earliest late arrival. A ledger row's study
    is found by UID in any store, else by MRN and accession number. An instance arrived when its first
    copy did; its latest copy says what it is.
    """
    rows = ledger.where(F.col("exported_at").isNotNull()).join(
        policies.select("project_name"), "project_name", "left_semi"
    )
    rows = rows.select("image_id", "project_name", "study_uid", "mrn", "accession_number", "exported_at").distinct()
    ids = ["study_uid", "mrn", "accession_number"]
    latest = F.struct(
        F.coalesce(-F.unix_micros("received_at"), F.lit(2**63 - 1)).alias("age"), "store", *POLICY_COLUMNS
    )
    copies = instances.groupBy("sop_uid", *ids).agg(
        F.min("received_at").alias("arrived"), F.min(latest).alias("latest")
    )
    uids = instances.select("study_uid").distinct()
    by_uid = rows.where(~is_blank("study_uid"))
    other = rows.join(by_uid.join(uids, "study_uid", "left_semi").select("image_id"), "image_id", "left_anti")
    other = other.where(~is_blank("mrn") & ~is_blank("accession_number"))
    row = ["image_id", "project_name", "exported_at"]
    copy = [*row, "sop_uid", "arrived", "latest"]
    matched = (
        spread_join(copies.drop("mrn", "accession_number"), by_uid.select(*row, "study_uid"), ["study_uid"])
        .select(*copy)
        .unionByName(
            spread_join(
                copies.drop("study_uid"), other.select(*row, "mrn", "accession_number"), ["mrn", "accession_number"]
            ).select(*copy)
        )
        .groupBy(*row, "sop_uid")
        .agg(F.min("arrived").alias("arrived"), F.min("latest").alias("latest"))
        .select(*row, "arrived", *[f"latest.{c}" for c in POLICY_COLUMNS])
    )
    checked = selection.with_policy_checks(matched, instances, policies)
    counts = F.col("manufacturer_ok") & F.col("description_ok") & F.col("number_ok") & F.col("modality_ok")
    late = F.col("arrived") > F.col("exported_at")
    per_series = checked.groupBy("image_id", "project_name", "series_uid", "min_instances").agg(
        F.count("series_uid").alias("n"),
        F.count_if(counts & ~late).alias("n_in_time"),
        F.count_if(counts & late).alias("n_late"),
        F.min(F.when(counts & late, F.col("arrived"))).alias("first_late"),
    )
    return (
        per_series.where(~selection.too_few_instances())
        .groupBy("image_id", "project_name")
        .agg(F.sum("n_in_time").alias("n_in_time"), F.sum("n_late").alias("n_late"), F.min("first_late").alias("first_late"))
        .where("n_late > 0")
    )


def check_references(d: Deidentification) -> DataFrame:
    """Where each reference of a released image to another one leads.

    One row per released referenced-instance element that has a value and does not name a study:
    ``resolved`` when its target is released for the same project under the UID that the reference now
    has, ``broken`` when the two differ, ``withheld`` when the target is in the catalog but not released
    for this project, ``unknown`` otherwise.
    """
    new_value = F.try_element_at(released_value_texts(F.col("vals"), F.col("new_uid")), F.lit(1))
    elements = d.released_elements.select(
        "project_name", "sop_uid", "path", "tag", F.try_element_at("source_vals", F.lit(1)).alias("target"), new_value.alias("_new")
    )
    studies = d.instances.select(F.col("study_uid").alias("target")).distinct()
    references = elements.where((F.col("tag") == REFERENCE) & F.col("target").isNotNull())
    references = references.join(studies, "target", "left_anti").drop("tag")
    own = elements.where(F.col("path") == dicom.SOP_UID).select(
        "project_name", F.col("sop_uid").alias("target"), F.col("_new").alias("_own")
    )
    released = d.status.where(F.col("status") == RELEASED).select("project_name", F.col("sop_uid").alias("target"))
    released = released.join(own, ["project_name", "target"], "left").withColumn("_released", F.lit(True))
    stored = d.instances.select(F.col("sop_uid").alias("target"), F.lit(True).alias("_stored")).distinct()
    # Many images may refer to the same one.
    joined = spread_join(references, released, ["project_name", "target"], "left")
    joined = spread_join(joined, stored, ["target"], "left")
    outcome = (
        F.when(F.col("_released") & (F.col("_own") == F.col("_new")), "resolved")
        .when(F.col("_released"), "broken")
        .when(F.col("_stored"), "withheld")
        .otherwise("unknown")
    )
    return joined.select("project_name", "sop_uid", "path", outcome.alias("outcome"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_POLICY_HITS = "list_filter(p.manufacturers, lambda m: regexp_matches(d.manufacturer, '(?i)' || m.regex))"

PREVIEW_EXTRACTION_SQL = f"""
WITH k AS (SELECT *, row_number() OVER () AS id FROM ({COHORT_KEYS_SQL})),
study_requests AS (
  SELECT CAST(id AS VARCHAR) AS message_id, 1 AS attempt, 'primary' AS archive, project_name, mrn,
         accession_number, study_uid, series_uid, 1 AS priority, NULL::TIMESTAMPTZ AS requested_at
  FROM k),
f AS ({RESOLVE_ARCHIVE_SQL}),
a AS (SELECT * FROM dicom_instances WHERE store <> 'cache'
      QUALIFY row_number() OVER (PARTITION BY store, sop_uid ORDER BY received_at DESC) = 1),
z AS (SELECT *, count(series_uid) OVER (PARTITION BY store, study_uid, series_uid) AS n FROM a),
x AS (SELECT k.project_name, k.mrn, k.accession_number, k.study_uid, f.archive, d.sop_uid, d.size_bytes, d.n,
             d.series_uid, d.series_description, d.series_number, d.modality, p.project_name AS known,
             p.min_instances, p.modalities, p.series_filters, {_POLICY_HITS} AS hits,
             list_filter(list_transform(string_split(k.series_uid, '\\'), lambda x: {sql_trim('x')}),
                         lambda x: x <> '') AS series
      FROM k JOIN f ON f.message_id = CAST(k.id AS VARCHAR)
      LEFT JOIN z d ON d.store = f.archive AND d.study_uid = f.study_uid
      LEFT JOIN project_policies p ON p.project_name = k.project_name)
SELECT project_name, mrn, accession_number, study_uid,
       CASE WHEN archive = 'not_found' THEN 'not_found'
            WHEN known IS NULL THEN 'no_policy'
            WHEN len(series) > 0 AND NOT coalesce(list_contains(series, series_uid), false)
              THEN '{selection.NOT_REQUESTED}'
            WHEN min_instances > 1 AND n < min_instances THEN '{selection.TOO_FEW}'
            WHEN coalesce(len(hits), 0) = 0 THEN '{selection.BAD_MANUFACTURER}'
            WHEN len(list_filter(series_filters, lambda s: contains(upper(series_description), upper(s)))) > 0
              OR series_number IS NULL OR coalesce(list_contains(hits[1].excluded, series_number), false)
              THEN '{selection.BAD_DESCRIPTION_OR_NUMBER}'
            WHEN NOT coalesce(list_contains(modalities, modality), false)
              THEN '{selection.MODALITY_PREFIX}' || coalesce(modality, '')
            ELSE 'kept' END AS outcome,
       count(sop_uid) AS n_instances, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS n_bytes
FROM x GROUP BY ALL
"""

REVIEW_TAG_RULES_SQL = f"""
WITH c AS ({CACHED_INSTANCES_SQL}),
m AS ({MERGE_TAG_RULES_SQL}),
i AS (SELECT sop_uid, manufacturer, elements,
             list_filter([mrn, accession_number, study_uid, series_uid, sop_uid,
                          list_filter(elements, lambda e: e.path = '00100010')[1].vals[1]],
                         lambda v: length(v) >= 4) AS ids
      FROM c),
e AS (SELECT sop_uid, manufacturer, ids, unnest(elements) AS el FROM i),
t AS (SELECT manufacturer, sop_uid, list_append(el.ancestors, el.tag) AS tags,
             bool_or(len(list_filter(el.vals, lambda v: len(list_filter(
               ids, lambda d: contains(upper(v), upper(d)))) > 0)) > 0) AS telling
      FROM e GROUP BY ALL),
n AS (SELECT manufacturer, tags, count(*) AS n_instances, count(*) FILTER (WHERE telling) AS n_identifying
      FROM t GROUP BY ALL),
u AS (SELECT manufacturer, tags, n_instances, n_identifying, unnest(tags) AS tag,
             generate_subscripts(tags, 1) AS i FROM n),
r AS (SELECT p.project_name, u.manufacturer, u.tags, u.n_instances, u.n_identifying,
             bool_or(coalesce(m.op, 'delete') = 'delete') AS removed,
             bool_or(u.i < len(u.tags) AND m.op = 'replace') AS under_replaced,
             max(CASE WHEN u.i = len(u.tags) THEN m.op END) AS op
      FROM u CROSS JOIN (SELECT DISTINCT project_name FROM tag_rules) p
      LEFT JOIN m ON m.project_name = p.project_name AND m.tag = u.tag
        AND m.manufacturer IS NOT DISTINCT FROM u.manufacturer
      GROUP BY ALL)
SELECT project_name, manufacturer, array_to_string(tags, '.') AS tag_path,
       CASE WHEN removed THEN 'removed' WHEN op = 'keep' AND under_replaced THEN 'replace' ELSE op END AS op,
       n_instances, n_identifying
FROM r
"""

FIND_LATE_INSTANCES_SQL = f"""
WITH l AS (SELECT DISTINCT i.image_id, e.slug AS project_name, i.mrn, i.accession_number, i.study_uid, i.exported_at
           FROM images i JOIN extracts e USING (extract_id)
           WHERE i.exported_at IS NOT NULL AND e.slug IN (SELECT project_name FROM project_policies)),
h AS (SELECT *, coalesce({sql_trim('study_uid')}, '') <> '' AND study_uid IN (
               SELECT study_uid FROM dicom_instances WHERE study_uid IS NOT NULL) AS held FROM l),
m AS (SELECT h.image_id, h.project_name, h.exported_at, d.* FROM h JOIN dicom_instances d ON d.study_uid = h.study_uid
      WHERE h.held
      UNION ALL
      SELECT h.image_id, h.project_name, h.exported_at, d.* FROM h JOIN dicom_instances d
        ON d.mrn = h.mrn AND d.accession_number = h.accession_number
      WHERE NOT h.held AND {sql_trim('h.mrn')} <> '' AND {sql_trim('h.accession_number')} <> ''),
o AS (SELECT *, min(received_at) OVER (PARTITION BY image_id, sop_uid) AS arrived FROM m
      QUALIFY row_number() OVER (PARTITION BY image_id, sop_uid ORDER BY received_at DESC, store) = 1),
s AS (SELECT *, count(series_uid) OVER (PARTITION BY image_id, series_uid) AS n FROM o),
k AS (SELECT d.image_id, d.project_name, d.arrived, d.arrived > d.exported_at AS late, d.modality,
             d.series_description, d.series_number, d.n, p.min_instances, p.modalities, p.series_filters,
             {_POLICY_HITS} AS hits
      FROM s d JOIN project_policies p USING (project_name))
SELECT image_id, project_name, count(*) FILTER (WHERE NOT late) AS n_in_time,
       count(*) FILTER (WHERE late) AS n_late, min(arrived) FILTER (WHERE late) AS first_late
FROM k
WHERE len(hits) > 0 AND series_number IS NOT NULL AND list_contains(modalities, modality)
  AND NOT coalesce(list_contains(hits[1].excluded, series_number), false)
  AND len(list_filter(series_filters, lambda f: contains(upper(series_description), upper(f)))) = 0
  AND NOT (min_instances > 1 AND n < min_instances)
GROUP BY image_id, project_name
HAVING count(*) FILTER (WHERE late) > 0
"""
