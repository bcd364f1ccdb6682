"""Selecting the instances a project may release: requested series, series size, manufacturer,
series description and number, and modality.

Policy is data: ``project_policies`` holds one row per project. Regex work on manufacturers runs once
per distinct ``(project, manufacturer)`` pair and is joined back, never once per instance; the other
predicates are plain column expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.archive import (
    REQUEST_KEY,
    _first_step,
    _request_ids,
    _tier_hits,
    distinct_requests,
)
from cohortspark.functions.text import sql_trim
from cohortspark.operators.catalog import CACHED_INSTANCES_SQL
from cohortspark.operators.frames import spread_join

# Skip reasons reported per instance, in the order the checks run.
NOT_REQUESTED = "DICOM instance discarded as series not requested"
TOO_FEW = "DICOM instance discarded as series has too few instances"
BAD_MANUFACTURER = "DICOM instance discarded due to its manufacturer"
BAD_DESCRIPTION_OR_NUMBER = "DICOM instance discarded due to its series description or number"
MODALITY_PREFIX = "Dropping DICOM Modality: "


def _found_in(manufacturer: Column, regex: Column) -> Column:
    """The policy regex is found anywhere in the manufacturer, ignoring case (Unicode-aware)."""
    return F.regexp_like(manufacturer, F.concat(F.lit("(?iu)"), regex))


def manufacturer_verdicts(instances: DataFrame, policies: DataFrame) -> DataFrame:
    """Per ``(project_name, manufacturer)``: whether any entry allows it, and the excluded series
    numbers of the first entry (in policy order) that matches. Null manufacturers allow nothing."""
    manufacturers = instances.select("manufacturer").distinct()
    pol = policies.select("project_name", "manufacturers")
    pairs = manufacturers.crossJoin(pol)
    matching = F.filter(
        "manufacturers", lambda m: F.coalesce(_found_in(F.col("manufacturer"), m["regex"]), F.lit(False))
    )
    return pairs.select(
        "project_name",
        "manufacturer",
        (F.size(matching) > 0).alias("_allowed"),
        F.try_element_at(matching, F.lit(1))["excluded"].alias("_first_excluded"),
    )


def with_policy_checks(
    pairs: DataFrame, instances_manufacturers: DataFrame, policies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the policy predicates to ``(project_name, ...instance columns)`` rows.

    Adds ``manufacturer_ok``, ``description_ok``, ``number_ok``, ``modality_ok`` and
    ``min_instances``. With ``how="left"`` rows of projects without a policy stay.
    """
    verdicts = manufacturer_verdicts(instances_manufacturers, policies).withColumnsRenamed(
        {"project_name": "_vp", "manufacturer": "_vm"}
    )
    pol = policies.select("project_name", "modalities", "series_filters", "min_instances")
    j = (
        pairs.join(pol, "project_name", how)
        .join(
            verdicts,
            (F.col("project_name") == F.col("_vp")) & F.col("manufacturer").eqNullSafe(F.col("_vm")),
            "left",
        )
        .drop("_vp", "_vm")
    )
    desc_hit = F.exists(
        "series_filters",
        lambda f: F.instr(F.upper(F.col("series_description")), F.upper(f)) > 0,
    )
    allowed = F.coalesce(F.col("_allowed"), F.lit(False))
    return j.withColumns(
        {
            "manufacturer_ok": allowed,
            "description_ok": ~F.coalesce(desc_hit, F.lit(False)),
            "number_ok": F.col("series_number").isNotNull()
            & allowed
            & ~F.coalesce(F.array_contains("_first_excluded", F.col("series_number")), F.lit(False)),
            "modality_ok": F.coalesce(F.array_contains("modalities", F.col("modality")), F.lit(False)),
        }
    ).drop("_allowed", "_first_excluded", "modalities", "series_filters")


def under_every_policy(cached: DataFrame, policies: DataFrame) -> DataFrame:
    """Every cached instance paired with every project that has a policy (a size-checked table)."""
    projects = policies.select("project_name")
    return cached.crossJoin(projects)


def series_sizes(cached: DataFrame) -> DataFrame:
    """Distinct instances per ``(study_uid, series_uid)``, counted before any other filter."""
    return cached.groupBy("study_uid", "series_uid").agg(F.count_distinct("sop_uid").alias("n"))


def undersized_series(cached: DataFrame, policies: DataFrame) -> DataFrame:
    """Series with fewer instances than a project's minimum; a minimum of 1 or less disables it."""
    pol = policies.where(F.col("min_instances") > 1).select("project_name", "min_instances")
    sizes = series_sizes(cached)
    return sizes.join(pol, F.col("n") < F.col("min_instances")).select(
        "project_name", "study_uid", "series_uid", "n"
    )


def requested_pairs(requests: DataFrame, cached: DataFrame) -> DataFrame:
    """Each distinct request paired with the cached instances of the studies it matches (UID, else
    non-blank MRN and accession), with ``keep`` when its series list is empty or names the series."""
    reqs = _request_ids(distinct_requests(requests), with_series=True).withColumn(
        "_store", F.lit("cache")
    )
    hits = _first_step(_tier_hits(reqs.drop("_series"), cached, None))
    studies = hits.select(*REQUEST_KEY, "study_uid").distinct()
    series = reqs.select(*REQUEST_KEY, "_series")
    inst = cached.select("sop_uid", "study_uid", "series_uid")
    return (
        studies.join(series, REQUEST_KEY)
        .join(inst, "study_uid")
        .select(
            *REQUEST_KEY,
            "sop_uid",
            "series_uid",
            ((F.size("_series") == 0) | F.array_contains("_series", F.col("series_uid"))).alias("keep"),
        )
    )


def matched_studies(requests: DataFrame, cached: DataFrame) -> DataFrame:
    """Each distinct request with the cached studies it matches, its project and its list of series."""
    reqs = _request_ids(distinct_requests(requests), with_series=True).withColumn(
        "_store", F.lit("cache")
    )
    hits = _first_step(_tier_hits(reqs.drop("_series"), cached, None))
    return (
        hits.select(*REQUEST_KEY, "study_uid")
        .distinct()
        .join(reqs.select(*REQUEST_KEY, "_series", "project_name"), REQUEST_KEY)
    )


def requested_by_project(requests: DataFrame, cached: DataFrame, stage=None) -> DataFrame:
    """Per ``(project_name, sop_uid)`` of matched cached instances: ``requested`` when any request
    of that project keeps it.

    Requests are first reduced to their project and study (and the set of listed series), so many
    requests for one large study never multiply its instances. ``stage(name, df)``, when given,
    materialises the small per-request match table that two branches reuse.
    """
    matched = matched_studies(requests, cached)
    if stage is not None:
        matched = stage("matched_requests", matched)
    whole = matched.groupBy("project_name", "study_uid").agg(
        F.bool_or(F.size("_series") == 0).alias("_whole")
    )
    listed = (
        matched.where(F.size("_series") > 0)
        .select("project_name", "study_uid", F.explode("_series").alias("series_uid"))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    pairs = spread_join(cached, whole, ["study_uid"])
    return (
        spread_join(pairs, listed, ["project_name", "study_uid", "series_uid"], "left")
        .withColumn("requested", F.col("_whole") | F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_whole", "_listed")
    )


def too_few_instances() -> Column:
    """Whether a row's series (``n`` instances) is below the policy's minimum; 1 or less disables it."""
    least = F.col("min_instances")
    return F.coalesce((least > 1) & (F.coalesce(F.col("n"), F.lit(0)) < least), F.lit(False))


def first_reason() -> Column:
    """The first reason that drops a row with ``requested``, ``n`` and the policy predicates; else null."""
    return (
        F.when(~F.col("requested"), F.lit(NOT_REQUESTED))
        .when(too_few_instances(), F.lit(TOO_FEW))
        .when(~F.col("manufacturer_ok"), F.lit(BAD_MANUFACTURER))
        .when(~F.col("description_ok") | ~F.col("number_ok"), F.lit(BAD_DESCRIPTION_OR_NUMBER))
        .when(~F.col("modality_ok"), F.concat(F.lit(MODALITY_PREFIX), F.coalesce("modality", F.lit(""))))
    )


def classify(pairs: DataFrame, cached: DataFrame, policies: DataFrame) -> DataFrame:
    """The first failing reason per ``(project_name, sop_uid)`` in the fixed order: not requested,
    too few instances in the series, manufacturer, description or number, modality; else kept."""
    sizes = series_sizes(cached)
    checked = spread_join(
        with_policy_checks(pairs, cached, policies), sizes, ["study_uid", "series_uid"], "left"
    )
    return checked.withColumn("reason", first_reason()).withColumn("kept", F.col("reason").isNull()).drop(
        "n", "min_instances"
    )


def classify_instances(
    requests: DataFrame, cached: DataFrame, policies: DataFrame, stage=None
) -> tuple[DataFrame, DataFrame]:
    """Classified ``(project_name, sop_uid)`` pairs, and the requests whose project has no policy."""
    with_policy = requests.join(policies.select("project_name"), "project_name", "left_semi")
    no_policy = distinct_requests(requests).join(
        policies.select("project_name"), "project_name", "left_anti"
    ).select(*REQUEST_KEY, "project_name", F.lit("no_policy").alias("outcome"))
    pairs = requested_by_project(with_policy, cached, stage)
    return classify(pairs, cached, policies), no_policy


def skip_summary(classified: DataFrame) -> DataFrame:
    """Skipped instances per project, study and reason; ``study_discarded`` when nothing is kept."""
    per_study = classified.groupBy("project_name", "study_uid").agg(
        (~F.bool_or("kept")).alias("study_discarded")
    )
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("project_name", "study_uid", "reason")
        .agg(F.count_distinct("sop_uid").alias("n_skipped"))
        .join(per_study, ["project_name", "study_uid"])
    )


# Reference SQL (DuckDB) for series below a project's minimum, over the current cache rows.
UNDERSIZED_SERIES_SQL = """
WITH cached AS (
  SELECT * FROM dicom_instances WHERE store = 'cache'
  QUALIFY row_number() OVER (PARTITION BY sop_uid ORDER BY received_at DESC) = 1),
sizes AS (
  SELECT study_uid, series_uid, count(DISTINCT sop_uid) AS n FROM cached GROUP BY ALL)
SELECT p.project_name, s.study_uid, s.series_uid, s.n
FROM sizes s JOIN project_policies p ON p.min_instances > 1 AND s.n < p.min_instances
"""

# Reference SQL (DuckDB): each stand-alone policy predicate over every cached instance and policy.
_UNDER_POLICIES = f"WITH c AS ({CACHED_INSTANCES_SQL}) SELECT * FROM c CROSS JOIN project_policies p"

FILTER_MODALITY_SQL = f"""
SELECT project_name, sop_uid, modality, coalesce(list_contains(modalities, modality), false) AS keep
FROM ({_UNDER_POLICIES})
"""

FILTER_SERIES_DESCRIPTION_SQL = f"""
SELECT project_name, sop_uid, series_description,
       len(list_filter(series_filters, lambda f: contains(upper(series_description), upper(f)))) = 0
         AS keep
FROM ({_UNDER_POLICIES})
"""

FILTER_MANUFACTURER_SQL = f"""
SELECT project_name, sop_uid, manufacturer,
       len(list_filter(manufacturers, lambda m: regexp_matches(manufacturer, '(?i)' || m.regex))) > 0
         AS keep
FROM ({_UNDER_POLICIES})
"""

FILTER_SERIES_NUMBER_SQL = f"""
SELECT project_name, sop_uid, series_number,
       series_number IS NOT NULL
       AND len(list_filter(manufacturers, lambda m: regexp_matches(manufacturer, '(?i)' || m.regex))) > 0
       AND NOT coalesce(list_contains(
             list_filter(manufacturers, lambda m: regexp_matches(manufacturer, '(?i)' || m.regex))[1].excluded,
             series_number), false) AS keep
FROM ({_UNDER_POLICIES})
"""

# Reference SQL (DuckDB): requests paired with the cached instances of the studies they match.
FILTER_REQUESTED_SERIES_SQL = f"""
WITH c AS ({CACHED_INSTANCES_SQL}),
r AS (SELECT DISTINCT ON (message_id, attempt) message_id, attempt,
             coalesce({sql_trim('study_uid')}, '') AS u, coalesce({sql_trim('mrn')}, '') AS m,
             coalesce({sql_trim('accession_number')}, '') AS a,
             list_filter(list_transform(string_split(coalesce(series_uid, ''), '\\'),
                                        lambda x: {sql_trim('x')}), lambda x: x <> '') AS series
      FROM study_requests),
h AS (SELECT r.message_id, r.attempt, c.study_uid, 1 AS step FROM r JOIN c ON c.study_uid = r.u
      WHERE r.u <> ''
      UNION ALL
      SELECT r.message_id, r.attempt, c.study_uid, 2 FROM r JOIN c
        ON c.mrn = r.m AND c.accession_number = r.a
      WHERE r.m <> '' AND r.a <> '' AND {sql_trim('c.mrn')} <> '' AND {sql_trim('c.accession_number')} <> ''),
s AS (SELECT DISTINCT message_id, attempt, study_uid FROM h
      QUALIFY step = min(step) OVER (PARTITION BY message_id, attempt))
SELECT s.message_id, s.attempt, c.sop_uid, c.series_uid,
       len(r.series) = 0 OR list_contains(r.series, c.series_uid) AS keep
FROM s JOIN r USING (message_id, attempt) JOIN c ON c.study_uid = s.study_uid
"""

# Reference SQL (DuckDB): the first failing selection reason of every requested cached instance.
CLASSIFY_INSTANCES_SQL = f"""
WITH c AS ({CACHED_INSTANCES_SQL}),
r AS (SELECT DISTINCT ON (message_id, attempt) message_id, attempt, project_name,
             coalesce({sql_trim('study_uid')}, '') AS u, coalesce({sql_trim('mrn')}, '') AS m,
             coalesce({sql_trim('accession_number')}, '') AS a,
             list_filter(list_transform(string_split(coalesce(series_uid, ''), '\\'),
                                        lambda x: {sql_trim('x')}), lambda x: x <> '') AS series
      FROM study_requests WHERE project_name IN (SELECT project_name FROM project_policies)),
h AS (SELECT r.message_id, r.attempt, c.study_uid, 1 AS step FROM r JOIN c ON c.study_uid = r.u
      WHERE r.u <> ''
      UNION ALL
      SELECT r.message_id, r.attempt, c.study_uid, 2 FROM r JOIN c
        ON c.mrn = r.m AND c.accession_number = r.a
      WHERE r.m <> '' AND r.a <> '' AND {sql_trim('c.mrn')} <> '' AND {sql_trim('c.accession_number')} <> ''),
s AS (SELECT DISTINCT message_id, attempt, study_uid FROM h
      QUALIFY step = min(step) OVER (PARTITION BY message_id, attempt)),
ms AS (SELECT r.project_name, s.study_uid, r.series FROM s JOIN r USING (message_id, attempt)),
w AS (SELECT project_name, study_uid, bool_or(len(series) = 0) AS whole FROM ms GROUP BY 1, 2),
l AS (SELECT DISTINCT project_name, study_uid, unnest(series) AS series_uid FROM ms
      WHERE len(series) > 0),
pairs AS (SELECT w.project_name, w.whole, c.* FROM c JOIN w ON w.study_uid = c.study_uid),
rq AS (SELECT pairs.*, pairs.whole OR l.series_uid IS NOT NULL AS requested
       FROM pairs LEFT JOIN l ON l.project_name = pairs.project_name
         AND l.study_uid = pairs.study_uid AND l.series_uid = pairs.series_uid),
sz AS (SELECT study_uid, series_uid, count(DISTINCT sop_uid) AS n FROM c GROUP BY 1, 2),
x AS (SELECT rq.project_name, rq.sop_uid, rq.study_uid, rq.requested, rq.modality,
             rq.series_description, rq.series_number, p.min_instances, p.modalities,
             p.series_filters, sz.n,
             list_filter(p.manufacturers,
                         lambda mm: regexp_matches(rq.manufacturer, '(?i)' || mm.regex)) AS hits
      FROM rq JOIN project_policies p USING (project_name)
      LEFT JOIN sz ON sz.study_uid = rq.study_uid AND sz.series_uid = rq.series_uid),
y AS (SELECT project_name, sop_uid, study_uid,
        CASE WHEN NOT requested THEN '{NOT_REQUESTED}'
             WHEN min_instances > 1 AND coalesce(n, 0) < min_instances THEN '{TOO_FEW}'
             WHEN coalesce(len(hits), 0) = 0 THEN '{BAD_MANUFACTURER}'
             WHEN len(list_filter(series_filters,
                                  lambda f: contains(upper(series_description), upper(f)))) > 0
               OR series_number IS NULL
               OR coalesce(list_contains(hits[1].excluded, series_number), false)
               THEN '{BAD_DESCRIPTION_OR_NUMBER}'
             WHEN NOT coalesce(list_contains(modalities, modality), false)
               THEN '{MODALITY_PREFIX}' || coalesce(modality, '')
        END AS reason
      FROM x)
SELECT project_name, sop_uid, study_uid, reason, reason IS NULL AS kept FROM y
"""

SKIP_SUMMARY_SQL = f"""
WITH k AS ({CLASSIFY_INSTANCES_SQL})
SELECT project_name, study_uid, reason, count(DISTINCT sop_uid) AS n_skipped,
       any_value(d) AS study_discarded
FROM (SELECT *, NOT bool_or(kept) OVER (PARTITION BY project_name, study_uid) AS d FROM k)
WHERE reason IS NOT NULL
GROUP BY 1, 2, 3
"""
