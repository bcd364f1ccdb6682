"""Matching study requests to image archives, and what to fetch into the cache.

An archive is searched by study UID first; only when that finds nothing (or the UID is blank) by MRN
and accession number, which may find several studies. Blank identifiers never match, so an empty
accession cannot fetch a patient's other studies. Resolution cascades primary by UID, primary by MRN
and accession, then the secondary archive the same way.

Everything is set-wise: each tier is one equi-join against the catalog reduced to distinct studies
first (so instance counts, and the phantom study's size, never reach the join), and "only when the
earlier tier finds nothing" is the smallest step number per request. An ``OR`` join condition would
plan as a nested loop, so each tier is its own equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.text import is_blank, series_list, sql_trim, trim_ws
from cohortspark.operators.catalog import latest_instances
from cohortspark.operators.frames import spread_join

REQUEST_KEY = ["message_id", "attempt"]
ARCHIVES = ["primary", "secondary"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``(message_id, attempt)``; rows equal in those are copies."""
    return requests.dropDuplicates(REQUEST_KEY)


def _request_ids(requests: DataFrame, with_series: bool = False) -> DataFrame:
    """Request key, archive and trimmed identifiers (and the requested series list)."""
    cols = [
        *REQUEST_KEY,
        "archive",
        *(["project_name"] if "project_name" in requests.columns else []),
        F.coalesce(trim_ws("study_uid"), F.lit("")).alias("_uid"),
        F.coalesce(trim_ws("mrn"), F.lit("")).alias("_mrn"),
        F.coalesce(trim_ws("accession_number"), F.lit("")).alias("_acc"),
    ]
    if with_series:
        cols.append(series_list("series_uid").alias("_series"))
    return requests.select(*cols)


def _studies(instances: DataFrame, with_series: bool) -> tuple[DataFrame, DataFrame]:
    """Catalog reduced to distinct studies (or series): by UID, and by MRN and accession.

    One pass over the instances reduces them to distinct identities; both lookups derive from that
    much smaller table.
    """
    extra = ["series_uid"] if with_series else []
    identities = instances.select("store", "study_uid", *extra, "mrn", "accession_number").distinct()
    by_uid = identities.select("store", "study_uid", *extra).distinct()
    by_ident = identities.where(~is_blank("mrn") & ~is_blank("accession_number"))
    return by_uid, by_ident


def _tier_hits(reqs: DataFrame, instances: DataFrame, step_of_store: Column | None) -> DataFrame:
    """All candidate hits of requests (with ``_store``) at both tiers, with a step number.

    ``_series`` (a non-empty list of requested series, or empty for the whole study) limits hits to
    those series when present. The step is ``2 * store rank + tier``.
    """
    with_series = "_series" in reqs.columns
    by_uid, by_ident = _studies(instances, with_series)
    store_rank = step_of_store if step_of_store is not None else F.lit(0)
    base = reqs.withColumn("_store_rank", store_rank)
    if with_series:
        whole = base.where(F.size("_series") == 0)
        listed = base.where(F.size("_series") > 0).withColumn("_want", F.explode("_series"))
        uid_hits = whole.join(
            by_uid, (F.col("_store") == by_uid["store"]) & (F.col("_uid") == by_uid["study_uid"])
        ).unionByName(
            listed.join(
                by_uid,
                (F.col("_store") == by_uid["store"])
                & (F.col("_uid") == by_uid["study_uid"])
                & (F.col("_want") == by_uid["series_uid"]),
            ).drop("_want")
        )

        def ident_cond(d: DataFrame) -> Column:
            return (
                (F.col("_store") == d["store"])
                & (F.col("_mrn") == d["mrn"])
                & (F.col("_acc") == d["accession_number"])
            )

        ident_hits = whole.where((F.col("_mrn") != "") & (F.col("_acc") != "")).join(
            by_ident, ident_cond(by_ident)
        ).unionByName(
            listed.where((F.col("_mrn") != "") & (F.col("_acc") != ""))
            .join(by_ident, ident_cond(by_ident) & (F.col("_want") == by_ident["series_uid"]))
            .drop("_want")
        ).drop("mrn", "accession_number")
    else:
        uid_hits = base.where(F.col("_uid") != "").join(
            by_uid, (F.col("_store") == by_uid["store"]) & (F.col("_uid") == by_uid["study_uid"])
        )
        ident_hits = (
            base.where((F.col("_mrn") != "") & (F.col("_acc") != ""))
            .join(
                by_ident,
                (F.col("_store") == by_ident["store"])
                & (F.col("_mrn") == by_ident["mrn"])
                & (F.col("_acc") == by_ident["accession_number"]),
            )
            .drop("mrn", "accession_number")
        )
    keep = REQUEST_KEY + ["_store", "_store_rank", "study_uid"] + (["series_uid"] if with_series else [])
    uid_hits = uid_hits.where(F.col("_uid") != "").select(*keep).withColumn("tier", F.lit("uid"))
    ident_hits = ident_hits.select(*keep).withColumn("tier", F.lit("mrn_accession"))
    hits = uid_hits.unionByName(ident_hits).withColumn(
        "_step", F.col("_store_rank") * 2 + F.when(F.col("tier") == "uid", 1).otherwise(2)
    )
    return hits


def _first_step(hits: DataFrame) -> DataFrame:
    """Only the hits of each request's first successful step."""
    w = Window.partitionBy(*REQUEST_KEY)
    return hits.withColumn("_min", F.min("_step").over(w)).where(F.col("_step") == F.col("_min"))


def match_studies(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Studies the request's own archive holds: ``(message_id, attempt, study_uid, tier, archive)``."""
    reqs = _request_ids(distinct_requests(requests)).withColumn("_store", F.col("archive"))
    hits = _first_step(_tier_hits(reqs, instances.where(F.col("store").isin(ARCHIVES)), None))
    return hits.select(*REQUEST_KEY, "study_uid", "tier", F.col("_store").alias("archive")).distinct()


def match_series(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Series the request's archive holds, limited to the listed series when there are any."""
    reqs = _request_ids(distinct_requests(requests), with_series=True).withColumn(
        "_store", F.col("archive")
    )
    hits = _first_step(_tier_hits(reqs, instances.where(F.col("store").isin(ARCHIVES)), None))
    return hits.select(*REQUEST_KEY, "study_uid", "series_uid", "tier").distinct()


def resolve_archive(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Cascade primary by UID, primary by MRN and accession, secondary likewise; else not found.

    One row per matched study at the winning step, ``archive`` naming the store; a request with no
    match anywhere gets one row with archive ``not_found``. Cache rows are never used.
    """
    reqs = _request_ids(distinct_requests(requests))
    both = reqs.withColumn("_store", F.explode(F.array(*[F.lit(a) for a in ARCHIVES])))
    rank = F.when(F.col("_store") == "primary", 0).otherwise(1)
    hits = _first_step(_tier_hits(both, instances.where(F.col("store").isin(ARCHIVES)), rank))
    found = hits.select(
        *REQUEST_KEY, "study_uid", F.col("_store").alias("archive"), "tier"
    ).distinct()
    missing = reqs.select(*REQUEST_KEY).join(found.select(*REQUEST_KEY), REQUEST_KEY, "left_anti")
    not_found = missing.select(
        *REQUEST_KEY,
        F.lit(None).cast("string").alias("study_uid"),
        F.lit("not_found").alias("archive"),
        F.lit(None).cast("string").alias("tier"),
    )
    return found.unionByName(not_found)


def missing_instances(
    requests: DataFrame, instances: DataFrame, resolved: DataFrame | None = None
) -> DataFrame:
    """The fetch list: instances of each resolved study in its archive (only the requested series
    when listed) whose SOP UID has no cache row. Compared instance by instance, never by counts.
    ``resolved`` (from ``resolve_archive``) may be passed in when the caller has it already."""
    if resolved is None:
        resolved = resolve_archive(requests, instances)
    resolved = resolved.where(F.col("archive") != "not_found")
    series = distinct_requests(requests).select(*REQUEST_KEY, series_list("series_uid").alias("_series"))
    wanted = resolved.join(series, REQUEST_KEY).withColumnRenamed("archive", "store")
    archive_rows = instances.where(F.col("store").isin(ARCHIVES)).select(
        "store", "study_uid", "series_uid", "sop_uid"
    ).distinct()
    # A study may hold a large share of all instances: spread its rows over many tasks.
    whole = spread_join(
        archive_rows, wanted.where(F.size("_series") == 0).drop("_series"), ["store", "study_uid"]
    )
    listed = spread_join(
        archive_rows,
        wanted.where(F.size("_series") > 0).select(
            *REQUEST_KEY, "store", "study_uid", F.explode("_series").alias("series_uid")
        ),
        ["store", "study_uid", "series_uid"],
    )
    keep = [*REQUEST_KEY, "study_uid", "series_uid", "sop_uid", F.col("store").alias("archive")]
    whole, listed = whole.select(*keep), listed.select(*keep)
    cached = instances.where(F.col("store") == "cache").select("sop_uid").distinct()
    return whole.unionByName(listed).join(cached, "sop_uid", "left_anti").distinct().select(
        *REQUEST_KEY, "study_uid", "series_uid", "sop_uid", "archive"
    )


def cache_completeness(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Archive and cache instance counts for each resolved request's study.

    Counts are computed once per study by aggregation and then joined to the requests.
    """
    resolved = resolve_archive(requests, instances).where(F.col("archive") != "not_found")
    cache_sops = instances.where(F.col("store") == "cache").select("sop_uid").distinct()
    arch = (
        instances.where(F.col("store").isin(ARCHIVES))
        .select("store", "study_uid", "sop_uid")
        .distinct()
        .join(cache_sops.withColumn("_cached", F.lit(True)), "sop_uid", "left")
        .groupBy("store", "study_uid")
        .agg(
            F.count(F.lit(1)).alias("n_archive"),
            F.count_if(F.col("_cached").isNull()).alias("_n_missing"),
        )
    )
    in_cache = (
        instances.where(F.col("store") == "cache")
        .groupBy("study_uid")
        .agg(F.count_distinct("sop_uid").alias("n_cache"))
    )
    return (
        resolved.join(
            arch,
            (resolved["archive"] == arch["store"]) & (resolved["study_uid"] == arch["study_uid"]),
            "left",
        )
        .drop(arch["study_uid"])
        .join(in_cache, "study_uid", "left")
        .select(
            *REQUEST_KEY,
            "study_uid",
            F.coalesce("n_archive", F.lit(0)).alias("n_archive"),
            F.coalesce("n_cache", F.lit(0)).alias("n_cache"),
            (F.coalesce("_n_missing", F.lit(0)) == 0).alias("complete"),
        )
    )


def cohort_not_cached(cohort: DataFrame, instances: DataFrame) -> DataFrame:
    """Cohort rows whose trimmed accession is not exactly any cache accession (blank never is)."""
    cached = (
        instances.where((F.col("store") == "cache") & ~is_blank("accession_number"))
        .select(F.col("accession_number").alias("_acc"))
        .distinct()
    )
    return cohort.withColumn("_acc", F.coalesce(trim_ws("accession_number"), F.lit(""))).join(
        cached, "_acc", "left_anti"
    ).drop("_acc")


def local_wall_time(ts: str, tz: str, session_tz: str) -> Column:
    """A timestamp as wall-clock time in ``tz`` (``TIMESTAMP_NTZ``), independent of session zone."""
    return F.convert_timezone(F.lit(session_tz), F.lit(tz), F.col(ts).cast("timestamp_ntz"))


def flag_secondary_window(requests: DataFrame, tz: str = "Europe/London") -> DataFrame:
    """Secondary-archive requests that must wait: local 08:00:00 to 20:00:00 inclusive, or a
    Saturday or Sunday. Primary requests never wait."""
    session_tz = requests.sparkSession.conf.get("spark.sql.session.timeZone")
    local = local_wall_time("requested_at", tz, session_tz)
    clock = F.date_format(local, "HHmmssSSSSSS")
    weekend = F.dayofweek(local).isin(1, 7)
    daytime = (clock >= F.lit("080000000000")) & (clock <= F.lit("200000000000"))
    return distinct_requests(requests).select(
        *REQUEST_KEY,
        "archive",
        "requested_at",
        ((F.col("archive") == "secondary") & (weekend | daytime)).alias("deferred"),
        "priority",
    )


def route_outcomes(requests: DataFrame, instances: DataFrame, tz: str = "Europe/London") -> DataFrame:
    """What happens to each attempt: ``done``, ``retry`` (deferred secondary), ``to_secondary``
    (primary miss, same priority) or ``dead_letter`` (secondary miss)."""
    flagged = flag_secondary_window(requests, tz)
    found = match_studies(requests, instances).select(*REQUEST_KEY).distinct().withColumn(
        "_found", F.lit(True)
    )
    j = flagged.join(found, REQUEST_KEY, "left")
    is_found = F.col("_found").isNotNull()
    outcome = (
        F.when(F.col("archive") == "primary", F.when(is_found, "done").otherwise("to_secondary"))
        .when(F.col("deferred"), "retry")
        .when(is_found, "done")
        .otherwise("dead_letter")
    )
    return j.withColumn("outcome", outcome).select(
        *REQUEST_KEY,
        "outcome",
        F.when(F.col("outcome").isin("to_secondary", "retry"), F.col("priority"))
        .cast("int")
        .alias("next_priority"),
    )


def request_backlog(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Unfinished messages per archive queue. A message is finished when its latest attempt is found
    in the archive that attempt names; the primary count includes those waiting on the secondary."""
    latest = latest_attempts(requests)
    found = match_studies(latest, instances).select(*REQUEST_KEY).distinct().withColumn(
        "_found", F.lit(True)
    )
    j = latest.join(found, REQUEST_KEY, "left")
    waiting = F.col("_found").isNull()
    counts = j.agg(
        F.count_distinct(F.when(waiting, F.col("message_id"))).alias("primary"),
        F.count_distinct(
            F.when(waiting & (F.col("archive") == "secondary"), F.col("message_id"))
        ).alias("secondary"),
    )
    return counts.select(
        F.expr("stack(2, 'primary', `primary`, 'secondary', `secondary`) AS (archive, n_waiting)")
    )


def latest_attempts(requests: DataFrame) -> DataFrame:
    """Each message's latest attempt."""
    d = distinct_requests(requests)
    last = d.groupBy("message_id").agg(F.max("attempt").alias("attempt"))
    return d.join(last, REQUEST_KEY, "left_semi")


def archive_instances(instances: DataFrame) -> DataFrame:
    """Current archive rows (latest copy per store and SOP UID)."""
    return latest_instances(instances.where(F.col("store").isin(ARCHIVES)))


# Reference SQL (DuckDB) for the cohort rows the cache lacks.
COHORT_NOT_CACHED_SQL = """
SELECT procedure_id, mrn, accession_number, project_name, study_date, study_uid
FROM cohort_lines
WHERE regexp_replace(accession_number, '^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') NOT IN (
  SELECT accession_number FROM dicom_instances
  WHERE store = 'cache' AND accession_number IS NOT NULL
    AND regexp_replace(accession_number, '^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') <> '')
"""

_T = sql_trim

# Reference SQL (DuckDB) for matching and resolution; requests trimmed, one per (message, attempt).
_REQUESTS_SQL = f"""
SELECT DISTINCT ON (message_id, attempt) message_id, attempt, archive, priority, requested_at,
       coalesce({_T('study_uid')}, '') AS u, coalesce({_T('mrn')}, '') AS m,
       coalesce({_T('accession_number')}, '') AS a, series_uid
FROM study_requests
"""

_HITS_SQL = f"""
WITH r AS ({_REQUESTS_SQL}),
st(store, rank) AS (VALUES ('primary', 0), ('secondary', 1)),
s AS (SELECT DISTINCT store, study_uid FROM dicom_instances WHERE store IN ('primary', 'secondary')),
i AS (SELECT DISTINCT store, mrn, accession_number, study_uid FROM dicom_instances
      WHERE store IN ('primary', 'secondary')
        AND {_T('mrn')} <> '' AND {_T('accession_number')} <> '')
SELECT r.message_id, r.attempt, r.archive AS requested, st.store, st.rank, s.study_uid, 'uid' AS tier,
       st.rank * 2 + 1 AS step
FROM r CROSS JOIN st JOIN s ON s.store = st.store AND s.study_uid = r.u WHERE r.u <> ''
UNION ALL
SELECT r.message_id, r.attempt, r.archive, st.store, st.rank, i.study_uid, 'mrn_accession',
       st.rank * 2 + 2
FROM r CROSS JOIN st JOIN i ON i.store = st.store AND i.mrn = r.m AND i.accession_number = r.a
WHERE r.m <> '' AND r.a <> ''
"""

MATCH_STUDIES_SQL = f"""
WITH h AS (SELECT * FROM ({_HITS_SQL}) WHERE store = requested),
b AS (SELECT *, min(step) OVER (PARTITION BY message_id, attempt) AS first FROM h)
SELECT DISTINCT message_id, attempt, study_uid, tier, store AS archive FROM b WHERE step = first
"""

RESOLVE_ARCHIVE_SQL = f"""
WITH h AS ({_HITS_SQL}),
b AS (SELECT *, min(step) OVER (PARTITION BY message_id, attempt) AS first FROM h),
found AS (SELECT DISTINCT message_id, attempt, study_uid, store AS archive, tier FROM b WHERE step = first)
SELECT * FROM found
UNION ALL
SELECT r.message_id, r.attempt, NULL, 'not_found', NULL
FROM ({_REQUESTS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.message_id = r.message_id AND f.attempt = r.attempt)
"""

FLAG_SECONDARY_WINDOW_SQL = f"""
WITH r AS ({_REQUESTS_SQL}),
l AS (SELECT *, timezone('Europe/London', requested_at) AS local FROM r)
SELECT message_id, attempt, archive, requested_at,
       archive = 'secondary' AND (isodow(local) IN (6, 7)
         OR strftime(local, '%H:%M:%S.%f') BETWEEN '08:00:00.000000' AND '20:00:00.000000') AS deferred
FROM l
"""

REQUEST_BACKLOG_SQL = f"""
WITH r AS ({_REQUESTS_SQL}),
latest AS (SELECT * FROM r QUALIFY attempt = max(attempt) OVER (PARTITION BY message_id)),
found AS (SELECT DISTINCT message_id, attempt FROM ({_HITS_SQL}) WHERE store = requested),
w AS (SELECT l.* FROM latest l
      WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.message_id = l.message_id AND f.attempt = l.attempt))
SELECT 'primary' AS archive, count(DISTINCT message_id) AS n_waiting FROM w
UNION ALL
SELECT 'secondary', count(DISTINCT message_id) FROM w WHERE archive = 'secondary'
"""

_RESOLVED_SQL = f"""
WITH h AS ({_HITS_SQL}),
b AS (SELECT *, min(step) OVER (PARTITION BY message_id, attempt) AS first FROM h)
SELECT DISTINCT message_id, attempt, study_uid, store AS archive FROM b WHERE step = first
"""

CACHE_COMPLETENESS_SQL = f"""
WITH res AS ({_RESOLVED_SQL}),
cache AS (SELECT DISTINCT sop_uid FROM dicom_instances WHERE store = 'cache'),
arch AS (SELECT d.store, d.study_uid, count(*) AS n_archive,
                count(*) FILTER (WHERE c.sop_uid IS NULL) AS n_missing
         FROM (SELECT DISTINCT store, study_uid, sop_uid FROM dicom_instances
               WHERE store IN ('primary', 'secondary')) d
         LEFT JOIN cache c USING (sop_uid) GROUP BY 1, 2),
inc AS (SELECT study_uid, count(DISTINCT sop_uid) AS n_cache FROM dicom_instances
        WHERE store = 'cache' GROUP BY 1)
SELECT res.message_id, res.attempt, res.study_uid, coalesce(a.n_archive, 0) AS n_archive,
       coalesce(inc.n_cache, 0) AS n_cache, coalesce(a.n_missing, 0) = 0 AS complete
FROM res LEFT JOIN arch a ON a.store = res.archive AND a.study_uid = res.study_uid
LEFT JOIN inc ON inc.study_uid = res.study_uid
"""

_SERIES_LIST_SQL = (
    "list_filter(list_transform(string_split(coalesce(series_uid, ''), '\\'), "
    "lambda x: " + sql_trim("x") + "), lambda x: x <> '')"
)

MISSING_INSTANCES_SQL = f"""
WITH res AS ({_RESOLVED_SQL}),
r AS (SELECT DISTINCT ON (message_id, attempt) message_id, attempt, {_SERIES_LIST_SQL} AS series
      FROM study_requests),
d AS (SELECT DISTINCT store, study_uid, series_uid, sop_uid FROM dicom_instances
      WHERE store IN ('primary', 'secondary')),
cache AS (SELECT DISTINCT sop_uid FROM dicom_instances WHERE store = 'cache')
SELECT DISTINCT res.message_id, res.attempt, res.study_uid, d.series_uid, d.sop_uid, res.archive
FROM res JOIN r USING (message_id, attempt)
JOIN d ON d.store = res.archive AND d.study_uid = res.study_uid
WHERE (len(r.series) = 0 OR list_contains(r.series, d.series_uid))
  AND d.sop_uid NOT IN (SELECT sop_uid FROM cache)
"""

ROUTE_OUTCOMES_SQL = f"""
WITH f AS ({FLAG_SECONDARY_WINDOW_SQL}),
r AS ({_REQUESTS_SQL}),
found AS (SELECT DISTINCT message_id, attempt FROM ({MATCH_STUDIES_SQL})),
o AS (SELECT f.message_id, f.attempt, r.priority,
        CASE WHEN f.archive = 'primary' THEN
               CASE WHEN found.message_id IS NOT NULL THEN 'done' ELSE 'to_secondary' END
             WHEN f.deferred THEN 'retry'
             WHEN found.message_id IS NOT NULL THEN 'done' ELSE 'dead_letter' END AS outcome
      FROM f JOIN r USING (message_id, attempt)
      LEFT JOIN found USING (message_id, attempt))
SELECT message_id, attempt, outcome,
       CASE WHEN outcome IN ('to_secondary', 'retry') THEN priority END AS next_priority
FROM o
"""

MATCH_SERIES_SQL = f"""
WITH r AS ({_REQUESTS_SQL}),
rs AS (SELECT *, {_SERIES_LIST_SQL} AS series FROM r),
d AS (SELECT DISTINCT store, study_uid, series_uid, mrn, accession_number FROM dicom_instances
      WHERE store IN ('primary', 'secondary')),
h AS (SELECT rs.message_id, rs.attempt, d.study_uid, d.series_uid, 'uid' AS tier, 1 AS step
      FROM rs JOIN d ON d.store = rs.archive AND d.study_uid = rs.u
      WHERE rs.u <> '' AND (len(rs.series) = 0 OR list_contains(rs.series, d.series_uid))
      UNION ALL
      SELECT rs.message_id, rs.attempt, d.study_uid, d.series_uid, 'mrn_accession', 2
      FROM rs JOIN d ON d.store = rs.archive AND d.mrn = rs.m AND d.accession_number = rs.a
      WHERE rs.m <> '' AND rs.a <> '' AND {_T('d.mrn')} <> '' AND {_T('d.accession_number')} <> ''
        AND (len(rs.series) = 0 OR list_contains(rs.series, d.series_uid)))
SELECT DISTINCT message_id, attempt, study_uid, series_uid, tier FROM h
QUALIFY step = min(step) OVER (PARTITION BY message_id, attempt)
"""
