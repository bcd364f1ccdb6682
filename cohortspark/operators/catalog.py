"""The instance catalog: which DICOM instances each store (primary, secondary archive, cache) holds.

``dicom_instances`` has one row per stored copy. An instance received again replaces the earlier
copy, and exact replays of a row are equal in every column, so "the current catalog" is the latest
row per ``(store, sop_uid)``. Per-key choices use a row-number window whose partial limit runs before
the shuffle; per-study and per-patient summaries use partial aggregation, so the QA phantom study,
which holds a large share of all rows, is combined on the map side instead of in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def latest_per(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_instances(instances: DataFrame) -> DataFrame:
    """Per store, the latest received copy of each instance."""
    return latest_per(instances, ["store", "sop_uid"], [F.col("received_at").desc()])


def cached_instances(instances: DataFrame) -> DataFrame:
    """Cache rows only, the latest per ``sop_uid``."""
    return latest_per(
        instances.where(F.col("store") == "cache"), ["sop_uid"], [F.col("received_at").desc()]
    )


def newest_copy(instances: DataFrame) -> DataFrame:
    """Per ``sop_uid`` across all stores, the latest copy; ties by store name."""
    return latest_per(
        instances, ["sop_uid"], [F.col("received_at").desc(), F.col("store").asc()]
    )


def select_backfill(instances: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Cached studies with ``start <= study_date < end`` and their distinct cached instances."""
    return (
        instances.where(
            (F.col("store") == "cache")
            & (F.col("study_date") >= F.lit(start))
            & (F.col("study_date") < F.lit(end))
        )
        .groupBy("study_uid", "study_date")
        .agg(F.count_distinct("sop_uid").alias("n_instances"))
    )


def cache_study_updates(instances: DataFrame) -> DataFrame:
    """Per cached study: last update and smallest accession number."""
    return (
        instances.where(F.col("store") == "cache")
        .groupBy("study_uid")
        .agg(
            F.max("received_at").alias("last_update"),
            F.min("accession_number").alias("accession_number"),
        )
    )


def newest_studies(instances: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cached studies most recently updated; rank 1 is the newest, ties by study UID.

    A top-k: each task keeps its own ``n`` best and only those meet in the final step.
    """
    top = cache_study_updates(instances).orderBy(
        F.col("last_update").desc(), F.col("study_uid").asc()
    ).limit(n)
    w = Window.orderBy(F.col("last_update").desc(), F.col("study_uid").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "study_uid", "accession_number", "last_update"
    )


def purge_oldest(instances: DataFrame, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """The cache catalog without its ``n`` least recently updated studies, and those studies.

    If the cache holds ``n`` or fewer studies every one is purged and the catalog is empty.
    """
    purged = (
        cache_study_updates(instances)
        .orderBy(F.col("last_update").asc(), F.col("study_uid").asc())
        .limit(n)
        .select("study_uid", "last_update")
    )
    # At most n rows: a broadcast whose size is the parameter.
    remaining = instances.where(F.col("store") == "cache").join(
        F.broadcast(purged.select("study_uid")), "study_uid", "left_anti"
    )
    return remaining, purged


def retention_plan(instances: DataFrame, max_bytes: int = 0, max_patients: int = 0) -> DataFrame:
    """Cached patients a store must recycle to stay within its patient and byte quotas.

    Patients (``mrn``, null as empty) are ordered newest first by last received instance, ties by
    MRN. A patient is kept while the running patient count and running byte total stay within the
    quotas (0 is no limit); every later patient is listed. The running totals are computed in two
    levels: within day buckets of ``last_received`` in parallel, then over the small per-day table.
    """
    current = latest_instances(instances.where(F.col("store") == "cache"))
    patients = current.groupBy(F.coalesce("mrn", F.lit("")).alias("mrn")).agg(
        F.max("received_at").alias("last_received"),
        F.sum("size_bytes").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_instances"),
    )
    patients = patients.withColumn("_day", F.to_date("last_received"))
    inner = Window.partitionBy("_day").orderBy(F.col("last_received").desc(), F.col("mrn").asc())
    running = Window.partitionBy("_day").orderBy(
        F.col("last_received").desc(), F.col("mrn").asc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    local = patients.withColumn("_i", F.row_number().over(inner)).withColumn(
        "_b", F.sum("n_bytes").over(running)
    )
    days = patients.groupBy("_day").agg(F.count(F.lit(1)).alias("_dn"), F.sum("n_bytes").alias("_db"))
    before = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "_day",
        F.coalesce(F.sum("_dn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_db").over(before), F.lit(0)).alias("_off_b"),
    )
    totals = local.join(offsets, "_day").select(
        "mrn",
        "last_received",
        "n_bytes",
        "n_instances",
        (F.col("_off_n") + F.col("_i")).alias("_count"),
        (F.col("_off_b") + F.col("_b")).alias("_bytes"),
    )
    within = F.lit(True)
    if max_patients > 0:
        within = within & (F.col("_count") <= max_patients)
    if max_bytes > 0:
        within = within & (F.col("_bytes") <= max_bytes)
    return totals.where(~within).select("mrn", "last_received", "n_bytes", "n_instances")



# Reference SQL (DuckDB) for the catalog reports above, with the parameters the bundled jobs use.
LATEST_INSTANCES_SQL = """
SELECT store, sop_uid, received_at, study_uid, series_uid, size_bytes, path
FROM dicom_instances
QUALIFY row_number() OVER (PARTITION BY store, sop_uid ORDER BY received_at DESC) = 1
"""

SELECT_BACKFILL_SQL = """
SELECT study_uid, study_date, count(DISTINCT sop_uid) AS n_instances
FROM dicom_instances
WHERE store = 'cache' AND study_date >= DATE '2023-01-01' AND study_date < DATE '2024-01-01'
GROUP BY study_uid, study_date
"""

NEWEST_STUDIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_update DESC, study_uid) AS INTEGER) AS rank,
       study_uid, accession_number, last_update
FROM (SELECT study_uid, max(received_at) AS last_update, min(accession_number) AS accession_number
      FROM dicom_instances WHERE store = 'cache' GROUP BY study_uid)
ORDER BY last_update DESC, study_uid
LIMIT 10
"""

PURGE_OLDEST_SQL = """
WITH purged AS (
  SELECT study_uid FROM dicom_instances WHERE store = 'cache'
  GROUP BY study_uid ORDER BY max(received_at), study_uid LIMIT 10)
SELECT sop_uid, study_uid, series_uid, received_at, path
FROM dicom_instances
WHERE store = 'cache' AND study_uid NOT IN (SELECT study_uid FROM purged)
"""

# Reference SQL (DuckDB): the current cache row per instance, used by the queries below.
CACHED_INSTANCES_SQL = """
SELECT * FROM dicom_instances WHERE store = 'cache'
QUALIFY row_number() OVER (PARTITION BY sop_uid ORDER BY received_at DESC) = 1
"""

RETENTION_PLAN_SQL = """
WITH cur AS (
  SELECT * FROM dicom_instances WHERE store = 'cache'
  QUALIFY row_number() OVER (PARTITION BY store, sop_uid ORDER BY received_at DESC) = 1),
p AS (
  SELECT coalesce(mrn, '') AS mrn, max(received_at) AS last_received, sum(size_bytes) AS n_bytes,
         count(*) AS n_instances
  FROM cur GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY last_received DESC, mrn) AS k FROM p)
SELECT mrn, last_received, n_bytes, n_instances FROM r WHERE k > 200
"""
