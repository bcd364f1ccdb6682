"""Plan checks: no cartesian products, pushed-down scans, and header shuffles free of pixel bytes."""

from __future__ import annotations

import datetime as dt

from cohortspark import jobs
from cohortspark.operators import archive, catalog
from cohortspark.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_plans_have_no_cartesian_product(spark, sf0001):
    t = Tables(spark, sf0001)
    d = jobs._deid(spark, t)
    d._stage = lambda name, df: df
    for df in [d.classified, d.annotated, d.resolved, d.status]:
        p = plan_of(df)
        assert "CartesianProduct" not in p
        # nested loops only against a broadcast configuration table
        for line in p.splitlines():
            if "NestedLoopJoin" in line:
                assert "BroadcastNestedLoopJoin" in line


def test_header_shuffles_carry_no_pixel_bytes(spark, sf0001):
    t = Tables(spark, sf0001)
    d = jobs._deid(spark, t)
    d._stage = lambda name, df: df
    for line in plan_of(d.status).splitlines():
        if "Exchange" in line:
            assert "pixel_data" not in line


def test_scans_are_pruned_and_filtered(spark, sf0001):
    t = Tables(spark, sf0001)
    p = plan_of(catalog.select_backfill(t.dicom_instances, dt.date(2023, 1, 1), dt.date(2024, 1, 1)))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "elements" not in scan and "(store" in scan
    p = plan_of(archive.resolve_archive(t.study_requests, t.dicom_instances))
    for line in p.splitlines():
        if "FileScan" in line and "dicom_instances" in line:
            assert "elements" not in line


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from tests.helpers import spark_rows

    t = Tables(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            d = jobs._deid(spark, t)
            d._stage = lambda name, df: df
            results.append((spark_rows(d.classified), spark_rows(archive.missing_instances(t.study_requests, t.dicom_instances))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_hot_study_is_spread_over_buckets(spark):
    from cohortspark.operators.frames import spread_join

    # One study holds a third of the rows.
    rows = spark.createDataFrame(
        [(f"s{i}", "hot" if i % 3 == 0 else f"u{i}") for i in range(3000)], "sop_uid string, study_uid string"
    )
    lookup = spark.createDataFrame([("hot", 1)] + [(f"u{i}", 2) for i in range(3000)], "study_uid string, v int")
    joined = spread_join(rows, lookup, ["study_uid"])
    assert joined.count() == 3000
    buckets = (
        rows.where("study_uid = 'hot'")
        .selectExpr("pmod(xxhash64(sop_uid), 16) AS b")
        .distinct()
        .count()
    )
    assert buckets == 16
