"""Whole release jobs: exporting is once-only across reruns, and retry rounds converge."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from cohortspark import jobs
from cohortspark.workspace import WIDE_ROWS, small_batches


def test_retry_rounds_converge(spark, sf0001):
    rounds = sorted(jobs.retry_until_stable(spark, sf0001).collect())
    assert 1 <= len(rounds) <= 5
    assert [r["round"] for r in rounds] == list(range(1, len(rounds) + 1))
    exported = [r["n_exported"] for r in rounds]
    assert exported == sorted(exported)
    if len(rounds) < 5:
        previous = exported[-2] if len(exported) > 1 else 0
        assert exported[-1] == previous


def test_wide_rows_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for b in batches:
            yield b.head(1).assign(id=len(b))

    with small_batches(spark):
        seen = [r.id for r in spark.range(0, 1000, 1, 1).mapInPandas(sizes, "id long").collect()]
    assert sum(seen) == 1000 and max(seen) <= WIDE_ROWS
    assert spark.conf.get(name) == before


def test_likely_rows_hold_every_match_and_few_others(spark):
    from cohortspark.operators.frames import likely_rows

    rows = spark.range(5000).selectExpr("cast(id as string) AS sop_uid")
    keys = rows.where("sop_uid % 50 = 0")
    got = {r[0] for r in likely_rows(rows, keys.union(keys), "sop_uid").collect()}
    assert {r[0] for r in keys.collect()} <= got and len(got) < 150
