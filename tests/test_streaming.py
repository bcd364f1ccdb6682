"""Streams equal their batch result, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import os
import tempfile

from cohortspark.operators import quality
from cohortspark.sources.tables import read_table
from cohortspark.streaming import audit
from tests.helpers import spark_rows


def test_header_audit_stream_equals_batch_and_resumes(spark, sf0001):
    instances = read_table(spark, sf0001, "dicom_instances")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(sf0001, "dicom_instances.parquet")
    first = audit.stream_header_audit(spark, path, instances.schema, work)
    again = audit.stream_header_audit(spark, path, instances.schema, work)
    batch = quality.audit_headers(instances)
    assert first.count() == instances.count()
    assert spark_rows(again) == spark_rows(batch)
