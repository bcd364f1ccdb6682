"""Streaming header audit: every arriving instance row gets one audit row, stateless, appended to a
sink. The query's checkpoint makes a restart continue where it stopped, so no row is audited twice
or skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators.quality import audit_headers
from cohortspark.streaming.sources import parquet_stream


def stream_header_audit(
    spark: SparkSession, instances_path: str, schema, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Audit everything available under ``instances_path``; returns the audit sink."""
    stream = parquet_stream(spark, instances_path, schema, max_files_per_trigger)
    query = (
        audit_headers(stream)
        .writeStream.format("parquet")
        .option("path", f"{work_dir}/audit")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/audit")
