"""Reading the service's tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "person_links",
    "procedure_occurrence",
    "procedure_occurrence_links",
    "extract_summary",
    "cohort_lines",
    "extracts",
    "images",
    "study_requests",
    "dicom_instances",
    "pixel_frames",
    "project_policies",
    "tag_rules",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; a single file or a folder of parts."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under ``root``: ``Tables(spark, root).dicom_instances``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
