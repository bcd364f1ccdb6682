"""Named side outputs of a job run: rejects, reports, queues and private tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class JobOutputs:
    """Parquet outputs under one run folder: ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` (replacing an earlier write of the same name) and return it read back."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        # A partitioned table without rows has no file to take a schema from.
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result that several outputs reuse, cutting its lineage so it is
        computed once and survives the loss of the executors that computed it."""
        return self.write(f"_stages/{name}", df)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
