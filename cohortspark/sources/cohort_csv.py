"""Reading cohort CSV files as text cells.

Every column is read as text with the header's names, so identifiers keep their leading zeros and
nothing is inferred; an empty cell becomes ``""``, never null. The typed reading (strict parsing,
trimming, rejects) is ``operators.cohort.read_cohort_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_cohort_cells(spark: SparkSession, path: str) -> DataFrame:
    """All cells of the cohort CSV file(s) at ``path`` as text, blanks as empty strings."""
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in raw.columns])
