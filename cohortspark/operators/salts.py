"""Per-project hashing salts: kept once stored, minted at random for new projects.

A salt is written to the protected salt store before anything is hashed with it, and a stored salt is
never overwritten, so every later run hashes the same identifiers to the same values.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortspark.functions.hashing import check_length
from cohortspark.workspace import path_exists


def _mint(length: int):
    @pandas_udf("string")
    def random_hex_salt(projects: pd.Series) -> pd.Series:
        return pd.Series([secrets.token_hex(length // 2) for _ in projects], dtype="object")

    return random_hex_salt.asNondeterministic()


def read_salts(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, store):
        return spark.createDataFrame([], "project_name string, salt string")
    return spark.read.parquet(store).select("project_name", "salt")


def ensure_salts(projects: DataFrame, store: str, length: int = 16) -> DataFrame:
    """Return ``(project_name, salt, new)`` for every project, minting and storing missing salts.

    New salts are random lower-case hex of ``2 * (length // 2)`` characters. They are appended to the
    store first and then read back, so a retried task can never hand out a salt that was not stored.
    """
    check_length(length)
    spark = projects.sparkSession
    wanted = projects.select("project_name").where(F.col("project_name").isNotNull()).distinct()
    existing = read_salts(spark, store)
    missing = wanted.join(existing, "project_name", "left_anti")
    minted = missing.withColumn("salt", _mint(length)(F.col("project_name")))
    # Appending is the one write; the read below sees it, and a rerun finds nothing missing.
    minted.write.mode("append").parquet(store)
    stored = read_salts(spark, store)
    before = existing.select("project_name").withColumn("_had", F.lit(True))
    return (
        wanted.join(stored, "project_name")
        .join(before, "project_name", "left")
        .select("project_name", "salt", F.col("_had").isNull().alias("new"))
    )
