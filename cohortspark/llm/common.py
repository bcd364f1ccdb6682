"""Helpers that the text operators share: staging, plain lower case and joins with hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.workspace import new_run_dir, text_batches

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A key with more than one row in so many is joined by broadcast; there can be no more such keys.
HOT_SHARE = 1000


def stage(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: it is computed once, and losing an
    executor later loses nothing."""
    path = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    with text_batches(df.sparkSession):
        df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def join_groups(
    rows: DataFrame, groups: DataFrame, on: list[str], size: str, spread_by: str, share: int = HOT_SHARE
) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row a key and, in ``size``, about how many
    of ``rows`` have that key.

    Keys with more than one in ``share`` of these rows are fewer than ``share`` whatever the size of
    the data, so they are broadcast. Their rows, and rows whose key is null, then go to the other
    join under a salt, so no task gets all rows of a key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c not in on]
    hot = F.col(size) * share > total
    heavy = groups.where(hot).select(
        *on, F.lit(True).alias("_hot"), *[F.col(c).alias(f"_hot_{c}") for c in values]
    )
    light = groups.select(
        *on, F.when(hot, -1).otherwise(0).alias("_salt"), *[F.col(c).alias(f"_low_{c}") for c in values]
    )
    alone = F.col("_hot").isNotNull()
    for c in on:
        alone = alone | F.col(c).isNull()
    salted = rows.join(F.broadcast(heavy), on, "left").withColumn(
        "_salt", F.when(alone, 1 + F.pmod(F.hash(spread_by), F.lit(share))).otherwise(0)
    )
    joined = salted.join(light, [*on, "_salt"], "left")
    return joined.select(
        *rows.columns, *[F.coalesce(f"_hot_{c}", f"_low_{c}").alias(c) for c in values]
    )


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` of ``rows`` for each value of ``label``, chosen by a hash of ``doc_id``, so that
    rare labels are learnt as well as common ones."""
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    luck = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(counts), label).where(luck * F.col("count") < most).drop("count")
