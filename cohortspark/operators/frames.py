"""DataFrame helpers shared by the operators: joins with hot keys, a filter for wide rows and a
distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.workspace import ensure_checkpoint_dir

def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total order without pulling all rows into one partition.

    A range-partitioned sort puts each partition's rows after those of the partitions before it.
    Each row is tagged with its partition and a per-partition consecutive id, and the tagged rows are
    checkpointed to the shared directory, so the tags cannot change between the two uses below (a
    re-planned or recomputed sort could split partitions differently). The row counts per partition
    are a tiny table whose running sum gives each partition's offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    firsts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = firsts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off", "_m0")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + (F.col("_mid") - F.col("_m0")) + 1)
        .drop("_pid", "_mid", "_off", "_m0")
    )


# Buckets a hot key is spread over when a per-key lookup meets per-row data.
SPREAD_BUCKETS = 16


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    spread_by: str = "sop_uid",
    buckets: int = SPREAD_BUCKETS,
) -> DataFrame:
    """Join per-row data to a per-key lookup so that no key lands in a single task.

    One study may hold a third of all instances. Hashing ``spread_by`` into ``buckets`` spreads each
    key's rows over that many partitions, and the lookup (a handful of rows per key) is repeated once
    per bucket, so the hot key's rows are joined by many tasks instead of one.
    """
    salted_rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)))
    salted_lookup = lookup.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_rows.join(salted_lookup, [*on, "_bucket"], how).drop("_bucket")


#: 64-bit words of a key filter; with one key in ten bits it lets a tenth of all other rows through.
FILTER_WORDS = 1 << 20


def likely_rows(rows: DataFrame, keys: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """Those of ``rows`` whose ``key`` is in ``keys``, and a few more.

    For rows with whole headers or pixels, ahead of a join that needs only some of them: each key sets
    one bit in a broadcast table of at most ``words`` rows, and rows without their bit stay where they
    are instead of crossing the network to find no match.
    """
    place = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(words)), F.pmod(place, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    table = keys.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_mask"))
    return rows.join(F.broadcast(table), (word == F.col("_word")) & (F.getbit("_mask", bit) == 1), "left_semi")
