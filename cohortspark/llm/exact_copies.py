"""Exact duplicates by progressive refinement: length, then the head's hash, then the whole text's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import join_groups, lower_ascii, stage


def find_copies(docs: DataFrame, head_chars: int = 256, slots: int = 1 << 20) -> DataFrame:
    """One row for each row of ``docs``: its columns but ``text``, and ``keep_id``, ``group_size`` and
    ``kept``, which replace columns of these names.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal
    texts the largest ``doc_id`` stays; rows that repeat both the text and the ``doc_id`` are all
    marked alike, and a null ``doc_id`` stays only where its group has no other. An empty table gives
    an empty result.

    The first read takes only lengths and heads. Pairs of length and head that occur once are done;
    those that occur again mark one of ``slots`` slots, a table whose size does not grow with the
    data. The second read hashes in full only the texts whose slot is marked; a text that shares its
    slot by chance just forms a group of its own.
    """
    others = [c for c in docs.columns if c not in ("text", "keep_id", "group_size", "kept")]
    # All other columns travel in one, so none of their names can clash with those used here.
    docs = docs.select(F.struct(*others).alias("_doc"), F.coalesce("text", F.lit("")).alias("_text"))
    text = F.col("_text")
    n_bytes = F.octet_length(text)
    head = F.xxhash64(lower_ascii(F.substring(text, 1, head_chars)))
    slot = F.pmod(F.xxhash64("_bytes", "_head"), F.lit(slots))
    again = (
        docs.select(n_bytes.alias("_bytes"), head.alias("_head"))
        .groupBy("_bytes", "_head")
        .count()
        .where("count > 1")
        .select(slot.alias("_slot"))
        .distinct()
    )
    rest = docs.withColumns({"_bytes": n_bytes, "_head": head}).withColumn("_slot", slot)
    full = stage(
        rest.join(F.broadcast(again.withColumn("_again", F.lit(True))), "_slot", "left").select(
            "_doc", F.when(F.col("_again"), F.sha2(lower_ascii(text), 256)).alias("_full")
        ),
        "full_hashes",
    )
    groups = (
        full.where("_full IS NOT NULL")
        .groupBy("_full")
        .agg(F.max("_doc.doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
        .where("_size > 1")
    )
    found = join_groups(full, groups, ["_full"], "_size", "_doc")
    keep = F.when(F.col("_size").isNull(), F.col("_doc.doc_id")).otherwise(F.col("_keep"))
    return found.select(
        "_doc.*",
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.col("_doc.doc_id").eqNullSafe(keep).alias("kept"),
    )
