"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import join_groups, stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    In each round a node takes the smallest label among its neighbours', and then its label's label,
    so long chains halve. Every round is written out, and the last one changes nothing.
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("_to"))
    ends = stage(ends.unionByName(ends.select(F.col("_to").alias("node"), F.col("node").alias("_to"))), "ends")
    labels = stage(
        ends.groupBy("node").agg(
            F.least(F.min("_to"), F.first("node")).alias("component"), F.count(F.lit(1)).alias("_degree")
        ),
        "labels",
    )
    while True:
        of = labels.select(F.col("node").alias("_to"), F.col("component").alias("_near"), "_degree")
        near = join_groups(ends, of, ["_to"], "_degree", "node").groupBy("node").agg(F.min("_near").alias("_near"))
        closer = stage(
            labels.join(near, "node").select(
                "node", F.least("component", "_near").alias("component"), "_degree", F.col("component").alias("_was")
            ),
            "closer",
        )
        if closer.where("component != _was").isEmpty():
            return labels.select("node", "component")
        used = closer.groupBy("component").agg(F.count(F.lit(1)).alias("_used"))
        jump = closer.select(F.col("node").alias("component"), F.col("component").alias("_next")).join(used, "component")
        labels = stage(
            join_groups(closer, jump, ["component"], "_used", "node").select(
                "node", F.coalesce("_next", "component").alias("component"), "_degree"
            ),
            "labels",
        )
