"""Vectors in clusters around centroids: exact integer k-means, kept in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import stage

#: Components become integers of this many steps a unit.
STEPS = 1024
#: Larger components would take squared distances or sums beyond 64 bits.
LARGEST = 1 << 17


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and ``_v``: the components of every complete vector, times 1024 and rounded down.

    Vectors that are null, have another length, or hold a null, a NaN or an infinity are left out. A
    component beyond +-131072 stops the job with a message that says so.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall("embedding", lambda x: F.abs(x) <= LARGEST)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    too_large = F.raise_error(F.lit(f"embedding has a component beyond {LARGEST}")).cast("array<bigint>")
    rows = vectors.where((F.size("embedding") == dims) & sound)
    return rows.select("vec_id", F.when(fits, whole).otherwise(too_large).alias("_v"))


def _nearest(centroids: list[list[int]]) -> Column:
    """The least (squared distance, number) over all centroids; they are literals in the plan."""
    pairs = []
    for number, centroid in enumerate(centroids):
        literal = f"array({', '.join(f'{x}L' for x in centroid)})"
        squares = f"zip_with(_v, {literal}, (a, b) -> (a - b) * (a - b))"
        distance = f"aggregate({squares}, 0L, (total, square) -> total + square)"
        pairs.append(f"struct({distance} AS distance, {number} AS cluster)")
    return F.expr(f"array_min(array({', '.join(pairs)}))")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid``
    for each complete vector of ``vectors`` (``vec_id``, ``embedding``).

    The centroids start as the vectors whose ids have the smallest hashes under ``seed``. In each round
    every vector goes to its nearest centroid, the smaller number on a tie, and every centroid that has
    vectors moves to their mean, rounded down. All of it is integer arithmetic, so the result doesn't
    depend on how the rows are dealt out. With fewer vectors than ``clusters`` each starts one; an
    empty table, or one without complete vectors, gives an empty result. Rows that repeat count each.

    A round is one pass that sums columns per cluster before anything is shuffled; ``clusters`` rows
    come to the driver, whatever the number of vectors.
    """
    points = stage(whole_vectors(vectors, dims), "whole_vectors")
    luck = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(luck, "vec_id", "_v").limit(clusters).collect()
    centroids = [list(r["_v"]) for r in first]
    for _ in range(rounds if centroids else 0):
        sums = F.expr(f"array({', '.join(f'sum(_v[{i}])' for i in range(dims))})")
        moved = points.groupBy(_nearest(centroids)["cluster"].alias("cluster")).agg(F.count("*").alias("n"), sums.alias("sums"))
        new = list(centroids)
        for r in moved.collect():
            new[r["cluster"]] = [total // r["n"] for total in r["sums"]]
        if new == centroids:
            break
        centroids = new
    if not centroids:
        near = F.lit(None).cast("struct<distance:bigint,cluster:int>")
        placed = points.select("vec_id", near.alias("_near"))
    else:
        placed = stage(points.select("vec_id", _nearest(centroids).alias("_near")), "clustered")
    spread = {r["cluster"]: r["total"] for r in placed.groupBy("_near.cluster").agg(F.sum("_near.distance").alias("total")).collect()}
    own = F.col("_near.cluster")

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.from_json(F.lit(str(values)), f"array<{kind}>"), own)

    numbers = range(len(centroids))
    return placed.select(
        "vec_id",
        own.alias("cluster"),
        F.col("_near.distance").alias("distance"),
        of_cluster([spread.get(k, 0) for k in numbers], "bigint").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("bigint").alias("inertia"),
        of_cluster(centroids, "array<bigint>").alias("centroid"),
    )
