"""Shards of equal row counts that keep linked documents together: balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import join_groups, stage
from cohortspark.operators.frames import ranked


def _pick(u: Column, bounds: list[float]) -> Column:
    """The index of the first bound above ``u``."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= u))


def _by_shard(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def _count_by(cells: DataFrame, shard: str, shards: int) -> list[int]:
    """Documents for each of the ``shards`` shards."""
    found = {r[0]: r[1] for r in cells.groupBy(shard).agg(F.sum("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _pack(groups: list[tuple[str, int]], room: list[int]) -> list[tuple[str, int, int]]:
    """Places (group, shard, documents) for large groups, largest first. Each takes the fullest shard that
    holds it; one that no shard can hold fills the emptiest ones. ``room`` shrinks accordingly."""
    places = []
    for group, n in sorted(groups, key=lambda g: (-g[1], g[0])):
        while n:
            holds = [s for s, r in enumerate(room) if r >= n]
            shard = min(holds, key=room.__getitem__) if holds else max(range(len(room)), key=room.__getitem__)
            took = min(n, room[shard])
            places.append((group, shard, took))
            room[shard] -= took
            n -= took
    return places


def _shares(asked: dict[tuple[int, int], int], free: list[int]) -> list[float]:
    """The largest share of what asks to enter each shard that can, where those who leave make room."""
    shares = [1.0] * len(free)
    for _ in range(100):
        enter, leave = [0] * len(free), [0.0] * len(free)
        for (old, new), n in asked.items():
            enter[new] += n
            leave[old] += n * shares[new]
        last, shares = shares, [
            min(1.0, max(0.0, f + out) / n) if n else 1.0 for f, out, n in zip(free, leave, enter, strict=True)
        ]
        if max(abs(x - y) for x, y in zip(last, shares, strict=True)) < 1e-3:
            break
    return shares


def _propagate(cells: DataFrame, room: list[int]) -> DataFrame:
    """Move documents to the shard that most of their group is in, until every group is in one shard.

    A cell (``_group``, ``shard``, ``n``) stands for the documents of a group in one shard, so a group
    has at most as many rows as there are shards. In each round the weaker cells of a group ask to join
    its strongest one. If more ask than there is ``room`` for, groups go or stay by a hash. Once less
    than half could go, all do: the few documents over are evened out by the ranking that follows.
    """
    turn = 0
    while True:
        strength = F.struct("n", F.xxhash64("_group", "shard"), "shard")
        best = F.max(strength).over(Window.partitionBy("_group"))["shard"]
        cells = stage(cells.withColumn("_to", best), "asked")
        moving = cells.where("_to != shard").groupBy("shard", "_to").agg(F.sum("n")).collect()
        if not moving:
            return cells.drop("_to")
        asked = {(r[0], r[1]): r[2] for r in moving}
        held = _count_by(cells, "shard", len(room))
        shares = _shares(asked, [r - n for r, n in zip(room, held, strict=True)])
        if 2 * sum(n * shares[new] for (_, new), n in asked.items()) < sum(asked.values()):
            shares = [1.0] * len(room)
        luck = F.pmod(F.xxhash64("_group", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        shard = F.when(luck < _by_shard(shares, F.col("_to")), F.col("_to")).otherwise(F.col("shard"))
        cells = cells.select("_group", shard.alias("shard"), "n").groupBy("_group", "shard").agg(F.sum("n").alias("n"))
        turn += 1


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    Row counts of shards differ by one at most. Documents with equal texts are linked, and stay in
    one shard as far as it can hold them. Null texts count no bytes and are linked with nothing; rows
    without ``doc_id`` are placed like others; an empty table gives an empty result.

    Groups of more than a twentieth of a shard are packed first. Smaller ones take their shards by label
    propagation within the room left, and documents without links fill the rest. A last ranking by
    shard evens the counts out: documents without links lie at both ends of each shard's range and
    large groups in its middle, so at most one group crosses from a shard to the next, and a small one
    if there is any.
    """
    rows = stage(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.when(F.col("text").isNotNull(), F.md5("text")).alias("_group"),
        ),
        "sizes",
    )
    total = rows.count()
    first_rows = [-(-s * total // shards) for s in range(shards + 1)]
    room = [after - first for first, after in zip(first_rows, first_rows[1:], strict=False)]
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    cells = rows.where("_group IS NOT NULL").groupBy("_group", start).agg(F.count(F.lit(1)).alias("n"))
    size = F.sum("n").over(Window.partitionBy("_group"))
    cells = stage(cells.withColumn("_size", size).where("_size > 1"), "cells")
    # Fewer than 20 groups a shard can be large.
    large = (F.col("_size") > 1) & (F.col("_size") * (20 * shards) > total)
    packed = _pack([tuple(r) for r in cells.where(large).select("_group", "_size").distinct().collect()], room)
    bounds = [sum(room[: s + 1]) / (sum(room) or 1) for s in range(shards - 1)]
    luck = F.pmod(F.xxhash64("_group", "shard"), F.lit(1 << 30)) / (1 << 30)
    small = cells.where(~large).select("_group", _pick(luck, bounds).alias("shard"), "n")
    small = _propagate(small.groupBy("_group", "shard").agg(F.sum("n").alias("n")), room)
    cells = small.select("_group", "shard", "n").unionByName(
        docs.sparkSession.createDataFrame(packed, "_group string, shard int, n long")
    )

    left = [max(0, r - n) for r, n in zip(room, _count_by(small, "shard", shards), strict=True)]
    bounds = [sum(left[: s + 1]) / (sum(left) or 1) for s in range(shards - 1)]
    places = cells.groupBy("_group").agg(
        F.sum("n").alias("_size"), F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("_places")
    )
    u = F.pmod(F.xxhash64(F.lit("place"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    # The place where the running count passes the document's share of the group.
    found = F.aggregate(
        "_places",
        F.struct((u * F.col("_size")).alias("left"), F.lit(-1).alias("shard")),
        lambda a, x: F.struct(
            (a["left"] - x["n"]).alias("left"),
            F.when((a["shard"] < 0) & (a["left"] < x["n"]), x["shard"]).otherwise(a["shard"]).alias("shard"),
        ),
    )["shard"]
    labelled = join_groups(rows, places, ["_group"], "_size", "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.coalesce(found, _pick(u, bounds)).alias("_label"),
        F.when(F.col("_size").isNull(), 4 * F.pmod(F.hash("doc_id"), F.lit(2)))
        .when(large, 2)
        .otherwise(1 + 2 * F.pmod(F.hash("_group"), F.lit(2)))
        .alias("_part"),
        F.when(F.col("_size").isNotNull(), F.col("_group")).alias("_group"),
    )
    order = [F.col(c) for c in ("_label", "_part", "_group", "doc_id")]
    shard = F.expr(f"int(((_rank - 1) * {shards}) div {max(total, 1)})")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (
        ranked(labelled, order, "_rank")
        .withColumn("shard", shard)
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_rank") - 1 - first).alias("slot"))
    )
