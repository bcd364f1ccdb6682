"""The tree of common beginnings of conversations, from bitmaps of who says what at which place."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import stage

PART = (
    "shard long, at long, size long, parent long, depth long, node binary, words long, n long, "
    "first long, ends array<long>"
)
ROOT = bytes(16)


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text, in the order of ``turn``) from one row a turn.

    A null ``turn`` comes first; equal ones are ordered by role and text. Null roles and texts are
    empty. A turn given twice stays twice.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    in_order = F.sort_array(F.collect_list(turn))
    turns = F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def _walk(shard: int, ids: list[int], said: list[list[bytes]], words: list[list[int]]) -> pa.RecordBatch:
    """The tree of one shard's conversations, parents first.

    ``spoken`` has, for each place and turn, a bitmap of the conversations with that turn there. The
    members of a child are the members of its parent that are in one of these bitmaps.
    """
    spoken: dict[tuple[int, bytes], int] = {}
    over: dict[int, int] = {}
    for i, turns in enumerate(said):
        bit = 1 << i
        over[len(turns)] = over.get(len(turns), 0) | bit
        for at, turn in enumerate(turns):
            spoken[at, turn] = spoken.get((at, turn), 0) | bit
    parent, depth, node, count, n, first, ends = [], [], [], [], [], [], []
    open_nodes = [((1 << len(ids)) - 1, 0, ROOT, 0, -1)]
    while open_nodes:
        members, deep, name, spent, above = open_nodes.pop()
        here, ended = len(parent), members & over.get(deep, 0)
        parent.append(above)
        depth.append(deep)
        node.append(name)
        count.append(spent)
        n.append(members.bit_count())
        first.append(ids[(members & -members).bit_length() - 1])
        ends.append([ids[i] for i in _bits(ended)])
        going_on = members ^ ended
        while going_on:
            one = (going_on & -going_on).bit_length() - 1
            turn = said[one][deep]
            child = going_on & spoken[deep, turn]
            going_on ^= child
            below = hashlib.blake2b(name + turn, digest_size=16).digest()
            open_nodes.append((child, deep + 1, below, words[one][deep], here))
    size = [1] * len(parent)
    for i in range(len(parent) - 1, 0, -1):
        size[parent[i]] += size[i]
    columns = [[shard] * len(parent), range(len(parent)), size, parent, depth, node, count, n, first, ends]
    kinds = [pa.int64()] * 5 + [pa.binary()] + [pa.int64()] * 3 + [pa.list_(pa.int64())]
    names = [c.split()[0] for c in PART.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _bits(bitmap: int):
    """The places of the ones, from the lowest on."""
    data = np.frombuffer(bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def _shards(most: int, most_turns: int):
    def run(batches):
        shard = TaskContext.get().partitionId() << 32
        ids, said, words, turns = [], [], [], 0
        for batch in batches:
            for conv, own, count in zip(*(batch[c].to_pylist() for c in ("conv_id", "said", "words")), strict=True):
                if ids and (len(ids) == most or turns + len(own) > most_turns):
                    yield _walk(shard, ids, said, words)
                    shard, ids, said, words, turns = shard + 1, [], [], [], 0
                ids.append(conv)
                said.append(own)
                words.append(count)
                turns += len(own)
        if ids:
            yield _walk(shard, ids, said, words)

    return run


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _sums(table: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes. A node seen by several shards is counted by its
    ``owner`` alone, so that adding up the shards gives the whole tree's figures."""
    table = table.sort_by("at")
    size, parent, words, n, total, over = (table[c].to_numpy() for c in ("size", "parent", "words", "n", "total", "over"))
    own = table["owner"].to_numpy() == table["shard"].to_numpy()
    at = np.arange(len(size))

    def below(values: np.ndarray) -> np.ndarray:
        so_far = np.r_[0, np.cumsum(values)]
        return so_far[at + size] - so_far[at]

    children = np.bincount(parent[1:], own[1:], len(size)).astype(np.int64)
    conv = table["conv_id"].to_numpy()
    above = pa.array(conv[parent], mask=parent < 0)
    ends = table["ends"].to_pylist()
    digests = [_digest(e) if len(e) == all_ends else None for e, all_ends in zip(ends, over, strict=True)]
    return pa.table(
        {
            "node": table["node"], "depth": table["depth"], "conv_id": conv, "parent_conv_id": above, "n_convs": total,
            "n_children": children, "n_leaves": below((own & (total == over)).astype(np.int64)),
            "saved_tokens": below((n - own) * words), "ends_sha256": pa.array(digests, pa.string()),
        }
    )


def _digest_streams(batches):
    """Digests of end lists that come in parts, in order: each part goes through the hash and is gone."""
    node, sha = None, None
    for batch in batches:
        for name, ids in zip(batch["node"], batch["ends"], strict=True):
            part = ",".join(map(str, ids.values.to_numpy())).encode()
            if name.as_py() == node:
                sha.update(b"," + part)
                continue
            if node is not None:
                yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})
            node, sha = name.as_py(), hashlib.sha256(part)
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})


def prefix_tree(conversations: DataFrame, shard_size: int = 2048, shard_turns: int = 1 << 17) -> DataFrame:
    """One row for each distinct beginning of the ``turns`` of ``conversations`` (``conv_id``, ``turns``).

    A node at depth d stands for the first d turns, role and text; the root, at depth 0, for none. Its
    members are the conversations that start so. Columns: ``node`` (the beginning's 16-byte name),
    ``depth``, ``conv_id`` (smallest member), ``parent_conv_id`` (its parent's ``conv_id``, null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, which it
    belongs to), ``saved_tokens`` (words that need no second reading if every beginning is read once:
    over the subtree, members but one times the words of the last turn) and ``ends_sha256`` (digest of
    the ids, ascending and comma-joined, of members that end here).

    A null or empty ``turns`` makes a conversation without turns, which is a member of the root. A
    ``conv_id`` given twice counts twice. An empty table gives an empty result.

    Conversations are dealt out by ``conv_id`` into shards of ``shard_size``, or fewer if they have over
    ``shard_turns`` turns. Each shard makes its own tree, and trees are merged by name, so a beginning
    that a third of all conversations share is one row a shard.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    name = F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.char_length(t["role"]), F.lit(":"), t["role"], t["text"]))))
    words = F.transform(turns, lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    in_order = (
        conversations.select("conv_id", name.alias("said"), words.alias("words"))
        .repartitionByRange("conv_id")
        .sortWithinPartitions("conv_id")
    )
    parts = stage(in_order.mapInArrow(_shards(shard_size, shard_turns), PART), "shard_trees")
    whole = parts.groupBy("node").agg(
        F.sum("n").alias("total"), F.sum(F.size("ends")).alias("over"), F.min("first").alias("conv_id"), F.min("shard").alias("owner")
    )
    joined = parts.join(whole, "node")
    sums = joined.groupBy("shard").applyInArrow(
        _sums,
        "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string",
    )
    spread = joined.where((F.size("ends") > 0) & (F.size("ends") < F.col("over"))).select("node", "shard", "ends")
    digests = (
        spread.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
        .mapInArrow(_digest_streams, "node binary, ends_sha256 string")
    )
    same = [F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")]
    added = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    return (
        sums.unionByName(digests, allowMissingColumns=True)
        .groupBy("node")
        .agg(*same, *added, F.max("ends_sha256").alias("ends_sha256"))
    )
