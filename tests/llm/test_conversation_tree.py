"""The tree of common beginnings against a dictionary of prefixes. All turns are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from cohortspark.llm.conversation_tree import gather_turns, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, node int"


def plain_tree(conversations: list[tuple]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        turns = tuple(turns or ())
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)

    def below(node):
        return [n for n in members if n[: len(node)] == node]

    def children(node):
        return sum(len(n) == len(node) + 1 for n in below(node))

    return {
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
            sum(not children(n) for n in below(node)),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n),
            sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


@pytest.mark.parametrize("shard_size", [1, 3, 2048])
def test_tree_is_the_same_for_every_shard_size(spark, shard_size):
    hello, answer = ("user", "hello there you"), ("bot", "good day")
    rows = [(i, [hello, answer]) for i in range(20)]
    rows += [(30, [hello, ("user", "good day")]), (31, [hello]), (32, None), (33, []), (34, [("", "")]), (35, [("", "")] * 40)]
    rows += [(40 + i, [hello, answer, ("user", f"and number {i % 3}"), ("bot", "a b c")]) for i in range(9)]
    # Joined without a mark between them, these two turns would read alike.
    rows += [(60, [("user", "a")]), (61, [("use", "ra")])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = prefix_tree(table, shard_size=shard_size, shard_turns=60).drop("node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
    got = got.collect()
    want = plain_tree(rows)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "two"), (1, None, None, "first"), (1, 1, "a", None), (1, 1, "a", None), (2, 0, "c", "only")]
    turns = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns} == {
        1: [("", "first"), ("a", ""), ("a", ""), ("b", "two")], 2: [("c", "only")]
    }


def test_no_conversations_make_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
