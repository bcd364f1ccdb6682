"""Cutting repeated strings against a set of all strings seen. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cohortspark.llm.repeats import LENGTH, cut_repeats


def plain_cut(texts: dict[int, str | None]) -> dict[int, bytes]:
    """What stays of each text, by every string's first place."""
    first, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            if string in first:
                gone[at : at + LENGTH] = True
            first.add(string)
        kept[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept


def passages() -> dict[int, str | None]:
    """One passage in many texts, whole or in part, in ever new surroundings, and texts that repeat themselves."""
    rng = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnop é"))

    def some(n: int) -> str:
        return "".join(rng.choice(letters, n))

    passage = some(260)
    texts = [some(rng.integers(0, 90)) + passage[rng.integers(0, 80) : rng.integers(170, 260)] + some(rng.integers(0, 90)) for _ in range(150)]
    texts += [None, "", "ab" * 300, "x" * 500, some(37) * 20, "y" * 99, "y" * 100, "y" * 101, texts[3], texts[3] + "!", "é" * 120]
    return dict(enumerate(texts))


@pytest.mark.parametrize(("runs_per_task", "share"), [(20_000, 1000), (10, 50), (10, 1)])
def test_cut_is_exact_however_common_strings_are_dealt_out(spark, runs_per_task, share):
    table = spark.createDataFrame(list(passages().items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: bytes(r.kept) for r in cut_repeats(table, runs_per_task, share).collect()}
    assert got == plain_cut(passages())


def test_a_row_given_twice_counts_once(spark):
    text = "".join(np.random.default_rng(1).choice(list("abcdefgh"), 300))
    rows = [(1, text), (1, text), (2, text[50:250]), (None, text), (None, None)]
    got = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got) == [(0, ""), (0, text), (1, text), (1, text), (2, "")]
