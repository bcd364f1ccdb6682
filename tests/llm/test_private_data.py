"""Personal data by strict rules and by learnt ones. All names, numbers and addresses are made up."""

from __future__ import annotations

import numpy as np

from cohortspark.llm.private_data import FEATURES, _examples, find_private_data

SCHEMA = "doc_id long, text string, kind string, strict int"


def found(spark, texts: dict[int, str | None], **options) -> dict:
    table = spark.createDataFrame([(i, t, "k", 1) for i, t in texts.items()], SCHEMA)
    rows = find_private_data(table, **options).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: ([tuple(s) for s in r.strict], [tuple(s) for s in r.spans]) for r in rows}


def test_a_text_with_very_many_addresses(spark):
    text = " ".join(f"10.0.{i // 250 % 250}.{i % 250}" for i in range(100_000))
    strict, spans = found(spark, {1: text, 2: None, 3: ""})[1]
    assert len(strict) == len(text.split()) and set(strict) <= set(spans)
    at = np.cumsum([0] + [len(p) + 1 for p in text.split()])
    assert [s[1] for s in strict] == at[:-1].tolist()


def test_trees_find_a_phone_number_without_its_plus(spark):
    rng = np.random.default_rng(3)

    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    texts = {}
    for i in range(400):
        texts[i] = (
            f"Please call +{rng.integers(10, 99)} {digits(3)} {digits(4)} {digits(3)} or write to 10.{i % 250}.3.4 today, "
            f"order {digits(4)}-{digits(16)} of 20{digits(2)}-0{i % 9 + 1}-1{i % 9}, card 4111 1111 1111 1111, part x{digits(12)}y"
        )
    planted = "Please call 49 301 2345 678 any time"
    strict, spans = found(spark, texts | {1000: planted})[1000]
    assert strict == []
    start = planted.index("49")
    assert ("phone", start, start + len("49 301 2345 678")) in spans


def test_trees_learn_from_every_settled_proposal(spark):
    candidates = spark.range(30_000).selectExpr(
        "id AS _row", "0 AS start", "'ip' AS kind", "CASE id % 3 WHEN 0 THEN 1.0D WHEN 1 THEN 0.0D END AS _label", *[f"CAST(id % 7 AS DOUBLE) AS {f}" for f in FEATURES]
    )
    examples = _examples(candidates).groupBy("_label").sum("_n").collect()
    assert {r[0]: r[1] for r in examples} == {1.0: 10_000, 0.0: 10_000}
