"""Personal data: strict patterns, and boosted trees over what looser patterns propose."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import stage

#: Leftmost matches of each kind. Possessive parts and the conditions on where a match may start only
#: save time on long runs; they change no match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may be personal data of each kind, at high recall; the trees decide.
LOOSE = {
    "email": r"(?<![^\s<(\[\"'])[^\s@]{1,64}+@[^\s@]{1,255}+",
    "ip": r"(?<![0-9])[0-9]{1,9}+(?:[.:][0-9]{1,9}+){2,7}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ .-]?[0-9]){11,19}",
    "phone": r"(?<![0-9+])[+(]?[0-9][0-9 ()./-]{5,24}[0-9]",
}
FEATURES = [*[f"_is_{kind}" for kind in STRICT], "_long", "_digits", "_dots", "_dashes", "_blanks", "_at", "_letters", "_groups", "_zero", "_named"]
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _found(text: Column, pattern: str) -> Column:
    """All matches in order: each one's ``value``, and of the gap before it the length, tail and first
    character. A last row without value holds the gap after the last match."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    cut = F.transform(
        pairs,
        lambda p: F.struct(
            F.length(p["gap"]).alias("gap"), F.right(p["gap"], F.lit(16)).alias("before"), F.left(p["gap"], F.lit(1)).alias("head"), p["hit"].alias("value")
        ),
    )
    return F.when(F.size(hits) > 0, cut)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(v),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _valid(kind: Column, value: Column) -> Column:
    """Whether a value of ``kind`` passes that kind's check."""
    checks = F.lit(False)
    for name, check in _VALID.items():
        checks = F.when(kind == name, check(value)).otherwise(checks)
    return checks


def _matches(read: DataFrame) -> DataFrame:
    """A row for each match, with its place in characters, whether it is ``strict``, and what surrounds it.

    Places are running sums over a text's matches, so a text with very many is no heavier a row than
    others.
    """
    kinds = [
        F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.col(f"_{name}_{kind}").alias("found"))
        for strict, name in ((True, "strict"), (False, "loose"))
        for kind in STRICT
    ]
    rows = read.select("_row", F.inline(F.array(*kinds))).select("_row", "kind", "strict", F.posexplode("found").alias("at", "m"))
    in_order = Window.partitionBy("_row", "kind", "strict").orderBy("at")
    value = F.col("m.value")
    end = F.sum(F.col("m.gap") + F.coalesce(F.length(value), F.lit(0))).over(in_order)
    placed = rows.select(
        "_row", "kind", "strict", "m.value", "m.before", F.lead("m.head").over(in_order).alias("after"), end.cast("int").alias("end")
    )
    placed = placed.where("value IS NOT NULL").withColumn("start", F.col("end") - F.length("value"))
    return placed.where(~F.col("strict") | _valid(F.col("kind"), F.col("value")))


def _candidates(matches: DataFrame) -> DataFrame:
    """The loose matches with their features, and with a label where the rules settle the matter.

    A candidate is personal data if a strict match of its kind overlaps it. It is none if one of another
    kind does, if its value can't be of its kind, or if it is part of a longer word or number. The
    features don't tell of the leading ``+`` that the strict rule for phone numbers wants, so that numbers
    without one are judged by the rest.
    """

    def overlap(*of: str) -> Column:
        """A strict match that starts no later reaches in, or one that starts no earlier starts inside."""
        by = Window.partitionBy("_row", *of)
        reach = F.max(F.when(F.col("strict"), F.col("end"))).over(by.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
        follow = F.min(F.when(F.col("strict"), F.col("start"))).over(by.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
        return F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(follow < F.col("end"), F.lit(False))

    def count(of: str) -> Column:
        return F.length(F.regexp_replace("value", f"[^{of}]", "")).cast("double")

    joined_on = F.col("before").rlike("[0-9A-Za-z]$") | F.col("after").rlike("[0-9A-Za-z]")
    refuted = joined_on | ~_valid(F.col("kind"), F.col("value")) | ((F.col("kind") == "email") & ~F.col("value").rlike("@.+[.]"))
    flagged = matches.withColumns({"_same": overlap("kind"), "_covered": overlap()}).where("NOT strict")
    plus = F.col("value").startswith("+").cast("int")
    return flagged.select(
        "_row",
        "kind",
        "start",
        "end",
        F.when(F.col("_same"), 1.0).when(F.col("_covered") | refuted, 0.0).alias("_label"),
        *[(F.col("kind") == kind).cast("double").alias(f"_is_{kind}") for kind in STRICT],
        (F.length("value") - plus).cast("double").alias("_long"),
        count("0-9").alias("_digits"),
        count(".").alias("_dots"),
        count("-").alias("_dashes"),
        count(" ").alias("_blanks"),
        count("@").alias("_at"),
        count("A-Za-z").alias("_letters"),
        F.size(F.split(F.regexp_replace("value", "^[^0-9]+", ""), "[^0-9]+")).cast("double").alias("_groups"),
        F.col("value").startswith("0").cast("double").alias("_zero"),
        F.lower("before").rlike("mail|phone|tel|call|card|addr|host|ip|contact").cast("double").alias("_named"),
    )


def _examples(candidates: DataFrame) -> DataFrame:
    """What the rules settle, all of it: every combination of features and label, and in ``_n`` how many
    candidates have it. ``_half`` deals the candidates out in two halves."""
    half = F.pmod(F.xxhash64("_row", "start", "kind"), F.lit(2))
    settled = candidates.where("_label IS NOT NULL").withColumn("_half", half)
    return settled.groupBy(*FEATURES, "_label", "_half").agg(F.count("*").cast("double").alias("_n"))


def _added(candidates: DataFrame, precision: float) -> DataFrame | None:
    """The candidates that no rule settles and the trees are sure of; None if there is nothing to learn."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    examples = stage(vectors.transform(_examples(candidates)).select("_features", "_label", "_half", "_n"), "pii_examples")
    if examples.select("_label", "_half").distinct().count() < 4:
        return None
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_n", maxIter=8, maxDepth=7, seed=1)
    sure = F.round(vector_to_array("probability")[1], 2)
    halves = [examples.where(F.col("_half") == i) for i in (0, 1)]
    # Trees that learnt from one half judge the other, so every example has a say in the threshold.
    judged = trees.fit(halves[0]).transform(halves[1]).unionByName(trees.fit(halves[1]).transform(halves[0]))
    # The lowest threshold at which enough of the examples are personal data.
    steps = judged.groupBy(sure.alias("p")).agg(F.sum(F.col("_label") * F.col("_n")).alias("good"), F.sum("_n").alias("n"))
    good = n = 0
    threshold = 1.01
    for r in sorted(steps.collect(), key=lambda r: -r["p"]):
        good, n = good + r["good"], n + r["n"]
        if good >= precision * n and r["p"] >= 0.5:
            threshold = r["p"]
    model = trees.fit(examples)
    return model.transform(vectors.transform(candidates.where("_label IS NULL"))).where(sure >= threshold).select("_row", "kind", "start", "end")


def find_private_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """``doc_id``, ``strict`` and ``spans`` for each row of ``docs``: arrays of kind, start and end.

    ``strict`` holds what the fixed rules find: e-mail and IP addresses, payment cards that pass the Luhn
    check and international phone numbers. Looser patterns propose more, and may overlap. Boosted trees
    learn from all proposals that the rules settle which formats and contexts go with personal data. Of
    the proposals left open, those above a threshold that kept the given ``precision`` on examples the
    trees had not learnt from join the strict ones in ``spans``. Positions count
    characters, the end is exclusive. Null and empty texts have no spans; rows that repeat are treated
    alike, each on its own; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    read = stage(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("_row"),
            *[_found(text, pattern).alias(f"_strict_{kind}") for kind, pattern in STRICT.items()],
            *[_found(text, pattern).alias(f"_loose_{kind}") for kind, pattern in LOOSE.items()],
        ),
        "pii_matches",
    )
    matches = stage(_matches(read), "pii_places")
    found = matches.where("strict").select("_row", "kind", "start", "end", F.lit(True).alias("strict"))
    added = _added(stage(_candidates(matches), "pii_candidates"), precision)
    if added is not None:
        found = found.unionByName(added.withColumn("strict", F.lit(False)))
    span = F.struct("kind", "start", "end")
    spans = found.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.when(F.col("strict"), span))).alias("strict"), F.sort_array(F.collect_list(span)).alias("spans")
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return read.select("doc_id", "_row").join(spans, "_row", "left").select(
        "doc_id", F.coalesce("strict", none).alias("strict"), F.coalesce("spans", none).alias("spans")
    )
