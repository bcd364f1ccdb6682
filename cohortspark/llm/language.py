"""Language identification: multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortspark.llm.common import labelled_sample
from cohortspark.llm.words import slices

FEATURE_BITS = 16
LONGEST = 3
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x32000)] + [False])
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``weights`` has a row for each of ``languages``; scores are divided by ``temperature``."""

    languages: list[str]
    inverse_frequency: np.ndarray
    weights: np.ndarray
    temperature: float


def _gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the text's character 1- to 3-grams, and how often each occurs. Letters are in lower
    case; any other characters between them are one blank. Without a letter there are none."""
    total = None
    text = text or ""
    for at in range(0, len(text), 1 << 20):
        piece = text[max(0, at - LONGEST + 1) : at + (1 << 20)].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        letter = _IS_LETTER[np.minimum(codes, len(_IS_LETTER) - 1)]
        codes = np.where(letter, codes, 32)[letter | np.r_[True, letter[:-1]]]
        if not letter.any():
            continue
        grams, found = codes * np.uint32(0x9E3779B1), []
        for n in range(1, LONGEST + 1):
            found.append((grams ^ grams >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - FEATURE_BITS))
            grams = (grams[: len(codes) - n] ^ codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        counts = np.bincount(np.concatenate(found), minlength=1 << FEATURE_BITS)
        total = counts if total is None else total + counts
    if total is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slots = np.flatnonzero(total)
    return slots, total[slots]


def _weighted(slots: np.ndarray, counts: np.ndarray, inverse_frequency: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * inverse_frequency[slots]
    return x / max(np.sqrt(x @ x), 1e-12)


def _frequencies(batches):
    """One row a task: in how many of its texts each slot occurs."""
    seen, n = np.zeros(1 << FEATURE_BITS, np.int64), 0
    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            seen[_gram_counts(text)[0]] += 1
            n += 1
    yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "seen": pa.array([seen.tobytes()])})


def _add(table: pa.Table) -> pa.Table:
    seen = sum(np.frombuffer(x.as_py(), np.int64) for x in table["seen"])
    return pa.table({"n": pa.array([sum(table["n"].to_pylist())], pa.int64()), "seen": pa.array([seen.tobytes()])})


def _features(batches):
    for batch in slices(batches):
        found = [_gram_counts(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict(
            {
                "lang": batch["lang"],
                "slots": pa.array([s.astype(np.uint32).tobytes() for s, _ in found]),
                "counts": pa.array([c.astype(np.uint32).tobytes() for _, c in found]),
            }
        )


def _follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int, rate: float, l1: float, l2: float
) -> np.ndarray:
    """Weights by follow-the-regularised-leader with a rate for each weight and elastic-net penalties."""
    z, n = np.zeros((classes, 1 << FEATURE_BITS)), np.zeros((classes, 1 << FEATURE_BITS))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            slots, x, label = examples[i]
            zs, ns = z[:, slots], n[:, slots]
            w = weights(zs, ns)
            miss = _softmax(w @ x)
            miss[label] -= 1
            g = miss[:, None] * x
            after = ns + g * g
            z[:, slots] = zs + g - (np.sqrt(after) - np.sqrt(ns)) / rate * w
            n[:, slots] = after
    return weights(z, n)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language_model(
    docs: DataFrame, per_language: int = 500, passes: int = 3, rate: float = 1.0, l1: float = 0.01, l2: float = 0.1
) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either don't count. None if no row does.

    Document frequencies cover every row. The classifier is fitted on a sample of about
    ``per_language`` texts a language; a fifth of these only sets the temperature.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    schema = "n long, seen binary"
    part = known.select("text").mapInArrow(_frequencies, schema)
    part = part.groupBy(F.pmod(F.spark_partition_id(), F.lit(4096))).applyInArrow(_add, schema)
    part = part.groupBy(F.pmod(F.spark_partition_id(), F.lit(64))).applyInArrow(_add, schema)
    parts = part.collect()
    n = sum(r["n"] for r in parts)
    if not n:
        return None
    seen = sum(np.frombuffer(r["seen"], np.int64) for r in parts)
    inverse_frequency = np.log((1 + n) / (1 + seen)) + 1
    sample = labelled_sample(known, "lang", per_language).orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = sample.select("lang", "text").mapInArrow(_features, "lang string, slots binary, counts binary").collect()
    languages = sorted({r["lang"] for r in rows})
    examples = []
    for r in rows:
        slots = np.frombuffer(r["slots"], np.uint32).astype(np.int64)
        if len(slots):
            x = _weighted(slots, np.frombuffer(r["counts"], np.uint32), inverse_frequency)
            examples.append((slots, x, languages.index(r["lang"])))
    if not examples:
        return None
    aside, learnt = examples[::5], [e for i, e in enumerate(examples) if i % 5] or examples
    weights = _follow_the_leader(learnt, len(languages), passes, rate, l1, l2)
    scores = np.array([weights[:, s] @ x for s, x, _ in aside])
    labels = np.array([label for _, _, label in aside])

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    temperature = min(np.geomspace(0.1, 10, 81), key=loss)
    return LanguageModel(languages, inverse_frequency.astype(np.float32), weights.astype(np.float32), float(temperature))


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the calibrated probability of that language.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0, and so is every
    text without a model. Columns of these two names are replaced.
    """

    def run(batches):
        for batch in slices(batches):
            names, scores = [], []
            for text in batch["text"].to_pylist():
                slots, counts = _gram_counts(text)
                if model is None or not len(slots):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                x = _weighted(slots, counts, model.inverse_frequency)
                p = _softmax(model.weights[:, slots] @ x / model.temperature)
                names.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            found = {"lang_pred": pa.array(names, pa.string()), "lang_score": pa.array(scores, pa.float64())}
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in columns} | found)

    kept = docs.drop("lang_pred", "lang_score")
    columns = kept.columns
    added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return kept.mapInArrow(run, StructType(kept.schema.fields + added))
