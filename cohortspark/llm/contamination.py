"""Benchmark passages in training texts: winnowed fingerprints, joined and extended to whole windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import join_groups, stage
from cohortspark.llm.words import ALPHANUMERIC, grams, hash_words, slices, utf8

#: Slots of the filter that says which benchmark fingerprints exist: 4 MB as bits, whatever their number.
SLOT_BITS = 25
HITS = "n_words long, hits array<struct<start: int, size: int, print: long, span: long>>"


def _windows(texts: pa.Array, size: int, gram: int):
    """Of each text's runs of ``size`` words: text index, first word's index among all words, and
    fingerprint, the least hash among the run's word ``gram``s."""
    words, text, _, _ = hash_words(*utf8(texts), ALPHANUMERIC)
    n = len(words) - size + 1
    if n <= 0:
        return words, text, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    g = grams(words, min(gram, size))
    least = g[:n].copy()
    for i in range(1, size - min(gram, size) + 1):
        np.minimum(least, g[i : i + n], out=least)
    start = np.flatnonzero(text[:n] == text[size - 1 :])
    return words, text, start, least[start]


def _item_windows(size: int, gram: int):
    """Every window of every item; an item with fewer words is one window."""

    def run(batches):
        for batch in slices(batches):
            _, text, _, _ = hash_words(*utf8(batch["text"]), ALPHANUMERIC)
            length = np.bincount(text, minlength=batch.num_rows)
            for n in np.unique(np.minimum(length, size)):
                if n:
                    some = batch.filter(pa.array((length == n) if n < size else (length >= n)))
                    words, text, start, least = _windows(some["text"], int(n), gram)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "item_id": some["item_id"].take(pa.array(text[start])),
                            "size": pa.array(np.full(len(start), n, np.int32)),
                            "print": pa.array(least.view(np.int64)),
                            "span": pa.array(grams(words, int(n))[start].view(np.int64)),
                        }
                    )

    return run


def _document_hits(bits: bytes, sizes: list[int], gram: int):
    """For each document its number of words and the windows whose fingerprint the filter has."""

    def run(batches):
        known = np.frombuffer(bits, np.uint8)
        for batch in slices(batches):
            found = []
            for size in sizes:
                words, text, start, least = _windows(batch["text"], size, gram)
                slot = (least >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                hit = (known[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                start, least = start[hit], least[hit]
                # The windows' own hashes, computed only where a fingerprint was found.
                span = np.zeros(0, np.uint64)
                if len(start):
                    span = grams(words[start[:, None] + np.arange(size)].T, size)[0]
                found.append((text[start], start, np.full(len(start), size), least, span))
            text_of, start, size, least, span = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 5
            if not sizes:
                _, text, _, _ = hash_words(*utf8(batch["text"]), ALPHANUMERIC)
            n_words = np.bincount(text, minlength=batch.num_rows)
            order = np.argsort(text_of, kind="stable")
            first_word = np.cumsum(n_words) - n_words
            values = pa.StructArray.from_arrays(
                [
                    pa.array((start - first_word[text_of.astype(np.int64)])[order].astype(np.int32)),
                    pa.array(size[order].astype(np.int32)),
                    pa.array(least[order].astype(np.uint64).view(np.int64)),
                    pa.array(span[order].astype(np.uint64).view(np.int64)),
                ],
                names=["start", "size", "print", "span"],
            )
            ends = np.r_[0, np.cumsum(np.bincount(text_of.astype(np.int64), minlength=batch.num_rows))]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(n_words.astype(np.int64)),
                    "hits": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values),
                }
            )

    return run


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """How much of each document's words lies in passages of ``items`` (``item_id``, ``text``).

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. A window is
    ``window`` successive words of an item, or the whole item if it has fewer; every word of a document
    inside an occurrence of a window is hit. Returns for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` and ``items``, the sorted ids of the items found as strings.

    Winnowing keeps the least hash of the word ``gram``s in each window. Equal windows have equal
    fingerprints, so none is missed. Documents are read once; fingerprints that no item has are
    dropped at once by a filter of fixed size, the others are joined with the items' and extended to
    the whole window. Null and empty texts have no words; items without words or id are not looked
    for; rows that share a ``doc_id`` share their hits.
    """
    id_type = dict(items.dtypes)["item_id"]
    windows = stage(
        items.where("item_id IS NOT NULL")
        .select("item_id", "text")
        .mapInArrow(_item_windows(window, gram), f"item_id {id_type}, size int, print long, span long")
        .distinct(),
        "item_windows",
    )
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    slot = F.shiftrightunsigned("print", 64 - SLOT_BITS)
    bits = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    bytes_set = windows.groupBy((slot / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), slot % 8).cast("int")).alias("bits")
    )
    for r in bytes_set.toLocalIterator():
        bits[r["byte"]] = r["bits"]
    id_of = dict(docs.dtypes)["doc_id"]
    read = stage(
        docs.select("doc_id", "text").mapInArrow(
            _document_hits(bits.tobytes(), sizes, gram), f"doc_id {id_of}, {HITS}"
        ),
        "document_hits",
    )
    hits = read.select("doc_id", F.inline("hits"))
    key = ["size", "print", "span"]
    spans = windows.groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("_items"))
    used = hits.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).join(spans, key)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "size"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["start"] + x["size"] - F.greatest(a["end"], x["start"]))).alias("n"),
            F.greatest(a["end"], x["start"] + x["size"]).alias("end"),
        ),
    )["n"]
    found = (
        join_groups(hits, used, key, "_n", "doc_id")
        .where("_items IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            covered.cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items"),
        )
    )
    return (
        read.select("doc_id", "n_words")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
