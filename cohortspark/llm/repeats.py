"""Long byte strings that earlier text already has, found and cut out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import HOT_SHARE, join_groups, stage
from cohortspark.llm.words import mix, powers, slices, utf8

#: Strings are compared at this length; their fingerprint is the least hash of so many bytes in them.
LENGTH, GRAM = 100, 32
#: Bits of the filters that say which runs matter: 16 MB whatever the input's size.
SLOT_BITS = 27
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _hashes(data: np.ndarray, most: int = 64) -> dict[int, np.ndarray]:
    """Hashes of all strings of 1, 2, 4 ... ``most`` bytes, each from two of half its length."""
    out = {1: _BYTE[data]}
    for i, factor in enumerate(_FACTORS[: most.bit_length() - 1]):
        n, h = 1 << i, out[1 << i]
        out[2 * n] = mix(h[:-n] * factor + h[n:]) if len(h) > n else h[:0]
    return out


def _windows(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``LENGTH`` = 64 + 32 + 4 bytes."""
    n, h = max(0, len(data) - LENGTH + 1), _hashes(data)
    return mix(h[64][:n] * _FACTORS[0] + h[32][64 : 64 + n] * _FACTORS[1] + h[4][96 : 96 + n])


def _running(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or largest of every ``LENGTH`` - ``GRAM`` + 1 = 69 successive values."""
    for step in (1, 2, 4, 8, 16, 32, 5):
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
    return values


def _chosen(grams: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The places whose hash is the least in one of the strings around them."""
    edge = np.zeros(LENGTH - GRAM, np.uint64)
    around = _running(np.maximum, np.concatenate([edge, least, edge]))
    return np.flatnonzero(grams == around) if len(around) == len(grams) else np.arange(len(grams))


class _Stretches:
    """Runs of strings with one fingerprint inside a text: each run's text, first string (in the batch's
    bytes and in its text), number of strings and fingerprint."""

    def __init__(self, batch: pa.RecordBatch):
        raw, self.offsets = utf8(batch["text"])
        self.data = np.frombuffer(raw, np.uint8)
        self.grams = _hashes(self.data, GRAM)[GRAM]
        self.least = least = _running(np.minimum, self.grams)
        ends = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(least)]
        whole = np.arange(len(least)) + LENGTH <= ends
        new = whole & np.r_[True, (least[1:] != least[:-1]) | ~whole[:-1]][: len(least)]
        self.first = np.flatnonzero(new)
        self.count = np.add.reduceat(whole, self.first, dtype=np.int64) if len(self.first) else self.first
        self.prints = least[self.first]
        text = np.searchsorted(self.offsets, self.first, side="right") - 1
        self.start = self.first - self.offsets[text]
        self.doc = batch["doc_id"].cast(pa.int64()).to_numpy()[text]

    def keep(self, some: np.ndarray) -> None:
        for name in ("first", "count", "prints", "start", "doc"):
            setattr(self, name, getattr(self, name)[some])

    def digests(self) -> np.ndarray:
        """A hash of each run's bytes."""
        up, down = powers(1 << max(21, (len(self.data) + 1).bit_length()))
        total = np.r_[np.uint64(0), np.cumsum(_BYTE[self.data] * up[: len(self.data)])]
        return mix((total[self.first + self.count + LENGTH - 1] - total[self.first]) * down[self.first] + self.count.astype(np.uint64))

    def inner(self) -> np.ndarray:
        """Whether a run may repeat strings of its own. These hold the fingerprint's place twice."""
        at = _chosen(self.grams, self.least)
        twice = at[1:][(self.grams[at[1:]] == self.grams[at[:-1]]) & (np.diff(at) <= LENGTH - GRAM + 1)]
        last = np.searchsorted(twice, self.first + self.count + LENGTH - GRAM, side="left")
        return last > np.searchsorted(twice, self.first, side="right")


def _place_hash(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(doc.view(np.uint64) * _FACTORS[0] + start.view(np.uint64) * _FACTORS[1])


def _places(batches):
    for batch in batches:
        hashes = _place_hash(batch["doc"].to_numpy().copy(), batch["start"].to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_pydict({"key": pa.array(hashes.view(np.int64))})


def _chunk_bits(table: pa.Table) -> pa.Table:
    chunk = table["chunk"][0].as_py()
    bits = np.zeros(1 << 16, bool)
    bits[table["slot"].to_numpy() & 0xFFFF] = True
    return pa.table({"chunk": pa.array([chunk], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()])})


def _filter(keys: DataFrame) -> bytes:
    """A bit for each value that the leading bits of ``key`` take: 16 MB, whatever the number of keys."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS).alias("slot")
    chunks = keys.select(slot).distinct().withColumn("chunk", F.shiftright("slot", 16))
    bits = bytearray(1 << SLOT_BITS - 3)
    for r in chunks.groupBy("chunk").applyInArrow(_chunk_bits, "chunk long, bits binary").collect():
        bits[r["chunk"] << 13 : (r["chunk"] + 1) << 13] = r["bits"]
    return bytes(bits)


def _known(bits: bytes, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return np.frombuffer(bits, np.uint8)[slot >> 3] << (slot & 7).astype(np.uint8) & 128 != 0


def _new_texts(batches, texts: bytes):
    """The batches, cut small, without texts that an earlier row has. ``texts`` knows the rows to keep; one
    that it lets through by chance only adds work."""
    for batch in slices(batches, 1 << 20):
        doc = batch["doc_id"].cast(pa.int64()).to_numpy()
        yield batch.filter(pa.array(_known(texts, _place_hash(doc.copy(), np.zeros_like(doc)))))


def _count(texts: bytes):
    """How often each fingerprint occurs, at different places."""

    def run(batches):
        for batch in _new_texts(batches, texts):
            grams = _hashes(np.frombuffer(utf8(batch["text"])[0], np.uint8), GRAM)[GRAM]
            prints, n = np.unique(grams[_chosen(grams, _running(np.minimum, grams))], return_counts=True)
            yield pa.RecordBatch.from_pydict({"print": pa.array(prints.view(np.int64)), "n": pa.array(n)})

    return run


def _listed(texts: bytes, prints: bytes):
    """The runs whose fingerprint occurs again, by the hash of their bytes."""

    def run(batches):
        for batch in _new_texts(batches, texts):
            runs = _Stretches(batch)
            runs.keep(_known(prints, runs.prints))
            place = [runs.doc, runs.start.astype(np.int32), runs.count.astype(np.int32)]
            columns = [runs.prints.view(np.int64), runs.digests().view(np.int64), *place, runs.inner()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["print", "whole", "doc", "start", "count", "inner"])

    return run


def _taken(texts: bytes, places: bytes):
    """The runs at the given places, with their bytes."""

    def run(batches):
        for batch in _new_texts(batches, texts):
            runs = _Stretches(batch)
            runs.keep(_known(places, _place_hash(runs.doc, runs.start)))
            size = runs.count + LENGTH - 1
            ends = np.cumsum(size)
            held = runs.data[np.repeat(runs.first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            strings = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(held)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.prints.view(np.int64)), pa.array(runs.doc), pa.array(runs.start), strings], names=["print", "doc", "start", "bytes"]
            )

    return run


def _strings(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All strings of some runs: their hashes, and each one's run and place in it."""
    chunks = table["bytes"].chunks if isinstance(table, pa.Table) else [table["bytes"]]
    held = pa.concat_arrays(chunks).cast(pa.large_binary())
    at = np.frombuffer(held.buffers()[1], np.int64)[held.offset : held.offset + len(held) + 1]
    data = np.frombuffer(held.buffers()[2], np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    count = np.diff(at) - LENGTH + 1
    row = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return _windows(data)[at[row] + within], row, within


def _exploded(batches):
    for batch in slices(batches, 1 << 20, "bytes"):
        hashes, row, within = _strings(batch)
        prints, doc, start = (batch[c].to_numpy()[row] for c in ("print", "doc", "start"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints), pa.array(hashes.view(np.int64)), pa.array(doc), pa.array(start + within)], names=["print", "string", "doc", "start"]
        )


def _later(table: pa.Table) -> pa.Table:
    """The stretches covered by strings that start earlier too, among runs that share fingerprints."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
    doc, start = table["doc"].to_numpy(), table["start"].to_numpy()
    hashes, row, within = _strings(table)
    order = np.argsort(hashes, kind="stable")
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(row) + 1, bool)
    # A row given twice has its strings twice at one place, which makes neither later.
    later[order] = (doc[row[order]] != doc[row[first]]) | (start[row[order]] + within[order] != start[row[first]] + within[first])
    edge = np.r_[True, row[1:] != row[:-1], True]
    begins = np.flatnonzero(later[:-1] & (edge[:-1] | ~np.r_[False, later[:-2]]))
    lasts = np.flatnonzero(later[:-1] & (edge[1:] | ~later[1:]))
    return pa.table(
        {"doc_id": doc[row[begins]], "begin": start[row[begins]] + within[begins], "end": start[row[lasts]] + within[lasts] + LENGTH}
    )


def _cut(batches):
    for batch in slices(batches):
        removed, spans, kept = [], [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist(), strict=True):
            data, parts, at, merged = (text or "").encode(), [], 0, []
            for begin, end in sorted((g["begin"], g["end"]) for g in gone or []):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"begin": begin, "end": end})
            for m in merged:
                parts.append(data[at : m["begin"]])
                at = m["end"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(len(data) - len(kept[-1]))
            spans.append(merged)
        kind = pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()}))
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch["doc_id"], "n_removed": pa.array(removed, pa.int64()), "removed": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())}
        )


def _firsts(rows: DataFrame, key: list[str], *more: Column) -> DataFrame:
    """The first place (``doc``, ``start``) of each ``key``, and how many ``rows`` have it."""
    return rows.groupBy(*key).agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"), *more)


def _not_first(rows: DataFrame, firsts: DataFrame, key: list[str], size: Column) -> DataFrame:
    """What ``rows`` that share ``key`` cover, but for the first place of each."""
    return (
        join_groups(rows, firsts.where("n > 1").select(*key, "first", "n"), key, "n", "doc")
        .where(F.struct("doc", "start") > F.col("first"))
        .select(F.col("doc").alias("doc_id"), F.col("start").cast("long").alias("begin"), (F.col("start") + size).cast("long").alias("end"))
    )


def cut_repeats(docs: DataFrame, runs_per_task: int = 10_000, share: int = HOT_SHARE) -> DataFrame:
    """``doc_id``, ``n_removed``, ``removed`` (begin and end in bytes) and ``kept`` for each row of ``docs``.

    A byte goes if a string of 100 bytes that covers it also starts earlier: in a smaller ``doc_id``,
    or further ahead in the same text. Strings are judged on the texts as they came and never cross
    texts. ``doc_id`` is an integer and names one text: a row given twice counts once, and both copies
    come out alike. Rows without one keep their whole text, and their strings don't count. Null texts are
    empty; an empty table gives an empty result.

    Of equal texts all but the first go whole. In the others, equal strings have equal fingerprints, so texts fall into runs of strings with one fingerprint, and
    only fingerprints that occur again matter. Of runs with the same bytes all but the first go whole.
    What is left are different runs that share a fingerprint; their bytes are read again and compared
    string by string, some ``runs_per_task`` together. Where a fingerprint alone has more runs than that and
    one in ``share`` of them all, their strings are dealt out one by one instead, so no task gets all runs
    around a common passage.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    text, same_text = F.coalesce("text", F.lit("")), ["one", "two", "size"]
    digests = known.select(
        F.col("doc_id").cast("long").alias("doc"), F.lit(0).alias("start"),
        F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"), F.octet_length(text).alias("size"),
    )
    digests = stage(digests.where(F.col("size") >= LENGTH), "text_digests", "zstd")
    first_texts = stage(_firsts(digests, same_text), "first_texts", "zstd")
    whole_texts = _not_first(digests, first_texts, same_text, F.col("size"))
    texts = _filter(first_texts.select("first.*").mapInArrow(_places, "key long"))
    again = known.mapInArrow(_count(texts), "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    prints = _filter(again.where("n > 1").select(F.col("print").alias("key")))
    listed = stage(
        known.mapInArrow(_listed(texts, prints), "print long, whole long, doc long, start int, count int, inner boolean"), "repeated_runs", "zstd"
    )
    distinct = stage(_firsts(listed, ["print", "whole"], F.max("inner").alias("inner")), "distinct_runs", "zstd")
    copies = _not_first(listed.drop("inner"), distinct, ["print", "whole"], F.col("count") + LENGTH - 1)
    shared = distinct.groupBy("print").agg(F.count("*").alias("runs"), F.max("inner").alias("_any")).where("runs > 1 OR _any")
    open_runs = join_groups(distinct.select("print", "whole", "first"), shared, ["print"], "runs", "whole").where("runs IS NOT NULL")
    places = _filter(open_runs.select("first.*").mapInArrow(_places, "key long"))
    runs = stage(known.mapInArrow(_taken(texts, places), "print long, doc long, start long, bytes binary"), "open_runs", "zstd")
    total = runs.count()
    common = runs.groupBy("print").count().where(F.col("count") > runs_per_task + total / share).select("print")
    tasks = total // runs_per_task + 1
    few = (
        runs.join(F.broadcast(common), "print", "left_anti")
        .groupBy(F.pmod(F.xxhash64("print"), F.lit(tasks)).alias("_task"))
        .applyInArrow(_later, "doc_id long, begin long, end long")
    )
    strings = runs.join(F.broadcast(common), "print").mapInArrow(_exploded, "print long, string long, doc long, start long")
    strings = stage(strings, "common_strings", "zstd")
    many = _not_first(strings, _firsts(strings, ["print", "string"]), ["print", "string"], F.lit(LENGTH))
    later = whole_texts.unionByName(copies).unionByName(few).unionByName(many)
    gone = stage(later.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("gone")), "repeats", "zstd")
    id_type = dict(docs.dtypes)["doc_id"]
    return (
        docs.select("doc_id", "text")
        .join(gone.hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(_cut, f"doc_id {id_type}, n_removed long, removed array<struct<begin: long, end: long>>, kept binary")
    )
