"""Near duplicates: one-permutation MinHash, banded buckets and star-shaped candidate pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import join_groups, stage
from cohortspark.llm.components import components
from cohortspark.llm.words import BLANK_SEPARATED, grams, hash_words, mix, slices, utf8

#: 128 bins give 25 bands of 5. A pair at similarity 0.8 shares no band once in 20,000 pairs.
BIN_BITS, BANDS, BAND_ROWS = 7, 25, 5

#: For each bin the order in which it looks for a filled bin, itself first.
_BINS = 1 << BIN_BITS
_SEARCH = np.argsort(np.random.default_rng(7).random((_BINS, _BINS)) - np.eye(_BINS), axis=1)


def _shingle_sets(texts: pa.Array, size: int):
    """Each text's distinct runs of ``size`` words as sorted hashes; fewer words are one run."""
    words, text, _, _ = hash_words(*utf8(texts), BLANK_SEPARATED)
    runs = grams(words, size)
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    for first, end in zip(np.r_[0, ends[:-1]], ends, strict=True):
        if end - first >= size or end == first:
            yield np.unique(runs[first : max(first, end - size + 1)])
        else:
            yield grams(words[first:end], int(end - first))


def _bands(shingles: np.ndarray) -> np.ndarray:
    """The leading bits of a hash name its bin, so sorted hashes hold each bin's least one first. An
    empty bin takes the value of the first filled one in its own search order."""
    bins = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, least = np.zeros(_BINS, bool), np.zeros(_BINS, np.uint64)
    filled[bins[first]], least[bins[first]] = True, shingles[first]
    least = least[_SEARCH[np.arange(_BINS), filled[_SEARCH].argmax(axis=1)]]
    return grams(least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T, BAND_ROWS)[0]


def _signatures(size: int):
    def run(batches):
        for batch in slices(batches, 1 << 20):
            n, one, two, bands = [], [], [], []
            for s in _shingle_sets(batch["text"], size):
                n.append(len(s))
                one.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)))
                bands.append(_bands(s).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(n, pa.int64()),
                    "_one": pa.array(one, pa.int64()),
                    "_two": pa.array(two, pa.int64()),
                    "_bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )

    return run


def _sets(size: int):
    def run(batches):
        for batch in slices(batches, 1 << 20):
            sets = [s.view(np.int64) for s in _shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "_set": pa.array(sets, pa.list_(pa.int64()))})

    return run


def _near_rows(rows: DataFrame, ids: DataFrame, slots: int = 1 << 20) -> DataFrame:
    """Those of ``rows`` whose ``doc_id`` is in ``ids``, and a few more: a broadcast table of at most
    ``slots`` slots keeps most others out of the shuffle that follows."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("_slot")
    return rows.select("*", slot).join(F.broadcast(ids.select(slot).distinct()), "_slot", "left_semi").drop("_slot")


def _full_sets(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``_set`` for the documents in ``pairs``, whose texts are read again."""
    some = _near_rows(docs.select("doc_id", "text"), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    id_type = dict(docs.dtypes)["doc_id"]
    return stage(
        some.select("doc_id", "text").mapInArrow(_sets(size), f"doc_id {id_type}, _set array<long>"), "shingle_sets"
    )


def _join_ends(pairs: DataFrame, of: DataFrame, share: int = 1000) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the value that ``of`` (``doc_id`` and one value) has for each end, as
    ``_a`` and ``_b``. Many pairs may have the same centre ``b``."""
    value = of.columns[1]
    left = pairs.join(of.select(F.col("doc_id").alias("a"), F.col(value).alias("_a")), "a")
    uses = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("_uses"))
    right = of.select(F.col("doc_id").alias("b"), F.col(value).alias("_b")).join(uses, "b")
    return join_groups(left, right, ["b"], "_uses", "a", share=share).drop("_uses")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("_a", "_b"))
    similar = 100 * both >= percent * (F.size("_a") + F.size("_b") - both)
    return _join_ends(pairs, sets, share=100).where(similar).select("a", "b")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``doc_id``, ``component``) after ``links`` between documents have joined components."""
    between = _join_ends(links, labels).select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("_n"))
    joined = components(between).select(F.col("node").alias("component"), F.col("component").alias("_whole"))
    merged = join_groups(labels, joined.join(sizes, "component"), ["component"], "_n", "doc_id")
    return stage(merged.select("doc_id", F.coalesce("_whole", "component").alias("component")), "components")


def _compare(percent: int):
    """Links between a block of documents outside their family's largest component and another block."""

    def run(table: pa.Table) -> pa.Table:
        outside = table["_outside"].to_numpy()
        ids, component = table["doc_id"].to_pylist(), table["_component"].to_pylist()
        sets = table["_set"].combine_chunks()
        sizes = pc.list_value_length(sets).to_numpy()
        _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(sizes)
        marked, found = np.zeros(codes.max(initial=0) + 1, bool), []
        for i in np.flatnonzero(outside):
            mine = codes[ends[i] - sizes[i] : ends[i]]
            marked[mine] = True
            both = np.add.reduceat(marked[codes], ends - sizes, dtype=np.int64)
            marked[mine] = False
            near = (100 * both >= percent * (sizes + sizes[i] - both)) & ~outside
            found += [(ids[i], ids[j]) for j in np.flatnonzero(near) if component[i] != component[j]]
        kind = table.schema.field("doc_id").type
        return pa.table({"a": pa.array([x for x, _ in found], kind), "b": pa.array([y for _, y in found], kind)})

    return run


def _links_between(
    apart: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, block: int = 200_000
) -> DataFrame:
    """Links between different components of a family, the components that candidate pairs ``apart`` connect.

    Every such link has an end outside the family's largest component. Those documents are compared
    with the whole family, in blocks of about ``block`` shingles, and only links leave a block.
    """
    families = components(apart.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    families = families.select(F.col("node").alias("component"), F.col("component").alias("_family"))
    counts = labels.groupBy("component").agg(F.count(F.lit(1)).alias("_n"))
    placed = join_groups(labels, families.join(counts, "component"), ["component"], "_n", "doc_id")
    placed = placed.where("_family IS NOT NULL").select("_family", "doc_id", F.col("component").alias("_component"))
    placed = stage(placed.join(sets.select("doc_id", F.size("_set").alias("_shingles")), "doc_id"), "families")
    sizes = placed.groupBy("_family", "_component").agg(F.count(F.lit(1)).alias("_n"), F.sum("_shingles").alias("_words"))
    largest = F.max_by("_component", F.struct("_n", "_component"))
    sizes = sizes.groupBy("_family").agg(
        F.sum("_n").alias("_n"),
        largest.alias("_largest"),
        F.ceil(F.sum("_words") / block).cast("int").alias("_blocks"),
        F.ceil((F.sum("_words") - F.max_by("_words", F.struct("_n", "_component"))) / block).cast("int").alias("_parts"),
    )
    open_ = stage(join_groups(placed, sizes, ["_family"], "_n", "doc_id"), "open_families")
    open_ = _near_rows(sets, open_.select("doc_id")).join(open_, "doc_id")
    spread = F.hash("doc_id")
    columns = ["_family", "doc_id", "_component", "_set"]
    outside = open_.where(F.col("_component") != F.col("_largest")).select(
        *columns,
        F.lit(True).alias("_outside"),
        F.pmod(spread, "_parts").alias("_part"),
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"),
    )
    whole = open_.select(
        *columns,
        F.lit(False).alias("_outside"),
        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"),
        F.pmod(spread, "_blocks").alias("_block"),
    )
    id_type = dict(labels.dtypes)["doc_id"]
    return (
        outside.unionByName(whole)
        .groupBy("_family", "_part", "_block")
        .applyInArrow(_compare(percent), f"a {id_type}, b {id_type}")
    )


def _components_of(reps: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id`` and ``component`` for those of ``reps`` (``doc_id``, ``_bands``) that share a bucket.

    In each bucket one document, the centre, is paired with all others: the one that meets most others
    over all its buckets, as the original of edited copies does.
    """
    bands = reps.select("doc_id", F.posexplode("_bands").alias("_at", "_hash"))
    keyed = stage(bands.select("doc_id", F.xxhash64("_at", "_hash").alias("_bucket")), "band_keys")
    shared = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    members = stage(join_groups(keyed, shared, ["_bucket"], "_size", "doc_id").where("_size > 1"), "buckets")
    meets = members.groupBy("doc_id").agg(F.sum("_size").alias("_meets"))
    members = members.join(meets, "doc_id")
    centres = members.groupBy("_bucket").agg(
        F.max(F.struct("_meets", "doc_id")).alias("_c"), F.max("_size").alias("_size")
    )
    centres = centres.select("_bucket", "_size", F.col("_c.doc_id").alias("b"))
    pairs = (
        join_groups(members.select("_bucket", F.col("doc_id").alias("a")), centres, ["_bucket"], "_size", "a")
        .where("a != b")
        .select("a", "b")
        .distinct()
    )
    pairs = stage(pairs, "pairs")
    sets = _full_sets(pairs, docs, size)
    found = components(stage(_confirm(pairs, sets, percent), "links")).withColumnRenamed("node", "doc_id")
    labels = sets.select("doc_id").join(found, "doc_id", "left")
    labels = stage(labels.select("doc_id", F.coalesce("component", "doc_id").alias("component")).distinct(), "components")
    # Pairs within a component have nothing more to tell.
    apart = stage(_join_ends(pairs, labels).where("_a != _b").select("_a", "_b").distinct(), "apart")
    return _merge(labels, stage(_links_between(apart, labels, sets, percent), "more_links"))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent. Words are what blanks separate, with A-Z in lower case; a text with
    fewer words is one shingle. ``component_id`` is the smallest ``doc_id`` reachable over links, and
    that document is kept. Null and empty texts have no shingles and link with nothing; rows without a
    ``doc_id`` are kept without a component; an empty table gives an empty result.

    Documents with equal sets are one document from the start, so large groups of copies cost nothing.
    Candidates come from the MinHash buckets as stars, and every link is confirmed on the full sets.
    Where that leaves several components among documents that met, a comparison in blocks finds the
    links that no star had; its work grows with the documents outside the largest component.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    signed = stage(
        docs.select("doc_id", "text").mapInArrow(
            _signatures(words), f"doc_id {id_type}, n_shingles long, _one long, _two long, _bands array<long>"
        ),
        "signatures",
    )
    key = ["n_shingles", "_one", "_two"]
    real = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = real.groupBy(*key).agg(F.min_by(F.struct("doc_id", "_bands"), "doc_id").alias("_r"), F.count(F.lit(1)).alias("_n"))
    equal = stage(equal.select(*key, "_n", F.col("_r.doc_id").alias("_same"), F.col("_r._bands").alias("_bands")), "equal_sets")
    reps = equal.select(F.col("_same").alias("doc_id"), "_bands")
    found = _components_of(reps, docs, words, percent).withColumnRenamed("doc_id", "_same")
    classes = equal.join(found, "_same", "left").select(*key, "_n", F.coalesce("component", "_same").alias("_same"))
    classes = stage(classes, "classes")
    empty = F.col("n_shingles") == 0
    component = F.when(F.col("doc_id").isNotNull(), F.when(empty, F.col("doc_id")).otherwise(F.col("_same")))
    return join_groups(signed.drop("_bands"), classes, key, "_n", "doc_id").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component.isNull() | (component == F.col("doc_id"))).alias("kept"),
    )
