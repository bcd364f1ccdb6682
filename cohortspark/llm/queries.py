"""Ready-to-run corpus jobs: each takes the session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.centroids import cluster_vectors
from cohortspark.llm.common import lower_ascii
from cohortspark.llm.contamination import find_contamination
from cohortspark.llm.exact_copies import find_copies
from cohortspark.llm.fertility import judge_quality
from cohortspark.llm.language import predict_language, train_language_model
from cohortspark.llm.line_runs import dedup_lines
from cohortspark.llm.near_copies import find_near_copies
from cohortspark.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from cohortspark.llm.private_data import STRICT, find_private_data
from cohortspark.llm.repeats import cut_repeats
from cohortspark.llm.shards import assign_shards
from cohortspark.llm.toxicity import score_toxicity, train_toxicity_model
from cohortspark.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed fold for each document, to keep some out of what a classifier learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its text's digest."""
    docs = read_table(spark, tables, "documents")
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    found = find_copies(docs.select("doc_id", "text", digest.alias("text_sha256")))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, tables, "documents").select("doc_id", "text"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """For every document how many lines an earlier one has already, and a digest of the rest."""
    kept = dedup_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document how many of its words lie in benchmark passages, and of which items."""
    found = find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies by 4-word shingles, and whether it is the one kept."""
    return find_near_copies(read_table(spark, tables, "documents"), words=4, percent=80)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity and toxic spans, learnt from four of five folds of the labels."""
    docs, held_out = read_table(spark, tables, "documents"), _fold(5) == 0
    model = train_toxicity_model(docs, read_table(spark, tables, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learnt from three of four folds of the labelled texts."""
    docs, held_out = read_table(spark, tables, "documents"), _fold(4) == 2
    found = predict_language(docs.select("doc_id", "text"), train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, its next best segmentations, and whether decoding gives the text back."""
    docs, vocabulary = read_table(spark, tables, "documents"), PieceVocabulary()
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = decode_pieces(encode_pieces(docs, vocabulary), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "score", "alternatives", digest.alias("decoded_hash")
    )


def private_data(spark: SparkSession, tables: str) -> DataFrame:
    """For every document how much personal data of each kind it has, and where."""
    found = find_private_data(read_table(spark, tables, "documents"))
    order = F.array(*map(F.lit, STRICT))

    def listed(spans: str) -> Column:
        ranked = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
        return F.array_join(
            F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    counts = [
        F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in STRICT
    ]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """For every document how many bytes an earlier 100-byte string covers, and a digest of the rest."""
    return cut_repeats(read_table(spark, tables, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fitting_texts(spark: SparkSession, tables: str) -> DataFrame:
    """For every document plain quality counts, and whether it passes them and fits its language's tokens."""
    judged = judge_quality(read_table(spark, tables, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "token_entropy",
    )


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster among 8, how far it is from the centroid, and a digest of that centroid."""
    placed = cluster_vectors(read_table(spark, tables, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
