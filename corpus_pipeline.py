"""From raw documents to tokens: a corpus cleaned step by step.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before kept
and the folder of tables; all but the last return the columns of ``documents``. Their results are
computed when the caller writes them, so they leave the session with a limit on what Python gets at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import stage
from cohortspark.llm.contamination import find_contamination
from cohortspark.llm.language import UNKNOWN, predict_language, train_language_model
from cohortspark.llm.line_runs import dedup_lines
from cohortspark.llm.near_copies import find_near_copies
from cohortspark.llm.pieces import PieceVocabulary, encode_pieces
from cohortspark.sources.tables import read_table
from cohortspark.workspace import limit_text_batches

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Below this calibrated probability no language is believed.
LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a known language; those without letters or with no likely language go. A missing
    ``lang`` is filled in."""
    limit_text_batches(spark)
    known = predict_language(docs.select(*COLUMNS), train_language_model(docs))
    sure = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return known.where(sure).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with nothing left go."""
    kept = dedup_lines(docs.select(*COLUMNS))
    left = kept.where((F.col("n_dropped") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, find_near_copies(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = find_contamination(docs, read_table(spark, tables, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, with the next best segmentations."""
    limit_text_batches(spark)
    return encode_pieces(docs, PieceVocabulary())


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmarks", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole of ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), name.replace(" ", "_"))
    return docs
