"""Lines that earlier texts already had: levelled sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import join_groups, lower_ascii, stage
from cohortspark.workspace import list_names, new_run_dir, path_exists

KEY = ["_k1", "_k2"]
BLANKS = " \t\n\x0b\x0c\r"


class LineRuns:
    """The hashes of all lines seen so far, in a folder of sorted runs.

    Each batch adds one run, named by level, first and last batch. When ``fanout`` runs of a level are
    together, they are merged into one of the next level, so the number of runs grows with the
    logarithm of the number of batches. A merged run replaces those whose batches it covers as soon
    as it is whole; nothing is deleted, and opening the folder again goes on where it stopped.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or new_run_dir(spark, "line-runs")

    def live(self) -> list[tuple[int, int, int]]:
        """(level, first batch, last batch) of the runs that count, oldest first."""
        names = [n for n in list_names(self.spark, self.folder) if n.startswith("run-")]
        runs = [tuple(map(int, n.split("-")[1:4])) for n in names if path_exists(self.spark, f"{self.folder}/{n}/_SUCCESS")]
        covered = [r for r in runs if any(r[0] < o[0] and o[1] <= r[1] and r[2] <= o[2] for o in runs)]
        return sorted(set(runs) - set(covered), key=lambda r: r[1])

    def _path(self, run: tuple[int, int, int]) -> str:
        return f"{self.folder}/run-{run[0]}-{run[1]}-{run[2]}"

    def seen(self) -> DataFrame:
        """All hashes seen, each once."""
        paths = [self._path(r) for r in self.live()]
        schema = "_k1 long, _k2 long"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, keys: DataFrame, run: tuple[int, int, int]) -> None:
        keys.select(*KEY).repartition("_k1").sortWithinPartitions(*KEY).write.mode("overwrite").parquet(self._path(run))

    def add(self, keys: DataFrame) -> None:
        """Add a batch's new hashes, then merge runs while a level is full."""
        runs = self.live()
        batch = runs[-1][2] + 1 if runs else 0
        self._write(keys, (0, batch, batch))
        while True:
            runs = self.live()
            last = [r for r in runs if r[0] == runs[-1][0]]
            if len(last) < self.fanout:
                return
            merged = self.spark.read.parquet(*map(self._path, last))
            self._write(merged, (last[0][0] + 1, last[0][1], last[-1][2]))


def drop_seen_lines(docs: DataFrame, runs: LineRuns, min_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier batch or a smaller ``doc_id`` of this one has, and
    with ``n_lines`` (before) and ``n_dropped``; the batch's new lines are added to ``runs``.

    Lines end at ``\\n`` and compare without blanks at their ends and with A-Z in lower case. Lines
    whose key has fewer than ``min_chars`` characters always stay, and so do repeats inside the
    document that holds a line first. A null or empty text is one empty line and becomes an empty
    text. Rows that share a ``doc_id`` count as one document, whose lines do not drop each other; lines
    of rows without one always stay. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines_of = F.split(F.coalesce("text", F.lit("")), "\n")
    # Rows may share a ``doc_id``; with its text's hash, each finds its own lines again.
    row = F.xxhash64("text").alias("_row")
    keyed = docs.select("doc_id", row, F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("_at", "_line"))
    key = F.trim(F.col("_line"), F.lit(BLANKS))
    lines = stage(
        keyed.where(F.char_length(key) >= min_chars).select(
            "doc_id", "_row", "_at", F.xxhash64(key).alias("_k1"), F.xxhash64(F.lit(1), key).alias("_k2")
        ),
        "line_keys",
    )
    first = lines.groupBy(*KEY).agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    known = stage(first.join(runs.seen().withColumn("_seen", F.lit(True)), KEY, "left"), "known_lines")
    again = known.where("_seen OR _first < _last").select(*KEY, "_n", "_first", "_seen")
    dropped = (
        join_groups(lines, again, KEY, "_n", "_at")
        .where("_seen OR doc_id > _first")
        .groupBy("doc_id", "_row")
        .agg(F.collect_set("_at").alias("_gone"))
    )
    runs.add(known.where("_seen IS NULL"))
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    stay = F.array_sort(F.array_except(places, "_gone"))
    kept = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    # The small side is hashed, so the texts pass through the join without being sorted.
    return (
        docs.select("*", row).join(dropped.hint("shuffle_hash"), ["doc_id", "_row"], "left")
        .withColumn("_lines", lines_of)
        .withColumns(
            {
                "text": F.when(F.col("_gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
                "n_lines": F.size("_lines").cast("long"),
                "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
            }
        )
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )


def dedup_lines(docs: DataFrame, batches: int = 3, min_chars: int = 10, runs: LineRuns | None = None) -> DataFrame:
    """``drop_seen_lines`` over the whole of ``docs``, in ``batches`` of rising ``doc_id``.

    Each line then stays only in the smallest ``doc_id`` that holds it. An empty table gives an empty
    result.
    """
    runs = runs or LineRuns(docs.sparkSession)
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = F.lit(0)
    for cut in sorted(set(cuts)):
        batch = batch + F.when(F.col("doc_id") > int(cut), 1).otherwise(0)
    done = [drop_seen_lines(docs.where(batch == i), runs, min_chars) for i in range(len(set(cuts)) + 1)]
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
