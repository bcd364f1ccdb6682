"""Where jobs keep what they write: run folders, ledger versions and side outputs.

Side outputs (rejects, reports, new ledger versions, archives) go under a run folder. By default the
run folder lives in the shared directory the cluster names in ``spark.checkpoint.dir``, so that every
executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory; raises when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared directory when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/cohortspark/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file (a marker), atomically: write aside, then rename into place.
    Fails if the file exists; markers are never replaced."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(f"{path} already exists")
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex[:8])
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    stream.close()
    return bytes(data).decode("utf-8")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate files. Only for folders that the caller made in this very run,
    under a name of its own choosing that nothing else can have."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


#: Rows with whole headers or pixels that a Python worker holds at once.
WIDE_ROWS = 64


@contextmanager
def small_batches(spark: SparkSession):
    """What is written within hands Python at most ``WIDE_ROWS`` rows at a time, so that the memory of its
    workers doesn't grow with the table."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    rows = int(before)
    spark.conf.set(name, WIDE_ROWS if rows <= 0 else min(rows, WIDE_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Bytes that a Python worker gets at once from steps over texts.
TEXT_BATCH = "4m"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_text_batches(spark: SparkSession) -> bool:
    """From now on Spark hands Python about ``TEXT_BATCH`` of rows at a time, unless the session has a
    limit of its own. Returns whether this set it. Spark's default of 64 MB is held several times over, by
    the executor and by each of its workers."""
    if _BATCH_BYTES in spark.conf.getAll:
        return False
    spark.conf.set(_BATCH_BYTES, TEXT_BATCH)
    return True


@contextmanager
def text_batches(spark: SparkSession):
    """``limit_text_batches`` for what is written within."""
    limited = limit_text_batches(spark)
    try:
        yield
    finally:
        if limited:
            spark.conf.unset(_BATCH_BYTES)


def write_into_place(df, path: str, aside: str | None = None) -> None:
    """Write ``df`` as Parquet to a new folder beside ``path`` and move it there once it is whole, so
    ``path`` never holds half a table. What was there before is kept, moved to ``aside``; without
    ``aside`` an existing table stays as it is and nothing is written."""
    spark = df.sparkSession
    old = path_exists(spark, path)
    if old and aside is None:
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    new = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(new)
    fs, target = _fs(spark, path)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if old:
        kept = to_path(aside)
        fs.mkdirs(kept.getParent())
        if not fs.rename(target, kept):
            raise FileExistsError(f"{path} cannot be moved to {aside}")
    if not fs.rename(to_path(new), target):
        raise FileExistsError(f"{path} is being written by another job")
