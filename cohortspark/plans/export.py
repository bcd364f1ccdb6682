"""Publishing an OMOP extract, writing the radiology linker and delivering extract tables.

Layout under the export root, per project slug and extract-time slug::

    <root>/<project>/all_extracts/<time>/omop/public/<table>/       public tables only
    <root>/<project>/all_extracts/<time>/radiology/IMAGE_LINKER.parquet
    <root>/<project>/latest                                         names the last extract published
    <root>/<project>/superseded/<time>/<number>                     earlier linkers

Private link tables are never published. Delivery copies every ``*.parquet`` file of the extract to
``<delivery>/<project>/<time>/parquet/<relative path>`` (``ftps``) or into one ``<time>.zip`` (``tre``);
``none`` delivers nothing, and ``dicomweb`` and ``xnat`` cannot take tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators.ledger import build_linker, exported_studies
from cohortspark.sources.files import ZipWriter, copy_file
from cohortspark.sources.omop import OmopExtract, join_omop_cohort
from cohortspark.workspace import list_names, read_text, write_into_place, write_text

PUBLIC_TABLES = {"procedure_occurrence": lambda e: e.procedures}
TABLE_DESTINATIONS = {"none", "ftps", "tre"}
IMAGE_ONLY_DESTINATIONS = {"dicomweb", "xnat"}
#: Tasks that copy table files at the same time, at most.
MOST_COPIERS = 1000


class DeliveryError(ValueError):
    """A destination cannot take the delivery, or there is nothing to deliver."""


def extract_dir(export_root: str, project_slug: str, extract_slug: str) -> str:
    return f"{export_root.rstrip('/')}/{project_slug}/all_extracts/{extract_slug}"


def publish_public_extract(extract: OmopExtract, export_root: str) -> DataFrame:
    """Write the extract's public tables under the project and extract-time slugs and point
    ``latest`` at this extract (the last one published, not the greatest time). Older extracts stay.
    Returns one manifest row per written table. Publishing the same extract again writes nothing new
    but still makes it the latest."""
    spark = extract.summary.sparkSession
    project, when = extract.project_slug(), extract.extract_slug()
    target = extract_dir(export_root, project, when)
    rows = []
    for name, table in PUBLIC_TABLES.items():
        path = f"{target}/omop/public/{name}"
        write_into_place(table(extract), path)
        rows.append((project, when, name, spark.read.parquet(path).count()))
    mark_latest(spark, export_root, project, when)
    return spark.createDataFrame(
        rows, "project_slug string, extract_slug string, table_name string, n_rows bigint"
    )


def mark_latest(spark: SparkSession, export_root: str, project: str, extract_slug: str) -> None:
    """Record ``extract_slug`` as the project's latest extract: a new numbered marker under
    ``<root>/<project>/latest/``; the highest number wins, so no marker is ever replaced."""
    folder = f"{export_root.rstrip('/')}/{project}/latest"
    n = len([x for x in list_names(spark, folder) if x.isdigit()]) + 1
    write_text(spark, f"{folder}/{n:06d}", extract_slug)


def latest_extract(spark: SparkSession, export_root: str, project: str) -> str | None:
    """The extract slug most recently published for ``project``."""
    folder = f"{export_root.rstrip('/')}/{project}/latest"
    numbered = sorted((x for x in list_names(spark, folder) if x.isdigit()), key=int)
    return read_text(spark, f"{folder}/{numbered[-1]}") if numbered else None


def linker_for_extract(extract: OmopExtract, ledger: DataFrame) -> DataFrame:
    """The radiology linker: each OMOP procedure with the pseudonymous study exported for it."""
    cohort = join_omop_cohort(extract.persons, extract.procedures, extract.links).select(
        "procedure_occurrence_id", F.col("PrimaryMrn").alias("mrn"),
        F.col("AccessionNumber").alias("accession_number"),
    )
    exported = exported_studies(ledger, [extract.project_slug()])
    return build_linker(cohort, exported)


def write_linker(linker: DataFrame, target_extract_dir: str, superseded: str) -> str:
    """Write the linker inside the extract. An earlier one moves to ``superseded``, outside the extract,
    under a number, so a later delivery carries only the new one."""
    path = f"{target_extract_dir.rstrip('/')}/radiology/IMAGE_LINKER.parquet"
    number = len(list_names(linker.sparkSession, superseded)) + 1
    write_into_place(linker, path, f"{superseded}/{number:06d}")
    return path


def _relative(path: str, base: str) -> str:
    base_tail = base.split(":", 1)[-1].rstrip("/").lstrip("/")
    p = path.split(":", 1)[-1].lstrip("/")
    i = p.find(base_tail)
    if i < 0:
        raise ValueError(f"{path} is not under {base}")
    return p[i + len(base_tail) :].lstrip("/")


def deliver_tables(
    spark: SparkSession,
    source_dir: str,
    destination: str,
    delivery_root: str,
    project_slug: str,
    extract_slug: str,
    manifest_path: str,
) -> DataFrame:
    """Deliver every ``*.parquet`` file under ``source_dir``; returns ``(relative_path)`` rows,
    also written to ``manifest_path``. Spark lists the files; the tasks copy them piece by piece, so a
    file may be larger than a task's memory."""
    if destination in IMAGE_ONLY_DESTINATIONS:
        raise DeliveryError(f"destination {destination!r} cannot take tables")
    if destination not in TABLE_DESTINATIONS:
        raise DeliveryError(f"unknown table destination {destination!r}")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(source_dir)
        .select("path", "length")
    )
    if files.select("path").isEmpty():
        raise DeliveryError(f"no table files to deliver under {source_dir}")
    if destination == "none":
        return spark.createDataFrame([], "relative_path string")
    base = source_dir
    if destination == "ftps":
        target = f"{delivery_root.rstrip('/')}/{project_slug}/{extract_slug}/parquet"

        def copy(batches):
            for b in batches:
                names = [_relative(path, base) for path in b["path"]]
                for path, size, name in zip(b["path"], b["length"], names, strict=True):
                    copy_file(path, int(size), f"{target}/{name}")
                yield pd.DataFrame({"relative_path": names})

        # Small files share a partition when they are listed; copying is dealt out file by file.
        spread = files.repartition(max(1, min(files.count(), MOST_COPIERS)), "path")
        return _run(spread.mapInPandas(copy, "relative_path string"), manifest_path)
    zip_path = f"{delivery_root.rstrip('/')}/{project_slug}/{extract_slug}.zip"

    def pack(batches):
        writer = None
        names = []
        for b in batches:
            if writer is None:
                writer = ZipWriter(zip_path)
            for path, size in zip(b["path"], b["length"], strict=True):
                rel = _relative(path, base)
                writer.add(rel, path, 0, int(size))
                names.append(rel)
        if writer is not None:
            writer.close()
        yield pd.DataFrame({"relative_path": names})

    # One archive is one file, so one task writes it; only names reach it, and it reads the files itself.
    return _run(
        files.orderBy("path").coalesce(1).mapInPandas(pack, "relative_path string"), manifest_path
    )


def _run(df: DataFrame, manifest_path: str) -> DataFrame:
    """Run the copy by writing its manifest, and return the manifest."""
    df.write.mode("overwrite").parquet(manifest_path)
    return df.sparkSession.read.parquet(manifest_path)


def export_patient_data(
    extract: OmopExtract,
    ledger: DataFrame,
    policies: DataFrame,
    export_root: str,
    delivery_root: str,
    outputs,
) -> DataFrame:
    """The export job: publish the extract, write its radiology linker inside it and deliver its
    tables to the project's table destination. Returns the linker rows."""
    spark = extract.summary.sparkSession
    project, when = extract.project_slug(), extract.extract_slug()
    publish_public_extract(extract, export_root)
    target = extract_dir(export_root, project, when)
    path = write_linker(linker_for_extract(extract, ledger), target, f"{export_root.rstrip('/')}/{project}/superseded/{when}")
    dest = policies.where(F.col("project_name") == project).select("table_destination").limit(2).collect()
    if len(dest) != 1:
        raise DeliveryError(f"project {project!r} has no single policy")
    deliver_tables(
        spark, target, dest[0][0], delivery_root, project, when, outputs.path("delivered_files")
    )
    return spark.read.parquet(path)
