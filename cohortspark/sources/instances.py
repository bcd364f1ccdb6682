"""Bulk-loading DICOM files and study archives into tables.

``scan_study_archives`` expands ZIP files into one row per entry. ``scan_instances`` decodes Part 10
files (explicit VR little endian) into the catalog's instance rows, with the header as ``elements``
and pixel data in a separate table, and turns every unreadable file into a reject row instead of
failing the job. Decoding runs in Arrow-batched Python, a batch of files at a time.
"""

from __future__ import annotations

import io
import struct
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import dicom
from cohortspark.sources.dicom_files import UnreadableFile, decode_file

ENTRY_SCHEMA = "archive string, ordinal int, name string, content binary"
ELEMENTS_TYPE = (
    "array<struct<path:string,ancestors:array<string>,tag:string,vr:string,vals:array<string>,bytes:binary>>"
)
DECODED_SCHEMA = (
    f"path string, size_bytes bigint, received_at timestamp, transfer_syntax string, "
    f"elements {ELEMENTS_TYPE}, pixel_data binary, error string"
)


def _expand(batches):
    for b in batches:
        rows = []
        for path, content in zip(b["path"], b["content"]):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                for k, name in enumerate(z.namelist(), start=1):
                    rows.append((path, k, name, z.read(name)))
        yield pd.DataFrame(rows, columns=["archive", "ordinal", "name", "content"])


def scan_study_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every ``*.zip`` under ``root``: archive path, 1-based ordinal, name."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .select("path", "content")
    )
    return files.mapInPandas(_expand, ENTRY_SCHEMA)


def _decode(batches):
    for b in batches:
        out = []
        for path, content, length, mtime in zip(b["path"], b["content"], b["length"], b["modificationTime"]):
            try:
                meta, elements = decode_file(bytes(content))
                header = [e for e in elements if e[2] != dicom.PIXEL_DATA]
                pixel = next((e[5] for e in elements if e[2] == dicom.PIXEL_DATA), None)
                out.append((path, length, mtime, meta.get("00020010"), header, pixel, None))
            except (UnreadableFile, struct.error, IndexError) as err:
                out.append((path, length, mtime, None, None, None, f"{type(err).__name__}: {err}"))
        yield pd.DataFrame(
            out,
            columns=["path", "size_bytes", "received_at", "transfer_syntax", "elements", "pixel_data", "error"],
        )


def decode_files(files: DataFrame) -> DataFrame:
    """Decoded rows of ``binaryFile`` rows ``(path, modificationTime, length, content)``."""
    return files.select("path", "modificationTime", "length", "content").mapInPandas(_decode, DECODED_SCHEMA)


def scan_instances(
    spark: SparkSession, root: str, store: str = "cache", pattern: str = "*.dcm"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(instances, pixels, rejects)`` from the DICOM files under ``root``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    decoded = decode_files(files)
    good = decoded.where(F.col("error").isNull())
    el = F.col("elements")
    instances = good.select(
        dicom.first_value(el, dicom.SOP_UID).alias("sop_uid"),
        F.lit(store).alias("store"),
        dicom.first_value(el, dicom.PATIENT_ID).alias("mrn"),
        dicom.first_value(el, dicom.ACCESSION).alias("accession_number"),
        dicom.first_value(el, dicom.STUDY_UID).alias("study_uid"),
        dicom.first_value(el, dicom.SERIES_UID).alias("series_uid"),
        F.try_to_date(dicom.first_value(el, "00080020"), "yyyyMMdd").alias("study_date"),
        "received_at",
        "size_bytes",
        "path",
        dicom.first_value(el, "00080016").alias("sop_class_uid"),
        dicom.first_value(el, "00080060").alias("modality"),
        dicom.first_value(el, "00080070").alias("manufacturer"),
        dicom.first_value(el, "0008103E").alias("series_description"),
        "transfer_syntax",
        dicom.first_value(el, "00200011").try_cast("bigint").alias("series_number"),
        "elements",
    )
    pixels = good.where(F.col("pixel_data").isNotNull()).select(
        dicom.first_value(el, dicom.SOP_UID).alias("sop_uid"),
        dicom.first_value(el, "00280010").try_cast("int").alias("n_rows"),
        dicom.first_value(el, "00280011").try_cast("int").alias("n_cols"),
        F.coalesce(dicom.first_value(el, "00280008").try_cast("int"), F.lit(1)).alias("n_frames"),
        F.coalesce(dicom.first_value(el, "00280002").try_cast("int"), F.lit(1)).alias("samples"),
        dicom.first_value(el, "00280100").try_cast("int").alias("bits"),
        F.coalesce(dicom.first_value(el, "00280006").try_cast("int"), F.lit(0)).alias("planar"),
        "pixel_data",
    )
    rejects = decoded.where(F.col("error").isNotNull()).select("path", "size_bytes", "error")
    return instances, pixels, rejects
