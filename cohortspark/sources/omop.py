"""OMOP extracts: three clinical tables and a one-row summary.

An extract folder holds ``public/omop`` (de-identified clinical tables) and ``private`` (links from
OMOP person and procedure ids to hospital identifiers), either as lower-case part directories or as
single upper-case files, plus ``extract_summary.json``. A flat folder of ``<name>.parquet`` tables, as
the service's own table store keeps them, is read the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.text import is_blank, slugify, slugify_text, trim_ws
from cohortspark.functions.times import parse_naive_utc
from cohortspark.workspace import path_exists

_BATCHED = {
    "person_links": "private/person_links",
    "procedure_occurrence_links": "private/procedure_occurrence_links",
    "procedure_occurrence": "public/omop/procedure_occurrence",
}
_SINGLE = {
    "person_links": "private/PERSON_LINKS.parquet",
    "procedure_occurrence_links": "private/PROCEDURE_OCCURRENCE_LINKS.parquet",
    "procedure_occurrence": "public/omop/PROCEDURE_OCCURRENCE.parquet",
}
_FLAT = {name: f"{name}.parquet" for name in _BATCHED}


@dataclass
class OmopExtract:
    persons: DataFrame
    procedures: DataFrame
    links: DataFrame
    summary: DataFrame

    def project_slug(self) -> str:
        return slugify_text(self.summary_row()["cdm_source_name"])

    def extract_slug(self) -> str:
        return slugify_text(self.summary_row()["datetime"])

    def summary_row(self):
        """The summary is one row of job metadata (project name and extract time)."""
        rows = self.summary.select("cdm_source_name", "datetime").limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"an extract summary must have exactly one row, found {len(rows)}")
        return rows[0]


def read_omop_extract(spark: SparkSession, root: str) -> OmopExtract:
    """Read an extract folder in the batched, single-file or flat layout.

    The batched layout is used only when all three part directories exist; otherwise the single
    files; a folder of ``<name>.parquet`` tables is the third choice.
    """
    root = root.rstrip("/")
    if all(path_exists(spark, f"{root}/{p}") for p in _BATCHED.values()):
        layout = _BATCHED
    elif all(path_exists(spark, f"{root}/{p}") for p in _SINGLE.values()):
        layout = _SINGLE
    else:
        layout = _FLAT
    read = spark.read
    if path_exists(spark, f"{root}/extract_summary.json"):
        raw = read.option("multiLine", "true").json(f"{root}/extract_summary.json")
        name = "settings.cdm_source_name" if "settings" in raw.columns else "cdm_source_name"
        summary = raw.select(F.col("datetime").cast("string"), F.col(name).alias("cdm_source_name"))
    else:
        summary = read.parquet(f"{root}/extract_summary.parquet")
    return OmopExtract(
        persons=read.parquet(f"{root}/{layout['person_links']}"),
        procedures=read.parquet(f"{root}/{layout['procedure_occurrence']}"),
        links=read.parquet(f"{root}/{layout['procedure_occurrence_links']}"),
        summary=summary,
    )


def join_omop_cohort(persons: DataFrame, procedures: DataFrame, links: DataFrame) -> DataFrame:
    """Imaging procedures with their patient and accession: two inner joins, then keep rows whose
    trimmed accession is non-blank. Values pass through untrimmed; repeated link rows repeat."""
    return (
        procedures.select("procedure_occurrence_id", "person_id", "procedure_date")
        .join(persons.select("person_id", "PrimaryMrn"), "person_id")
        .join(
            links.select("procedure_occurrence_id", "AccessionNumber", "StudyUid_X"),
            "procedure_occurrence_id",
        )
        .where(~is_blank("AccessionNumber"))
        .select(
            "procedure_occurrence_id",
            "person_id",
            "procedure_date",
            "PrimaryMrn",
            "AccessionNumber",
            "StudyUid_X",
        )
    )


def stamp_extract(cohort: DataFrame, project_name: str, extract_time: str) -> DataFrame:
    """Stamp every OMOP cohort row with the extract's project slug and time (naive ISO, read as UTC),
    a null patient pseudonym and an empty series list."""
    return cohort.withColumns(
        {
            "project_name": slugify(F.lit(project_name)),
            "extract_generated_timestamp": parse_naive_utc(F.lit(extract_time)),
            "pseudo_patient_id": F.lit(None).cast("string"),
            "series_uid": F.lit(""),
        }
    )


def omop_cohort(extract: OmopExtract) -> DataFrame:
    """The OMOP extract as canonical cohort rows: trimmed identifiers, a null UID as blank, the
    project slug and extract time stamped, rows without an MRN dropped."""
    row = extract.summary_row()
    joined = join_omop_cohort(extract.persons, extract.procedures, extract.links)
    stamped = stamp_extract(joined, row["cdm_source_name"], row["datetime"])
    return stamped.select(
        "project_name",
        trim_ws("PrimaryMrn").alias("mrn"),
        trim_ws("AccessionNumber").alias("accession_number"),
        F.coalesce(trim_ws("StudyUid_X"), F.lit("")).alias("study_uid"),
        "series_uid",
        F.col("procedure_date").alias("study_date"),
        F.col("procedure_occurrence_id").cast("bigint"),
        "extract_generated_timestamp",
        "pseudo_patient_id",
    ).where(F.col("mrn").isNotNull())


# Reference SQL (DuckDB) for the OMOP join: accession non-blank after trimming white space.
JOIN_OMOP_COHORT_SQL = """
SELECT p.procedure_occurrence_id, p.person_id, p.procedure_date, l.PrimaryMrn, k.AccessionNumber,
       k.StudyUid_X
FROM procedure_occurrence p
JOIN person_links l USING (person_id)
JOIN procedure_occurrence_links k USING (procedure_occurrence_id)
WHERE k.AccessionNumber IS NOT NULL
  AND regexp_replace(k.AccessionNumber, '^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') <> ''
"""
