"""Cohort operators: conform, read, clean, de-duplicate and turn cohort rows into study requests.

A cohort row names one imaging study of one project by its study key
``(project_name, mrn, accession_number, study_uid)``. Identifiers stay text so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.requests import REQUEST_FIELDS
from cohortspark.functions.text import blank_to_null, is_blank, series_list, sql_trim, trim_ws
from cohortspark.functions.times import parse_bigint, parse_date, parse_zulu_timestamp
from cohortspark.operators.frames import ranked

STUDY_KEY = ["project_name", "mrn", "accession_number", "study_uid"]

CSV_REQUIRED = [
    "procedure_id",
    "mrn",
    "accession_number",
    "project_name",
    "extract_generated_timestamp",
    "study_date",
    "participant_id",
]
CSV_OPTIONAL = ["study_uid", "series_uid"]
CSV_RENAMES = {"procedure_id": "procedure_occurrence_id", "participant_id": "pseudo_patient_id"}

OMOP_REQUIRED = ["procedure_occurrence_id", "PrimaryMrn", "AccessionNumber", "procedure_date"]
OMOP_OPTIONAL = ["StudyUid_X"]
OMOP_RENAMES = {
    "PrimaryMrn": "mrn",
    "AccessionNumber": "accession_number",
    "procedure_date": "study_date",
    "StudyUid_X": "study_uid",
}

CONFORMED_COLUMNS = [
    "procedure_occurrence_id",
    "mrn",
    "accession_number",
    "project_name",
    "extract_generated_timestamp",
    "study_date",
    "study_uid",
    "series_uid",
    "pseudo_patient_id",
]

CSV_CELLS = CSV_REQUIRED[:6] + ["study_uid", "series_uid", "participant_id"]


class MissingColumnsError(ValueError):
    """A cohort input lacks required columns; the message names every one of them."""


class EmptyCohortError(ValueError):
    """No cohort row identifies a study."""


def conform_cohort(df: DataFrame, kind: str = "csv") -> DataFrame:
    """Check the required columns and rename them to the canonical cohort names.

    CSV: ``procedure_id`` and ``participant_id`` are renamed; ``study_uid`` and ``series_uid`` are
    optional and default to blank. OMOP: ``PrimaryMrn``, ``AccessionNumber``, ``procedure_date`` and
    ``StudyUid_X`` take the cohort names. Values are not changed.
    """
    if kind == "csv":
        required, optional, renames = CSV_REQUIRED, CSV_OPTIONAL, CSV_RENAMES
    elif kind == "omop":
        required, optional, renames = OMOP_REQUIRED, OMOP_OPTIONAL, OMOP_RENAMES
    else:
        raise ValueError(f"unknown cohort kind {kind!r}")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"cohort is missing required columns: {', '.join(missing)}")
    for c in optional:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(""))
    df = df.withColumnsRenamed(renames)
    if kind == "csv":
        return df.select(*CONFORMED_COLUMNS)
    return df


def trim_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim Unicode white space from the given text columns."""
    return df.withColumns({c: trim_ws(c) for c in columns})


def typed_cohort(conformed: DataFrame) -> DataFrame:
    """Trimmed, strictly typed cohort rows with an ``_ok`` flag for rows that parsed.

    Input is a conformed CSV cohort, every cell text. ``procedure_occurrence_id`` must be a whole
    number, ``study_date`` ``yyyy-MM-dd`` and the extract time ``yyyy-MM-ddTHH:mm:ssZ`` (UTC). Blank
    accession, study UID and series stay blank, never null; a blank participant id becomes null while
    the literal ``NA`` stays text.
    """
    t = trim_cells(conformed.fillna(""), CONFORMED_COLUMNS)
    return t.select(
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        "series_uid",
        parse_date("study_date").alias("study_date"),
        parse_bigint("procedure_occurrence_id").alias("procedure_occurrence_id"),
        parse_zulu_timestamp("extract_generated_timestamp").alias("extract_generated_timestamp"),
        blank_to_null("pseudo_patient_id").alias("pseudo_patient_id"),
        F.col("study_date").alias("_study_date_text"),
        F.col("procedure_occurrence_id").alias("_procedure_text"),
        F.col("extract_generated_timestamp").alias("_timestamp_text"),
    ).withColumn(
        "_ok",
        F.col("study_date").isNotNull()
        & F.col("procedure_occurrence_id").isNotNull()
        & F.col("extract_generated_timestamp").isNotNull(),
    )


TYPED_COLUMNS = [
    "project_name",
    "mrn",
    "accession_number",
    "study_uid",
    "series_uid",
    "study_date",
    "procedure_occurrence_id",
    "extract_generated_timestamp",
    "pseudo_patient_id",
]


def read_cohort_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed cohort rows and the rejected lines, from raw CSV cells.

    Returns ``(rows, rejects)``: every line appears in exactly one of them.
    """
    typed = typed_cohort(conform_cohort(cells, "csv"))
    rows = typed.where("_ok").select(*TYPED_COLUMNS)
    rejects = typed.where(~F.col("_ok")).select(
        "project_name",
        "mrn",
        "accession_number",
        "study_uid",
        F.col("_study_date_text").alias("study_date"),
        F.col("_procedure_text").alias("procedure_id"),
        F.col("_timestamp_text").alias("extract_generated_timestamp"),
    )
    return rows, rejects


def identifies_study(df: DataFrame) -> DataFrame:
    """Rows whose trimmed accession or trimmed study UID is non-blank."""
    return df.where(~(is_blank("accession_number") & is_blank("study_uid")))


def clean_cohort(df: DataFrame, check_empty: bool = True) -> DataFrame:
    """Trim the four study-key columns and drop rows that identify no study.

    Case is unchanged and repeats are kept. An empty result is an error, found with a one-row probe.
    """
    out = identifies_study(trim_cells(df, STUDY_KEY))
    if check_empty and out.isEmpty():
        raise EmptyCohortError("no cohort row has an accession number or a study UID")
    return out


def dedupe_cohort(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per study key: the earliest ``study_date``.

    Ties go to the lowest procedure id, then ``series_uid``, then ``pseudo_patient_id`` (code-point
    order), so the result does not depend on file order or partitioning. ``series_uid`` is not part of
    the key, so a second series request for the same study is lost. A partial aggregate keeps the
    minimum per key on the map side, so one very common key never gathers in one task.
    """
    extra = [c for c in (extra or []) if c not in ("series_uid", "pseudo_patient_id")]
    ordered = ["study_date", "procedure_occurrence_id", "series_uid", "pseudo_patient_id", *extra]
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return df.groupBy(*STUDY_KEY).agg(best).select(*STUDY_KEY, "_best.*")


def to_requests(cohort: DataFrame, priority: int = 1) -> DataFrame:
    """Project cohort rows to request records; query level is Series when series are listed."""
    series = trim_ws(F.coalesce(F.col("series_uid"), F.lit("")))
    return cohort.select(
        *[F.col(c) for c in REQUEST_FIELDS if c != "series_uid"],
        series.alias("series_uid"),
        series_list(series).alias("series_uids"),
        F.lit(priority).cast("int").alias("priority"),
        F.when(series != "", F.lit("Series")).otherwise(F.lit("Study")).alias("query_level"),
    ).select(
        "mrn",
        "accession_number",
        "study_uid",
        "series_uid",
        "series_uids",
        "study_date",
        "procedure_occurrence_id",
        "project_name",
        "extract_generated_timestamp",
        "priority",
        "query_level",
    )


def order_worklist(requests: DataFrame) -> DataFrame:
    """Dispatch order: priority descending (5 first), then project, study date, arrival time,
    message id and attempt. ``rank`` is the 1-based position, computed without a single-task sort."""
    order = [
        F.col("priority").desc(),
        F.col("project_name").asc(),
        F.col("study_date").asc(),
        F.col("requested_at").asc(),
        F.col("message_id").asc(),
        F.col("attempt").asc(),
    ]
    cols = ["message_id", "priority", "project_name", "study_date", "requested_at", "attempt"]
    return ranked(requests.select(*cols), order).select("rank", *cols)


# Reference SQL (DuckDB) for the dispatch order.
ORDER_WORKLIST_SQL = """
SELECT row_number() OVER (ORDER BY priority DESC, project_name, study_date, requested_at,
                                   message_id, attempt) AS rank,
       message_id, priority, project_name, study_date, requested_at, attempt
FROM study_requests
"""

_T = sql_trim

# Reference SQL (DuckDB): cohort rows with trimmed study keys, rows identifying no study dropped.
CLEAN_COHORT_SQL = f"""
SELECT procedure_id, {_T('mrn')} AS mrn, {_T('accession_number')} AS accession_number,
       {_T('project_name')} AS project_name, extract_generated_timestamp, study_date,
       {_T('study_uid')} AS study_uid, series_uid, participant_id
FROM cohort_lines
WHERE NOT ({_T('accession_number')} = '' AND {_T('study_uid')} = '')
"""

# Reference SQL (DuckDB): cohort cells trimmed and strictly parsed, as a view for the queries below.
TYPED_COHORT_SQL = f"""
SELECT {_T('project_name')} AS project_name, {_T('mrn')} AS mrn,
       {_T('accession_number')} AS accession_number, {_T('study_uid')} AS study_uid,
       {_T('series_uid')} AS series_uid, {_T('participant_id')} AS participant_id,
       CASE WHEN regexp_full_match({_T('study_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({_T('study_date')}, '%Y-%m-%d')::DATE END AS study_date,
       CASE WHEN regexp_full_match({_T('procedure_id')}, '[+-]?[0-9]+')
            THEN TRY_CAST({_T('procedure_id')} AS BIGINT) END AS procedure_occurrence_id,
       CASE WHEN regexp_full_match({_T('extract_generated_timestamp')},
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
            THEN try_strptime({_T('extract_generated_timestamp')}, '%Y-%m-%dT%H:%M:%SZ') END
            AS extract_generated_timestamp
FROM cohort_lines
"""

DEDUPE_COHORT_SQL = f"""
SELECT project_name, mrn, accession_number, study_uid, study_date, procedure_occurrence_id,
       series_uid, participant_id
FROM ({TYPED_COHORT_SQL}) t
WHERE study_date IS NOT NULL AND procedure_occurrence_id IS NOT NULL
  AND NOT (accession_number = '' AND study_uid = '')
QUALIFY row_number() OVER (PARTITION BY project_name, mrn, accession_number, study_uid
                           ORDER BY study_date, procedure_occurrence_id, series_uid, participant_id) = 1
"""

# Cohort study keys as the populate job keeps them (all three values parse).
COHORT_KEYS_SQL = f"""
SELECT * FROM ({TYPED_COHORT_SQL}) t
WHERE study_date IS NOT NULL AND procedure_occurrence_id IS NOT NULL
  AND extract_generated_timestamp IS NOT NULL AND NOT (accession_number = '' AND study_uid = '')
QUALIFY row_number() OVER (PARTITION BY project_name, mrn, accession_number, study_uid
                           ORDER BY study_date, procedure_occurrence_id, series_uid, participant_id) = 1
"""

READ_COHORT_CSV_SQL = f"""
SELECT project_name, mrn, accession_number, study_uid, series_uid, study_date, procedure_occurrence_id,
       extract_generated_timestamp, nullif(participant_id, '') AS pseudo_patient_id
FROM ({TYPED_COHORT_SQL}) t
WHERE study_date IS NOT NULL AND procedure_occurrence_id IS NOT NULL
  AND extract_generated_timestamp IS NOT NULL
"""

TO_REQUESTS_SQL = f"""
SELECT mrn, accession_number, study_uid, series_uid,
       list_filter(list_transform(string_split(series_uid, '\\'), lambda x: {_T('x')}),
                   lambda x: x <> '') AS series_uids,
       study_date, procedure_occurrence_id, project_name, extract_generated_timestamp,
       1 AS priority, CASE WHEN series_uid <> '' THEN 'Series' ELSE 'Study' END AS query_level
FROM ({TYPED_COHORT_SQL}) t
WHERE study_date IS NOT NULL AND procedure_occurrence_id IS NOT NULL
  AND extract_generated_timestamp IS NOT NULL
"""

PARSE_TIMES_SQL = f"""
WITH p AS (SELECT DISTINCT {_T('study_date')} AS study_date_text,
                           {_T('extract_generated_timestamp')} AS timestamp_text FROM cohort_lines),
v AS (SELECT *,
        CASE WHEN regexp_full_match(study_date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime(study_date_text, '%Y-%m-%d')::DATE END AS study_date,
        CASE WHEN regexp_full_match(timestamp_text,
                                    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
             THEN try_strptime(timestamp_text, '%Y-%m-%dT%H:%M:%SZ') END AS extract_generated_timestamp
      FROM p)
SELECT *, study_date IS NOT NULL AND extract_generated_timestamp IS NOT NULL AS ok FROM v
"""

CONFORM_COHORT_SQL = """
SELECT procedure_id AS procedure_occurrence_id, mrn, accession_number, project_name,
       extract_generated_timestamp, study_date, study_uid, series_uid, participant_id AS pseudo_patient_id
FROM cohort_lines
"""
