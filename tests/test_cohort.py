"""Cohort reading, cleaning and de-duplication on small cohorts built here, odd rows included.

Patient numbers, accessions and UIDs below are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import cohort as co

CELLS = "procedure_id string, mrn string, accession_number string, project_name string, " \
    "extract_generated_timestamp string, study_date string, study_uid string, series_uid string, " \
    "participant_id string"
TS = "2023-01-01T00:01:00Z"


def cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_missing_required_columns_are_all_named(spark):
    df = spark.createDataFrame([("1", "m")], "procedure_id string, mrn string")
    with pytest.raises(co.MissingColumnsError) as err:
        co.conform_cohort(df, "csv")
    for name in ["accession_number", "project_name", "extract_generated_timestamp", "study_date", "participant_id"]:
        assert name in str(err.value)


def test_optional_columns_default_to_blank(spark):
    df = spark.createDataFrame(
        [("1", "m", "a", "p", TS, "2022-01-01", "")],
        "procedure_id string, mrn string, accession_number string, project_name string, "
        "extract_generated_timestamp string, study_date string, participant_id string",
    )
    row = co.conform_cohort(df, "csv").collect()[0]
    assert row["study_uid"] == "" and row["series_uid"] == ""
    assert row["procedure_occurrence_id"] == "1" and row["pseudo_patient_id"] == ""


def test_strict_parsing_quarantines_bad_lines(spark):
    rows = [
        ("1", "m", "a", "p", TS, "2023-02-31", "u", "", ""),
        ("x", "m", "b", "p", TS, "2023-02-01", "u", "", ""),
        ("3", "m", "c", "p", "2023-01-01 00:01", "2023-02-01", "u", "", "NA"),
        ("4", "m", "d", "p", TS, "2023-02-01", "u", "", "NA"),
    ]
    rows_df, rejects = co.read_cohort_rows(cells(spark, rows))
    good = rows_df.collect()
    assert [r["procedure_occurrence_id"] for r in good] == [4]
    assert good[0]["pseudo_patient_id"] == "NA"
    assert rejects.count() == 3


def test_clean_cohort_fails_when_nothing_identifies_a_study(spark):
    rows = [("1", "m", " ", "p", TS, "2022-01-01", "", "", "")]
    with pytest.raises(co.EmptyCohortError):
        co.clean_cohort(cells(spark, rows))


def test_requests_have_series_level_when_series_listed(spark):
    rows = [
        ("1", "m", "a", "p", TS, "2022-01-01", "u", " s1\\s2 ", ""),
        ("2", "m", "b", "p", TS, "2022-01-01", "u", "", ""),
    ]
    typed, _ = co.read_cohort_rows(cells(spark, rows))
    got = {r["accession_number"]: r for r in co.to_requests(typed).collect()}
    assert got["a"]["query_level"] == "Series" and got["a"]["series_uids"] == ["s1", "s2"]
    assert got["b"]["query_level"] == "Study" and got["b"]["series_uids"] == []


def test_worklist_rank_is_total_and_priority_first(spark):
    rows = [
        ("m1", 1, "b", dt.date(2020, 1, 1), dt.datetime(2024, 1, 1), 1),
        ("m2", 5, "z", dt.date(2020, 1, 1), dt.datetime(2024, 1, 1), 1),
        ("m3", 1, "a", dt.date(2020, 1, 2), dt.datetime(2024, 1, 1), 1),
        ("m3", 1, "a", dt.date(2020, 1, 2), dt.datetime(2024, 1, 1), 1),
    ]
    df = spark.createDataFrame(
        rows * 5,
        "message_id string, priority int, project_name string, study_date date, requested_at timestamp, attempt int",
    ).repartition(3)
    got = co.order_worklist(df).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r["message_id"] for r in got[:5]] == ["m2"] * 5
    assert got[5]["message_id"] == "m3"
