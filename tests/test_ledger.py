"""Ledger operators on small ledgers built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import ledger as lg
from cohortspark.operators.tagrules import UnknownOperationError, rule_table

IMAGES = "image_id bigint, extract_id bigint, mrn string, accession_number string, study_uid string, " \
    "study_date date, pseudo_study_uid string, pseudo_patient_id string, exported_at timestamp"
KEYS = "project_name string, mrn string, accession_number string, study_uid string, study_date date, " \
    "procedure_occurrence_id bigint, pseudo_patient_id string"
D = dt.date(2022, 1, 1)
T = dt.datetime(2024, 1, 1)


def ledger_tables(spark, rows, slugs=((1, "p"),)):
    return spark.createDataFrame(rows, IMAGES), spark.createDataFrame(list(slugs), "extract_id bigint, slug string")


def test_register_then_pending(spark):
    images, extracts = ledger_tables(spark, [
        (1, 1, "m", "123", None, D, "2.25.1", None, T),
        (2, 1, "m", "234", None, D, None, None, None),
    ])
    keys = spark.createDataFrame(
        [("p", "m", a, "", D, i, None) for i, a in enumerate(["123", "234", "345"])], KEYS
    )
    pending, ambiguous = lg.pending_studies(keys, lg.read_ledger(images, extracts))
    got = {r["accession_number"]: r["registered"] for r in pending.collect()}
    assert got == {"234": True, "345": False}
    assert ambiguous.count() == 0
    next_images, next_extracts, view = lg.register_studies(keys, images, extracts)
    assert next_images.count() == 3
    assert {r["image_id"] for r in next_images.collect()} == {1, 2, 3}
    again, _, _ = lg.register_studies(keys, next_images, next_extracts)
    assert again.count() == 3


def test_projects_are_independent_and_new_projects_get_an_extract(spark):
    images, extracts = ledger_tables(spark, [(1, 1, "m", "123", None, D, "2.25.1", None, T)])
    keys = spark.createDataFrame(
        [(p, "m", a, "", D, 1, None) for p in ["p", "q"] for a in ["123", "234", "345"]], KEYS
    )
    pending, _ = lg.pending_studies(keys, lg.read_ledger(images, extracts))
    assert pending.count() == 5
    next_images, next_extracts, view = lg.register_studies(keys, images, extracts)
    assert next_images.count() == 6
    assert {r["slug"] for r in next_extracts.collect()} == {"p", "q"}
    assert view.where("is_new").count() == 5


def test_duplicate_ledger_keys_are_reported_not_returned(spark):
    images, extracts = ledger_tables(spark, [
        (1, 1, "m", "a", None, D, None, None, None),
        (2, 1, "m", "a", "", D, None, None, None),
    ])
    keys = spark.createDataFrame([("p", "m", "a", "", D, 1, None)], KEYS)
    pending, ambiguous = lg.pending_studies(keys, lg.read_ledger(images, extracts))
    assert pending.count() == 0 and ambiguous.collect()[0]["n_ledger_rows"] == 2


def test_linker_joins_on_mrn_and_accession_and_keeps_fan_out(spark):
    cohort = spark.createDataFrame(
        [(4, "m", "acc1"), (5, " m", "acc1 "), (6, "m", "wrong"), (7, "other", "acc1")],
        "procedure_occurrence_id bigint, mrn string, accession_number string",
    )
    exported = spark.createDataFrame(
        [("m", "acc1", "2.25.9")], "mrn string, accession_number string, pseudo_study_uid string"
    )
    got = sorted(tuple(r) for r in lg.build_linker(cohort, exported).collect())
    assert got == [(4, "2.25.9"), (5, "2.25.9")]


def test_mark_exported_outcomes_and_rerun(spark):
    images, _ = ledger_tables(spark, [
        (1, 1, "m", "a", None, D, "2.25.1", None, None),
        (2, 1, "m", "b", None, D, "2.25.2", None, T),
        (3, 1, "m", "c", None, D, "2.25.3", None, None),
        (4, 1, "m", "d", None, D, "2.25.3", None, None),
        (5, 1, "m", "e", None, D, None, None, None),
    ])
    when = dt.datetime(2025, 2, 1)
    receipts = spark.createDataFrame(
        [(u, when) for u in ["2.25.1", "2.25.2", "2.25.3", "2.25.0"]],
        "pseudo_study_uid string, exported_at timestamp",
    )
    next_images, outcomes, rejects = lg.mark_exported(images, receipts)
    got = {r["image_id"]: r["outcome"] for r in outcomes.collect()}
    assert got == {1: "marked", 2: "already_exported", 3: "ambiguous", 4: "ambiguous", 5: "none"}
    assert [r["pseudo_study_uid"] for r in rejects.collect()] == ["2.25.0"]
    again, outcomes2, _ = lg.mark_exported(next_images, receipts)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, next_images.collect()))
    assert outcomes2.where(F.col("outcome") == "marked").count() == 0


def test_export_progress_has_a_total_row(spark):
    images, extracts = ledger_tables(spark, [
        (1, 1, "m", "a", None, D, None, None, T),
        (2, 1, "m", "a", None, D, None, None, None),
        (3, 2, "m", "a", None, D, None, None, None),
    ], slugs=((1, "p"), (2, "q")))
    got = {r["project_name"]: (r["n_exported"], r["n_rows"]) for r in lg.export_progress(lg.read_ledger(images, extracts)).collect()}
    assert got == {"p": (1, 2), "q": (0, 1), None: (1, 3)}


def test_replaced_rules_are_checked_again(spark, tmp_path):
    schema = "project_name string, precedence int, manufacturer_regex string, tag_group int, tag_element int, op string"
    path = str(tmp_path / "rules")
    for op in ("keep", "scramble"):
        spark.createDataFrame([("p", 1, None, 8, 22, op)], schema).write.mode("overwrite").parquet(path)
        rules = spark.read.parquet(path)
        if op == "keep":
            assert rule_table(rules).count() == 1
        else:
            with pytest.raises(UnknownOperationError):
                rule_table(rules)
