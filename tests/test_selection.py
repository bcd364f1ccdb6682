"""Selection predicates and rule merging, as truth tables on small inputs built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark.operators import selection as se
from cohortspark.operators import tagrules as tr

POLICY = "project_name string, modalities array<string>, series_filters array<string>, " \
    "min_instances int, manufacturers array<struct<regex:string,excluded:array<bigint>>>, " \
    "mask_pixels boolean, image_destination string, table_destination string"
SLIM = "sop_uid string, study_uid string, series_uid string, manufacturer string, " \
    "series_description string, series_number bigint, modality string"


def policy(spark, manufacturers, filters=("survey", "test shot", "calibration"), minimum=1):
    return spark.createDataFrame(
        [("p", ["DX", "CR"], list(filters), minimum, manufacturers, False, "ftps", "ftps")], POLICY
    )


def checks(spark, pol, rows):
    inst = spark.createDataFrame(rows, SLIM)
    pairs = se.under_every_policy(inst, pol)
    return {r["sop_uid"]: r for r in se.with_policy_checks(pairs, inst, pol).collect()}


def test_manufacturer(spark):
    pol = policy(spark, [("^company", [])])
    got = checks(spark, pol, [
        ("a", "u", "s", "Company", "d", 1, "DX"),
        ("b", "u", "s", "DifferentCompany", "d", 1, "DX"),
        ("c", "u", "s", None, "d", 1, "DX"),
        ("d", "u", "s", "COMPANY ltd", "d", 1, "DX"),
    ])
    assert {k: v["manufacturer_ok"] for k, v in got.items()} == {"a": True, "b": False, "c": False, "d": True}
    nobody = checks(spark, policy(spark, []), [("a", "u", "s", "Company", "d", 1, "DX")])
    assert nobody["a"]["manufacturer_ok"] is False


def test_series_description(spark):
    pol = policy(spark, [("^company", [])])
    got = checks(spark, pol, [
        ("a", "u", "s", "Company", "", 1, "DX"),
        ("b", "u", "s", "Company", "whatever", 1, "DX"),
        ("c", "u", "s", "Company", "knee_calibration", 1, "DX"),
        ("d", "u", "s", "Company", "sURvEy 2", 1, "DX"),
        ("e", "u", "s", "Company", None, 1, "DX"),
    ])
    assert {k: v["description_ok"] for k, v in got.items()} == {
        "a": True, "b": True, "c": False, "d": False, "e": True,
    }
    empty_filter = checks(spark, policy(spark, [("^c", [])], filters=("",)), [
        ("a", "u", "s", "Company", "anything", 1, "DX"),
        ("b", "u", "s", "Company", None, 1, "DX"),
    ])
    assert empty_filter["a"]["description_ok"] is False and empty_filter["b"]["description_ok"] is True


def test_series_number_uses_first_matching_entry(spark):
    pol = policy(spark, [("^company", [1, 2, 3]), ("company", [4])])
    got = checks(spark, pol, [
        ("a", "u", "s", "Company", "d", 2, "DX"),
        ("b", "u", "s", "Company", "d", 4, "DX"),
        ("c", "u", "s", "Company", "d", None, "DX"),
        ("d", "u", "s", "Other", "d", 4, "DX"),
    ])
    assert {k: v["number_ok"] for k, v in got.items()} == {"a": False, "b": True, "c": False, "d": False}


def test_modality_is_exact(spark):
    got = checks(spark, policy(spark, [("^c", [])]), [
        ("a", "u", "s", "c", "d", 1, "DX"),
        ("b", "u", "s", "c", "d", 1, "dx"),
        ("c", "u", "s", "c", "d", 1, "MR"),
    ])
    assert {k: v["modality_ok"] for k, v in got.items()} == {"a": True, "b": False, "c": False}


def test_undersized_series(spark):
    inst = spark.createDataFrame([(f"i{k}", "u", f"s{k}", "c", "d", 1, "DX") for k in range(4)], SLIM)
    assert se.undersized_series(inst, policy(spark, [], minimum=1)).count() == 0
    assert se.undersized_series(inst, policy(spark, [], minimum=2)).count() == 4


def test_merge_rules_last_matching_rule_wins(spark):
    rules = spark.createDataFrame(
        [
            ("p", 1, None, "base.yaml", "a", 0x10, 0x10, "replace"),
            ("p", 2, None, "base.yaml", "b", 0x10, 0x20, "secure-hash"),
            ("p", 3, None, "base.yaml", "c", 0x08, 0x50, "replace"),
            ("p", 4, "^company", "over.yaml", "a2", 0x10, 0x10, "keep"),
            ("p", 5, "^company", "over.yaml", "d", 0x09, 0x1001, "keep"),
            ("p", 6, "^company", "over.yaml", "e", 0x08, 0x70, "keep"),
            ("p", 7, "^other", "over.yaml", "f", 0x08, 0x50, "keep"),
        ],
        "project_name string, precedence int, manufacturer_regex string, source_file string, "
        "name string, tag_group int, tag_element int, op string",
    )
    manufacturers = spark.createDataFrame([("Company",), (None,)], "manufacturer string")
    merged = tr.merge_tag_rules(tr.rule_table(rules), manufacturers)
    got = {(r["manufacturer"], r["tag"]): r["op"] for r in merged.collect()}
    company = {t: op for (m, t), op in got.items() if m == "Company"}
    assert company == {"00100010": "keep", "00100020": "secure-hash", "00080050": "replace",
                       "00091001": "keep", "00080070": "keep"}
    assert {t for (m, t) in got if m is None} == {"00100010", "00100020", "00080050"}


def test_unknown_operation_fails(spark):
    rules = spark.createDataFrame(
        [("p", 1, None, "f", "n", 0x10, 0x10, "scramble")],
        "project_name string, precedence int, manufacturer_regex string, source_file string, "
        "name string, tag_group int, tag_element int, op string",
    )
    try:
        tr.rule_table(rules)
    except tr.UnknownOperationError as err:
        assert "scramble" in str(err)
    else:
        raise AssertionError("an unknown operation must fail")
