"""Allow-list and operations at every depth, on headers built here. The identifiers below are made
up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortspark.functions.hashing import HashSecrets
from cohortspark.operators import deid

ELEMENTS = "array<struct<path:string,ancestors:array<string>,tag:string,vr:string,vals:array<string>,bytes:binary>>"


def el(path, vr, vals):
    parts = path.split(".")
    tags = [p.split("[")[0] for p in parts]
    return (path, tags[:-1], tags[-1], vr, vals, None)


HEADER = [
    el("00080018", "UI", ["1.2.3.4"]),
    el("00080050", "SH", ["ACC123"]),
    el("00080080", "LO", ["Some Hospital"]),
    el("00081140", "SQ", ["2"]),
    el("00081140[1].00081155", "UI", ["1.2.3.5"]),
    el("00081140[2].00081155", "UI", ["1.2.3.4"]),
    el("00081140[2].00081150", "UI", ["1.2.840.1"]),
    el("00100020", "LO", ["ID123456"]),
    el("00100030", "DA", ["20010101"]),
    el("00400275", "SQ", ["1"]),
    el("00400275[1].00401001", "SH", ["RQ1"]),
    el("00400275[1].00321060", "LO", ["kept under replaced"]),
]


def annotate(spark, rules: dict[str, str], header=HEADER):
    df = spark.createDataFrame(
        [("p", "sop1", header, rules)],
        f"project_name string, sop_uid string, elements {ELEMENTS}, _rules map<string,string>",
    )
    return deid.with_annotations(df)


def rows(spark, rules, header=HEADER):
    ann = annotate(spark, rules, header).withColumn("salt", F.lit("salt-p"))
    out = deid.apply_actions(ann, ["project_name", "sop_uid"], HashSecrets("k", "l"))
    return {r["path"]: r for r in out.collect()}


def test_kept_sequence_does_not_protect_unlisted_children(spark):
    got = rows(spark, {"00081140": "keep", "00080018": "keep"})
    assert set(got) == {"00081140", "00080018"}
    assert got["00081140"]["vals"] == ["2"]


def test_deleted_sequence_takes_kept_children(spark):
    got = rows(spark, {"00081140": "delete", "00081155": "keep", "00080018": "keep"})
    assert set(got) == {"00080018"}


def test_operations_and_dummies(spark):
    rules = {
        "00080018": "replace_UID", "00080050": "replace", "00100020": "secure-hash",
        "00100030": "replace", "00081140": "keep", "00081155": "replace_UID",
        "00400275": "replace", "00401001": "keep", "00321060": "keep",
    }
    got = rows(spark, rules)
    assert got["00080050"]["vals"] == ["ANONYMIZED"]
    assert got["00100030"]["vals"] == ["00010101"]
    assert got["00400275"]["vals"] == ["1"]
    assert got["00400275[1].00401001"]["vals"] == ["ANONYMIZED"]
    assert got["00400275[1].00401001"]["op"] == "keep"
    assert len(got["00100020"]["vals"][0]) == 64
    own = got["00080018"]["new_uid"]
    assert own.startswith("2.25.") and got["00080018"]["vals"] is None
    # the same source UID gets the same new UID wherever it appears
    assert got["00081140[2].00081155"]["new_uid"] == own
    assert got["00081140[1].00081155"]["new_uid"] != own
    assert "00080080" not in got


def test_secure_hash_on_wrong_vr_skips_the_instance(spark):
    header = HEADER + [el("00100010", "PN", ["Doe^Jane"])]
    got = rows(spark, {"00100020": "secure-hash", "00100010": "secure-hash"}, header)
    assert got["00100020"]["skipped"] and got["00100020"]["vals"] is None
    assert got["00100010"]["skipped"]


def test_no_planted_identifier_survives(spark):
    rules = {
        "00080018": "replace_UID", "00080050": "replace", "00100020": "secure-hash",
        "00100030": "replace", "00081140": "keep", "00081155": "replace_UID", "00081150": "keep",
    }
    got = rows(spark, rules)
    released = []
    for r in got.values():
        released += [r["new_uid"]] if r["new_uid"] else (r["vals"] or [])
    for planted in ["ACC123", "ID123456", "1.2.3.4", "1.2.3.5", "Some Hospital", "20010101"]:
        assert not any(planted in v for v in released), planted


def test_introduced_issues_only_count_new_problems(spark):
    from cohortspark.operators import quality

    with_name = HEADER + [el("00100010", "PN", ["Doe^Jane"])]
    rules = {"00080018": "keep", "00080050": "keep", "00100020": "keep"}
    df = spark.createDataFrame(
        [("p", "has-name", with_name, rules), ("p", "no-name", HEADER, rules)],
        f"project_name string, sop_uid string, elements {ELEMENTS}, _rules map<string,string>",
    )
    ann = deid.with_annotations(df)
    got = {
        r["sop_uid"]: sorted((i["module"], i["tag"], i["kind"]) for i in r["issues"])
        for r in ann.select("sop_uid", quality.introduced_issue_array(ann).alias("issues")).collect()
    }
    assert ("Patient", "00100010", "missing") in got["has-name"]
    assert ("Patient", "00100010", "missing") not in got["no-name"]
    # a replaced UID still counts as a value, a UID replaced by a dummy does not
    uid_rules = {"00080018": "replace_UID", "00080050": "keep", "00100020": "keep", "00100010": "keep"}
    df2 = spark.createDataFrame(
        [("p", "x", with_name, uid_rules)],
        f"project_name string, sop_uid string, elements {ELEMENTS}, _rules map<string,string>",
    )
    ann2 = deid.with_annotations(df2)
    issues = ann2.select(quality.introduced_issue_array(ann2).alias("i")).collect()[0]["i"]
    assert not any(i["tag"] == "00080018" for i in issues)
