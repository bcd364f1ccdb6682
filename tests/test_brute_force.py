"""Queries without plain SQL, checked against brute-force Python over the same tables."""

from __future__ import annotations

import hashlib
import hmac
import json
import re

import pyarrow.parquet as pq
import pytest

from cohortspark import jobs

ACCENTS = str.maketrans("ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿ",
                        "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyy")


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def blake2b_hex(msg: bytes, length: int) -> str:
    return hashlib.blake2b(msg, key=b"demo-hash-key", digest_size=length // 2).hexdigest()


def hmac_hex(msg: bytes, length: int) -> str:
    return hmac.new(b"demo-hash-key", msg, "sha256").hexdigest()[:length]


@pytest.mark.parametrize(("job", "digest"), [(jobs.keyed_hash, blake2b_hex), (jobs.keyed_hash_hmac, hmac_hex)])
def test_keyed_hashes_equal_the_standard_library(spark, sf001, job, digest):
    got = {(r["project_name"], r["value"], r["length"]): r["digest"] for r in job(spark, sf001).collect()}
    mrns = {re.sub(r"^\s+|\s+$", "", r["PrimaryMrn"]) for r in table(sf001, "person_links") if r["PrimaryMrn"] is not None}
    projects = {r["project_name"] for r in table(sf001, "project_policies")}
    want = {}
    for p in projects:
        for v in mrns:
            for n in (64, 16):
                msg = (v + "salt-" + p + "site-salt-1").encode()
                want[(p, v, n)] = digest(msg, n)
    assert got == want


def test_slugs_equal_python(spark, sf001):
    got = {r["value"]: r["slug"] for r in jobs.slugify(spark, sf001).collect()}
    values = {r["project_name"] for r in table(sf001, "cohort_lines")}
    for r in table(sf001, "extract_summary"):
        values |= {r["cdm_source_name"], r["datetime"]}
    want = {v: re.sub(r"[^a-z0-9]+", "-", v.translate(ACCENTS).lower()).strip("-") for v in values}
    assert got == want


def test_series_lists_equal_python(spark, sf001):
    got = {r["value"]: r["series"] for r in jobs.split_series(spark, sf001).collect()}
    values = {r["series_uid"] for r in table(sf001, "study_requests")} | {
        r["series_uid"] for r in table(sf001, "cohort_lines")
    }
    assert got == {v: ([] if v == "" else v.split("\\")) for v in values}


def test_request_json_round_trips(spark, sf001):
    rows = jobs.request_json(spark, sf001).collect()
    assert rows and all(r["roundtrip"] for r in rows)
    source = {(r["message_id"], r["attempt"]): r for r in table(sf001, "study_requests")}
    for r in rows:
        obj = json.loads(r["json"])
        src = source[(r["message_id"], r["attempt"])]
        assert obj["mrn"] == src["mrn"] and obj["series_uid"] == src["series_uid"]
        assert obj["study_date"] == src["study_date"].isoformat()
        assert obj["procedure_occurrence_id"] == src["procedure_occurrence_id"]


def test_new_salts_are_random_hex_and_stored(spark, sf001):
    rows = jobs.ensure_salts(spark, sf001).collect()
    projects = {re.sub(r"^\s+|\s+$", "", r["project_name"]) for r in table(sf001, "cohort_lines")}
    projects |= {r["project_name"] for r in table(sf001, "project_policies")}
    assert {r["project_name"] for r in rows} == projects
    assert all(r["new"] and re.fullmatch(r"[0-9a-f]{16}", r["salt"]) for r in rows)
    assert len({r["salt"] for r in rows}) == len(rows)


def test_published_extract_manifest(spark, sf001):
    rows = jobs.publish_public_extract(spark, sf001).collect()
    name = table(sf001, "extract_summary")[0]["cdm_source_name"]
    slug = re.sub(r"[^a-z0-9]+", "-", name.translate(ACCENTS).lower()).strip("-")
    assert [(r["project_slug"], r["table_name"]) for r in rows] == [(slug, "procedure_occurrence")]
    assert rows[0]["n_rows"] == len(table(sf001, "procedure_occurrence"))
    assert rows[0]["extract_slug"] == re.sub(r"[^a-z0-9]+", "-", table(sf001, "extract_summary")[0]["datetime"].lower()).strip("-")
