"""De-identification queries checked against brute-force Python and DuckDB over the same tables."""

from __future__ import annotations

import hashlib
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq

from cohortspark import jobs
from cohortspark.operators import deid, pixels
from cohortspark.sources.tables import TABLES

# The demonstration secrets the bundled jobs use; not real secrets.
KEY, LOCAL = b"demo-hash-key", "site-salt-1"


def digest(value: str, project: str, size: int) -> str:
    msg = (value + "salt-" + project + LOCAL).encode()
    return hashlib.blake2b(msg, key=KEY, digest_size=size).hexdigest()


def new_uid(value: str, project: str) -> str:
    return "2.25." + str(int(digest(value, project, 15), 16))


def duck(tables_dir: str):
    con = duckdb.connect()
    for n in TABLES:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con


def test_hashed_values_equal_hashlib(spark, sf001):
    got = {(r["project_name"], r["sop_uid"], r["path"]): (r["vals"], r["skipped"])
           for r in jobs.hash_identifiers(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT project_name, sop_uid, path, vr, vals FROM ("
        + deid._element_rules_sql("SELECT DISTINCT project_name FROM tag_rules")
        + ") WHERE survives AND op = 'secure-hash'"
    ).fetchall()
    skipped = {(p, s) for p, s, _, vr, _ in rows if vr != "LO"}
    assert set(got) == {(p, s, path) for p, s, path, _, _ in rows}
    for p, s, path, vr, vals in rows:
        vals_got, skip_got = got[(p, s, path)]
        assert skip_got == ((p, s) in skipped)
        if not skip_got:
            assert vals_got == [digest(v, p, 32) for v in vals]


def test_new_uids_follow_the_keyed_hash_and_are_distinct(spark, sf001):
    rows = jobs.remap_uids(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["new_uid"] == new_uid(r["source_uid"], r["project_name"])
        assert re.fullmatch(r"2\.25\.[1-9][0-9]*", r["new_uid"]) and len(r["new_uid"]) <= 64
        assert r["new_uid"] != r["source_uid"]
    per_project = {}
    for r in rows:
        per_project.setdefault(r["project_name"], set()).add(r["new_uid"])
    assert sum(len(v) for v in per_project.values()) == len(rows)
    projects = list(per_project.values())
    for i in range(len(projects)):
        for j in range(i + 1, len(projects)):
            assert not projects[i] & projects[j]


def test_tag_actions_keep_replace_and_uid_values(spark, sf001):
    got = {(r["project_name"], r["sop_uid"], r["path"]): r for r in jobs.apply_tag_actions(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT project_name, sop_uid, path, vr, vals, op, under_replaced FROM ("
        + deid._element_rules_sql("SELECT DISTINCT project_name FROM tag_rules")
        + ") WHERE survives"
    ).fetchall()
    assert set(got) == {(p, s, path) for p, s, path, *_ in rows}
    replaced = {(r[0], r[1], r[2]): r[4] for r in con.execute(deid.REPLACE_VALUES_SQL).fetchall()}
    for p, s, path, vr, vals, op, under in rows:
        g = got[(p, s, path)]
        assert g["op"] == op
        if (p, s, path) in replaced:
            assert g["vals"] == list(replaced[(p, s, path)]) and g["new_uid"] is None
        elif op == "keep":
            assert g["vals"] == vals
        elif op == "replace_UID" and vr == "UI":
            assert g["vals"] is None and g["new_uid"] == (new_uid(vals[0], p) if vals else None)


def test_masked_pixels_equal_numpy(spark, sf001):
    got = {r["sop_uid"]: r for r in jobs.mask_pixels(spark, sf001).collect()}
    con = duck(sf001)
    regions = {}
    for sop, _, x0, y0, x1, y1 in con.execute(pixels.PIXEL_REGIONS_SQL).fetchall():
        regions.setdefault(sop, []).append((x0, y0, x1, y1))
    newest = dict(con.execute(
        "SELECT sop_uid, transfer_syntax FROM dicom_instances WHERE modality = 'US' "
        "QUALIFY row_number() OVER (PARTITION BY sop_uid ORDER BY received_at DESC, store) = 1"
    ).fetchall())
    us_any = {r[0] for r in con.execute(
        "SELECT sop_uid FROM dicom_instances QUALIFY row_number() OVER "
        "(PARTITION BY sop_uid ORDER BY received_at DESC, store) = 1 AND modality = 'US'"
    ).fetchall()}
    frames = [r for r in pq.read_table(f"{sf001}/pixel_frames.parquet").to_pylist() if r["sop_uid"] in us_any]
    assert set(got) == {r["sop_uid"] for r in frames}
    for f in frames:
        g = got[f["sop_uid"]]
        size = f["n_rows"] * f["n_cols"] * f["n_frames"] * f["samples"] * f["bits"] // 8
        ok = newest.get(f["sop_uid"]) in ("1.2.840.10008.1.2", "1.2.840.10008.1.2.1") and len(f["pixel_data"]) == size
        if not ok:
            assert g["status"] == "rejected" and g["masked_sum"] is None
            continue
        a = np.frombuffer(f["pixel_data"], dtype="<u2" if f["bits"] == 16 else "u1").reshape(
            f["n_frames"], f["n_rows"], f["n_cols"], f["samples"]
        ).astype(np.int64)
        total = 0
        for y in range(f["n_rows"]):
            for x in range(f["n_cols"]):
                if any(x0 <= x < x1 and y0 <= y < y1 for x0, y0, x1, y1 in regions.get(f["sop_uid"], [])):
                    total += int(a[:, y, x, :].sum())
        assert g["masked_sum"] == total


def test_routes_follow_units_and_policies(spark, sf001):
    units = {(r["project_name"], r["image_id"]): r for r in jobs.export_units(spark, sf001).collect()}
    routes = jobs.route_exports(spark, sf001).collect()
    dest = {r["project_name"]: r["image_destination"] for r in pq.read_table(f"{sf001}/project_policies.parquet").to_pylist()}
    assert {(r["project_name"], r["image_id"]) for r in routes} == {k for k, u in units.items() if u["sendable"]}
    for r in routes:
        assert r["destination"] == dest[r["project_name"]]
        assert r["delivered"] == (r["destination"] != "none")
        assert (r["subject"] is not None) == (r["destination"] == "xnat")


def test_pseudonyms_reuse_the_ledger_and_mint_fresh_values(spark, sf001):
    ledger = {r["image_id"]: r for r in pq.read_table(f"{sf001}/images.parquet").to_pylist()}
    held = {r["pseudo_study_uid"] for r in ledger.values() if r["pseudo_study_uid"]}
    studies = jobs.assign_study_pseudonyms(spark, sf001).collect()
    assert studies
    for r in studies:
        before = ledger[r["image_id"]]["pseudo_study_uid"]
        assert r["reused"] == (before is not None)
        if before is not None:
            assert r["pseudo_study_uid"] == before
        else:
            assert r["pseudo_study_uid"].startswith("2.25.") and r["pseudo_study_uid"] not in held
    patients = jobs.assign_patient_pseudonyms(spark, sf001).collect()
    for r in patients:
        before = ledger[r["image_id"]]["pseudo_patient_id"]
        assert r["from_ledger"] == (before is not None)
        if before is not None:
            assert r["pseudo_patient_id"] == before
