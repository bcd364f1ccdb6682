"""A project's run that later runs continue, the fate of every request, and the small rule lookup."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cohortspark import jobs
from cohortspark.operators.tagrules import attach_rules, rule_table
from cohortspark.sources.omop import read_omop_extract
from cohortspark.sources.tables import Tables
from cohortspark.workspace import list_names, new_run_dir


def test_a_second_run_keeps_all_and_exports_nothing_new(spark, sf001):
    work = new_run_dir(spark, "project")
    first = [tuple(r) for r in jobs.extract_omop_project(spark, sf001, work).collect()]
    salts = {tuple(r) for r in spark.read.parquet(work + "/salts").collect()}
    assert any(new for *_, new in first)
    second = [tuple(r) for r in jobs.extract_omop_project(spark, sf001, work).collect()]
    assert Counter(r[:2] for r in second) == Counter(r[:2] for r in first)
    assert not any(new for *_, new in second)
    assert {tuple(r) for r in spark.read.parquet(work + "/salts").collect()} == salts
    extract = read_omop_extract(spark, sf001)
    radiology = f"{work}/exports/{extract.project_slug()}/all_extracts/{extract.extract_slug()}/radiology"
    assert list_names(spark, radiology) == ["IMAGE_LINKER.parquet"]
    assert spark.read.parquet(f"{radiology}/IMAGE_LINKER.parquet").count() == len(second)


def test_jobs_continue_in_their_work_folder(spark, sf0001):
    work = new_run_dir(spark, "lasting")
    salts = {r.project_name: (r.salt, r.new) for r in jobs.ensure_salts(spark, sf0001, work + "/s").collect()}
    assert all(new for _, new in salts.values())
    again = {r.project_name: (r.salt, r.new) for r in jobs.ensure_salts(spark, sf0001, work + "/s").collect()}
    assert again == {p: (salt, False) for p, (salt, _) in salts.items()}

    assert any(r.newly_exported for r in jobs.release_requested_studies(spark, sf0001, work + "/r").collect())
    batches = list_names(spark, work + "/r/fetch/fetch_list")
    assert not any(r.newly_exported for r in jobs.release_requested_studies(spark, sf0001, work + "/r").collect())
    assert list_names(spark, work + "/r/fetch/fetch_list") == batches

    first = sorted(jobs.stream_export_once(spark, sf0001, work + "/e").collect())
    archives = {p: list_names(spark, f"{work}/e/delivery/{p}") for p in list_names(spark, work + "/e/delivery")}
    assert first and sorted(jobs.stream_export_once(spark, sf0001, work + "/e").collect()) == first
    assert {p: list_names(spark, f"{work}/e/delivery/{p}") for p in archives} == archives


def test_every_request_has_the_fate_of_its_instances(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.project_name, r.message_id): (r.fate, r.n_instances) for r in jobs.explain_requests(spark, sf001).collect()}
    projects = {(r.message_id, r.attempt): r.project_name for r in t.study_requests.collect()}
    status = {(r.project_name, r.sop_uid): r.status for r in jobs.deidentify_studies(spark, sf001).collect()}
    policies = {r.project_name for r in t.project_policies.collect()}
    found = {(projects[r.message_id, r.attempt], r.message_id) for r in jobs.resolve_archive(spark, sf001).collect() if r.archive != "not_found"}
    pairs = defaultdict(dict)
    for r in jobs.filter_requested_series(spark, sf001).collect():
        own = pairs[projects[r.message_id, r.attempt], r.message_id]
        own[r.sop_uid] = own.get(r.sop_uid, False) or r.keep
    assert got.keys() == {(p, m) for (m, _), p in projects.items()}
    for key, (fate, n) in got.items():
        kept = [sop for sop, keep in pairs[key].items() if keep]
        ended = Counter(status.get((key[0], sop)) for sop in kept)
        if key[0] not in policies:
            want = "no_policy"
        elif not pairs[key]:
            want = "not_cached" if key in found else "not_found"
        elif not kept:
            want = "series_not_cached"
        else:
            want = "released" if ended["released"] else min(ended, key=lambda s: (-ended[s], s))
        assert (fate, n) == (want, len(kept)), key


def test_headers_are_not_moved_to_their_rules(spark, sf001):
    t = Tables(spark, sf001)
    ruled = attach_rules(t.dicom_instances.crossJoin(t.project_policies.select("project_name")), rule_table(t.tag_rules))
    plan = ruled.select("sop_uid", "elements", F.size("_rules"))._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
