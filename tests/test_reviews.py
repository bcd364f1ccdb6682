"""References between released images, judged from the released list and the source headers alone."""

from __future__ import annotations

from cohortspark import jobs
from cohortspark.plans.deidentify import RELEASED
from cohortspark.sources.tables import Tables


def test_references_lead_where_their_targets_went(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.project_name, r.sop_uid, r.path): r.outcome for r in jobs.check_references(spark, sf001).collect()}

    status = jobs.deidentify_studies(spark, sf001).where(f"status = '{RELEASED}'")
    released = {(r.project_name, r.sop_uid) for r in status.select("project_name", "sop_uid").collect()}
    stored, studies = set(), set()
    for r in t.dicom_instances.select("sop_uid", "study_uid").distinct().collect():
        stored.add(r.sop_uid)
        studies.add(r.study_uid)
    targets = {
        (r.sop_uid, e.path): e.vals[0]
        for r in jobs._cached(t).select("sop_uid", "elements").collect()
        for e in r.elements
        if e.tag == "00081155" and e.vals
    }
    want = {}
    for r in jobs.enforce_allowlist(spark, sf001).where("tag = '00081155'").collect():
        target = targets.get((r.sop_uid, r.path))
        if (r.project_name, r.sop_uid) in released and target is not None and target not in studies:
            want[r.project_name, r.sop_uid, r.path] = (
                "resolved" if (r.project_name, target) in released else "withheld" if target in stored else "unknown"
            )
    assert want and got == want
