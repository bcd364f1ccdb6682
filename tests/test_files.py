"""Extract layouts, table delivery and file scans, on folders built here."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

import pytest

from cohortspark.plans import export as ex
from cohortspark.sources.omop import read_omop_extract


def tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_extract(spark, root, batched: bool):
    persons = spark.createDataFrame([(1, " 0042 ")], "person_id bigint, PrimaryMrn string")
    procs = spark.createDataFrame([(4.0, 1, "2022-01-01")], "procedure_occurrence_id double, person_id bigint, procedure_date string")
    links = spark.createDataFrame([(4.0, "ACC1", None)], "procedure_occurrence_id double, AccessionNumber string, StudyUid_X string")
    names = (
        {"private/person_links": persons, "private/procedure_occurrence_links": links, "public/omop/procedure_occurrence": procs}
        if batched
        else {"private/PERSON_LINKS.parquet": persons, "private/PROCEDURE_OCCURRENCE_LINKS.parquet": links,
              "public/omop/PROCEDURE_OCCURRENCE.parquet": procs}
    )
    for path, df in names.items():
        df.write.parquet(f"{root}/{path}")
    with open(f"{root}/extract_summary.json", "w") as f:
        json.dump({"datetime": "2023-01-01T00:01:00", "settings": {"cdm_source_name": "Demo Extract"}}, f)


@pytest.mark.parametrize("batched", [True, False])
def test_extract_layouts_read_the_same(spark, batched):
    root = tmp()
    write_extract(spark, root, batched)
    e = read_omop_extract(spark, root)
    assert e.project_slug() == "demo-extract" and e.extract_slug() == "2023-01-01t00-01-00"
    assert e.persons.count() == 1 and e.procedures.count() == 1 and e.links.count() == 1


def test_table_delivery(spark):
    root = tmp()
    write_extract(spark, root, True)
    e = read_omop_extract(spark, root)
    exports, delivery = root + "/exports", root + "/delivery"
    ex.publish_public_extract(e, exports)
    source = ex.extract_dir(exports, "demo-extract", e.extract_slug())
    copied = ex.deliver_tables(spark, source, "ftps", delivery, "demo-extract", e.extract_slug(), root + "/m1")
    names = [r["relative_path"] for r in copied.collect()]
    assert names and all(n.startswith("omop/public/procedure_occurrence/") and n.endswith(".parquet") for n in names)
    for n in names:
        assert os.path.exists(f"{delivery}/demo-extract/{e.extract_slug()}/parquet/{n}")
    zipped = ex.deliver_tables(spark, source, "tre", delivery, "demo-extract", e.extract_slug(), root + "/m2")
    with zipfile.ZipFile(f"{delivery}/demo-extract/{e.extract_slug()}.zip") as z:
        assert sorted(z.namelist()) == sorted(r["relative_path"] for r in zipped.collect())
    assert ex.deliver_tables(spark, source, "none", delivery, "demo-extract", "x", root + "/m3").count() == 0
    for bad in ("dicomweb", "xnat"):
        with pytest.raises(ex.DeliveryError):
            ex.deliver_tables(spark, source, bad, delivery, "demo-extract", "x", root + "/m4")
    empty = tmp()
    with pytest.raises(ex.DeliveryError):
        ex.deliver_tables(spark, empty, "ftps", delivery, "demo-extract", "x", root + "/m5")
    assert ex.latest_extract(spark, exports, "demo-extract") == e.extract_slug()


def test_salts_are_stored_once_and_reused(spark):
    from cohortspark.operators.salts import ensure_salts

    store = tmp() + "/salts"
    projects = spark.createDataFrame([("a",), ("b",), ("a",)], "project_name string")
    first = {r["project_name"]: (r["salt"], r["new"]) for r in ensure_salts(projects, store, 16).collect()}
    more = spark.createDataFrame([("a",), ("c",)], "project_name string")
    second = {r["project_name"]: (r["salt"], r["new"]) for r in ensure_salts(more, store, 16).collect()}
    assert all(new for _, new in first.values())
    assert second["a"] == (first["a"][0], False)
    assert second["c"][1] is True and len(second["c"][0]) == 16
    assert spark.read.parquet(store).count() == 3


def test_audit_log_round_trips_through_csv(spark, sf0001):
    from cohortspark import jobs

    audit = jobs.audit_headers(spark, sf0001)
    runs = [d for d in os.listdir(spark.conf.get("spark.checkpoint.dir") + "/cohortspark") if d.startswith("audit_headers-")]
    newest = max(runs, key=lambda d: os.path.getmtime(spark.conf.get("spark.checkpoint.dir") + "/cohortspark/" + d))
    log = spark.read.options(header="true", multiLine="true", nullValue="\\N").csv(
        spark.conf.get("spark.checkpoint.dir") + f"/cohortspark/{newest}/audit_log"
    )
    def rows(df):
        return sorted(tuple(r) for r in df.select(*audit.columns).collect())

    assert rows(log) == rows(audit)


def test_cohort_csv_is_read_as_text(spark):
    from cohortspark.operators.cohort import read_cohort_rows
    from cohortspark.sources.cohort_csv import read_cohort_cells

    root = tmp()
    # Made-up cohort lines for the test: padded cells, a blank UID, a literal NA and a bad date.
    with open(f"{root}/cohort.csv", "w") as f:
        f.write(
            "procedure_id,mrn,accession_number,project_name,extract_generated_timestamp,study_date,"
            "study_uid,participant_id\n"
            "1, 0007 ,ACC1 ,Proj,2023-01-01T00:01:00Z,2022-01-01,,NA\n"
            "2,0008,ACC2,Proj,2023-01-01T00:01:00Z,2022-02-31,1.2.3,\n"
        )
    cells = read_cohort_cells(spark, f"{root}/cohort.csv")
    assert all(t == "string" for _, t in cells.dtypes)
    rows, rejects = read_cohort_rows(cells)
    got = rows.collect()
    assert len(got) == 1 and rejects.count() == 1
    assert got[0]["mrn"] == "0007" and got[0]["study_uid"] == "" and got[0]["series_uid"] == ""
    assert got[0]["pseudo_patient_id"] == "NA"


def test_command_line_runner_lists_and_runs_jobs(spark, sf0001):
    from cohortspark.__main__ import available, main

    names = available()
    assert "deidentify_studies" in names and "read_ledger" in names and len(names) == 88
    assert main(["no_such_job", "x", "y"]) == 2
    out = tmp() + "/ledger"
    assert main(["read_ledger", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/images.parquet").count()
