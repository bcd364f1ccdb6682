"""The de-identification job: requested cached instances in, releasable instances out.

Steps, all set-wise over every project at once:

1. Current cache rows (latest per SOP UID), and a slim copy of their selection columns.
2. Classification (requested series, series size, manufacturer, description or number, modality)
   on the slim copy, so header arrays never travel through those joins.
3. Kept pairs meet their headers once (a join on ``sop_uid``), get the effective rule map of their
   project and manufacturer, and are annotated in-row: survivors, operations, hash skip, identity.
4. Pixel masking for ultrasound under masking policies; a rejected frame fails its whole study.
5. Ledger resolution per study, then pseudonyms, then one status per pair.

A skip drops one instance; any other failure drops the whole study for that project.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import dicom
from cohortspark.functions.hashing import HashSecrets, derived_uid
from cohortspark.operators import deid, pixels, pseudonyms, quality, selection, tagrules
from cohortspark.operators.catalog import cached_instances
from cohortspark.operators.frames import likely_rows, spread_join
from cohortspark.operators.ledger import read_ledger
from cohortspark.workspace import small_batches

# Statuses of a classified instance besides its selection reason.
HASH_SKIP = "skipped: secure-hash on wrong VR"
STUDY_FAILED = "study failed"
RELEASED = "released"

SELECTION_COLUMNS = [
    "sop_uid",
    "store",
    "mrn",
    "accession_number",
    "study_uid",
    "series_uid",
    "manufacturer",
    "series_description",
    "series_number",
    "modality",
]


def act_on_headers(
    instances: DataFrame,
    tag_rules: DataFrame,
    salts: DataFrame,
    secrets: HashSecrets,
    custom: deid.CustomActions | None = None,
) -> DataFrame:
    """Surviving header elements of every instance under every project of ``tag_rules``, after their
    operations. ``custom`` names operations that the rules may use beside the built-in ones; any other
    operation is an error."""
    pairs = instances.crossJoin(tag_rules.select("project_name").distinct())
    ruled = tagrules.attach_rules(pairs, tagrules.rule_table(tag_rules, tuple(custom or {})), instances)
    annotated = deid.with_annotations(ruled).join(salts, "project_name")
    return deid.apply_actions(annotated, ["project_name", "sop_uid"], secrets, custom)


class Deidentification:
    """Lazily built DataFrames of one de-identification run."""

    def __init__(
        self,
        requests: DataFrame,
        instances: DataFrame,
        pixel_frames: DataFrame,
        policies: DataFrame,
        tag_rules: DataFrame,
        images: DataFrame,
        extracts: DataFrame,
        salts: DataFrame,
        secrets: HashSecrets,
        custom: deid.CustomActions | None = None,
        stage=None,
    ):
        """``stage(name, df)``, when given, materialises intermediates that several outputs reuse
        (for example ``JobOutputs.stage``); without it every output recomputes its lineage."""
        self.requests = requests
        self.instances = instances
        self.pixel_frames = pixel_frames
        self.policies = policies
        self.tag_rules = tag_rules
        self.images = images
        self.extracts = extracts
        self.salts = salts
        self.secrets = secrets
        self.custom = custom or {}
        self._stage = stage or (lambda name, df: df)

    # -- selection

    @cached_property
    def cached(self) -> DataFrame:
        """The current cache catalog without headers: what selection and later steps look up."""
        slim = cached_instances(self.instances).select(*SELECTION_COLUMNS, "sop_class_uid", "transfer_syntax")
        return self._stage("cached", slim)

    @cached_property
    def classification(self) -> tuple[DataFrame, DataFrame]:
        slim = self.cached.select(*SELECTION_COLUMNS)
        classified, no_policy = selection.classify_instances(
            self.requests, slim, self.policies, self._stage
        )
        return self._stage("classified", classified), no_policy

    @property
    def classified(self) -> DataFrame:
        return self.classification[0].select(
            "project_name", "sop_uid", "study_uid", "series_uid", "modality", "reason", "kept"
        )

    @property
    def no_policy(self) -> DataFrame:
        return self.classification[1]

    # -- headers

    @cached_property
    def rules(self) -> DataFrame:
        return tagrules.rule_table(self.tag_rules, tuple(self.custom))

    @cached_property
    def kept_headers(self) -> DataFrame:
        """Full cache rows of the kept pairs. The current-row choice is partitioned by ``sop_uid``,
        which both joins reuse, so the headers cross the network once; those of most other instances stay
        where they are."""
        kept = self.classified.where("kept").select("project_name", "sop_uid")
        wanted = likely_rows(self.instances, kept, "sop_uid")
        wanted = wanted.join(kept.select("sop_uid").distinct(), "sop_uid", "left_semi")
        return cached_instances(wanted).join(kept, "sop_uid")

    @cached_property
    def annotated(self) -> DataFrame:
        """Kept instances with ``_surv``, ``_hash_skip`` and the header identity columns."""
        with_rules = tagrules.attach_rules(
            self.kept_headers, self.rules, self.cached.select("manufacturer")
        )
        annotated = deid.with_annotations(with_rules).withColumns(
            {
                "_h_study": dicom.first_value("elements", dicom.STUDY_UID),
                "_h_mrn": dicom.first_value("elements", dicom.PATIENT_ID),
                "_h_acc": dicom.first_value("elements", dicom.ACCESSION),
                "_patient_id": dicom.first_value("elements", dicom.PATIENT_ID),
            }
        )
        return self._stage("annotated", annotated)

    # -- pixels

    @cached_property
    def masked_pixels(self) -> DataFrame:
        """Masked or rejected ultrasound frames of kept instances under masking policies."""
        masking = self.policies.where(F.col("mask_pixels")).select("project_name")
        headers = (
            self.annotated.join(masking, "project_name", "left_semi")
            .where(F.col("modality") == "US")
            .select("sop_uid", "transfer_syntax", "elements")
            .dropDuplicates(["sop_uid"])
        )
        frames = likely_rows(self.pixel_frames, headers, "sop_uid")
        with small_batches(headers.sparkSession):
            return self._stage("masked_pixels", pixels.mask_pixels(frames, headers))

    @cached_property
    def failed_studies(self) -> DataFrame:
        masking = self.policies.where(F.col("mask_pixels")).select("project_name")
        rejected = self.masked_pixels.where(F.col("status") == "rejected").select("sop_uid")
        return (
            self.annotated.join(masking, "project_name", "left_semi")
            .join(rejected, "sop_uid", "left_semi")
            .select("project_name", "study_uid")
            .distinct()
            .withColumn("_failed", F.lit(True))
        )

    # -- ledger and pseudonyms

    @cached_property
    def ledger(self) -> DataFrame:
        return read_ledger(self.images, self.extracts)

    @cached_property
    def resolved(self) -> DataFrame:
        studies = self.annotated.select(
            "project_name",
            F.col("_h_study").alias("study_uid"),
            F.col("_h_mrn").alias("mrn"),
            F.col("_h_acc").alias("accession_number"),
        ).distinct()
        return self._stage("resolved", pseudonyms.resolve_ledger(studies, self.ledger))

    @cached_property
    def instance_outcomes(self) -> DataFrame:
        """Per kept pair: hash skip, the study's ledger outcome and image id."""
        r = self.resolved.select(
            F.col("project_name").alias("_rp"),
            F.col("study_uid").alias("_rs"),
            F.col("mrn").alias("_rm"),
            F.col("accession_number").alias("_ra"),
            "outcome",
            "image_id",
        )
        a = self.annotated.select(
            "project_name", "sop_uid", "_hash_skip", "_h_study", "_h_mrn", "_h_acc", "_patient_id"
        )
        cond = (
            (F.col("project_name") == F.col("_rp"))
            & F.col("_h_study").eqNullSafe(F.col("_rs"))
            & F.col("_h_mrn").eqNullSafe(F.col("_rm"))
            & F.col("_h_acc").eqNullSafe(F.col("_ra"))
        )
        return a.join(r, cond, "left").select(
            "project_name", "sop_uid", "_hash_skip", "_patient_id", "outcome", "image_id"
        )

    @cached_property
    def study_pseudonyms(self) -> DataFrame:
        return self._stage(
            "study_pseudonyms",
            pseudonyms.assign_study_pseudonyms(self.resolved, self.ledger, self.salts, self.secrets),
        )

    @cached_property
    def patient_pseudonyms(self) -> DataFrame:
        return self._stage(
            "patient_pseudonyms",
            pseudonyms.assign_patient_pseudonyms(
                self.instance_outcomes, self.ledger, self.salts, self.secrets
            ),
        )

    @cached_property
    def next_images(self) -> DataFrame:
        return pseudonyms.ledger_with_pseudonyms(
            self.images, self.study_pseudonyms, self.patient_pseudonyms
        )

    # -- result

    @cached_property
    def status(self) -> DataFrame:
        """One row per classified pair: ``status`` and, for released rows, both pseudonyms."""
        c = self.classified
        o = self.instance_outcomes
        j = spread_join(
            c.join(o, ["project_name", "sop_uid"], "left"),
            self.failed_studies,
            ["project_name", "study_uid"],
            "left",
        )
        status = (
            F.when(~F.col("kept"), F.col("reason"))
            .when(F.col("_hash_skip"), F.lit(HASH_SKIP))
            .when(F.coalesce(F.col("outcome"), F.lit("not_found")) != "ok", F.col("outcome"))
            .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit(STUDY_FAILED))
            .otherwise(F.lit(RELEASED))
        )
        j = j.withColumn("status", F.coalesce(status, F.lit("not_found")))
        s = self.study_pseudonyms.select("image_id", "pseudo_study_uid")
        p = self.patient_pseudonyms.select("image_id", "pseudo_patient_id")
        j = spread_join(j, s.join(p, "image_id", "left"), ["image_id"], "left")
        released = F.col("status") == RELEASED
        return self._stage("status", j.select(
            "project_name",
            "sop_uid",
            "study_uid",
            "status",
            F.when(released, F.col("pseudo_study_uid")).alias("pseudo_study_uid"),
            F.when(released, F.col("pseudo_patient_id")).alias("pseudo_patient_id"),
            F.when(released | (F.col("status") == STUDY_FAILED), F.col("image_id")).alias("image_id"),
        ))

    @cached_property
    def released_elements(self) -> DataFrame:
        """Released headers in long form: one row per surviving element with its new values. The
        top-level study UID and patient id carry the ledger pseudonyms."""
        rel = self.status.where(F.col("status") == RELEASED).select(
            "project_name", "sop_uid", "pseudo_study_uid", "pseudo_patient_id", "image_id"
        )
        rel = rel.join(self.salts, "project_name").withColumn(
            "new_sop_uid", derived_uid(F.col("sop_uid"), F.col("salt"), self.secrets)
        )
        acted = deid.apply_actions(
            self.annotated.join(rel, ["project_name", "sop_uid"]),
            ["project_name", "sop_uid", "study_uid", "pseudo_study_uid", "pseudo_patient_id", "image_id", "new_sop_uid"],
            self.secrets,
            self.custom,
        )
        top = F.size("ancestors") == 0
        is_study = top & (F.col("tag") == dicom.STUDY_UID)
        is_patient = top & (F.col("tag") == dicom.PATIENT_ID)
        return self._stage("released_elements", acted.withColumns(
            {
                "vals": F.when(is_study, F.array("pseudo_study_uid"))
                .when(is_patient, F.array("pseudo_patient_id"))
                .otherwise(F.col("vals")),
                "new_uid": F.when(is_study | is_patient, F.lit(None).cast("string")).otherwise(
                    F.col("new_uid")
                ),
            }
        ))

    @cached_property
    def introduced_issues(self) -> DataFrame:
        return self.annotated.select(
            "project_name",
            "sop_uid",
            "study_uid",
            F.explode(quality.introduced_issue_array(self.annotated)).alias("i"),
        ).select("project_name", "sop_uid", "study_uid", "i.module", "i.tag", "i.kind")
