"""Spark jobs for imaging research cohorts.

The package builds research cohorts from OMOP extracts or cohort CSV files, keeps a ledger of the
studies each project has requested and released, matches requests to image archives, selects and
de-identifies DICOM headers and pixels under per-project policy, and publishes the tables that link
clinical records to the released pseudonymous studies.

Every operator is a plain function from DataFrames to a DataFrame, so that jobs compose with
``DataFrame.transform`` and Catalyst sees one plan per job. Policy and rules are data: one job serves
every project by joining on ``project_name``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
