"""De-identification rules per project and manufacturer.

``tag_rules`` lists, per project and in file order (``precedence``), rules ``{tag, op}``: base rules
(``manufacturer_regex`` null) and overrides that apply when their regex is found in the instance's
manufacturer, ignoring case. For each project and manufacturer the candidates are the base rules and
every matching override; per tag the latest candidate wins. A missing manufacturer takes base rules
only. The merge runs once per distinct manufacturer, not per instance, and the result is a small
``MapType(tag, op)`` per ``(project, manufacturer)`` that joins back to the instances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.dicom import tag_hex
from cohortspark.plans.outputs import JobOutputs
from cohortspark.workspace import new_run_dir

KNOWN_OPS = ("keep", "replace", "replace_UID", "secure-hash", "delete")

class UnknownOperationError(ValueError):
    """A rule names an operation that is neither built in nor supplied by the caller."""


def rule_table(tag_rules: DataFrame, extra_ops: tuple[str, ...] = ()) -> DataFrame:
    """Rules with ``tag`` as eight upper-case hex digits; fails on an unknown operation."""
    known = list(KNOWN_OPS) + list(extra_ops)
    bad = tag_rules.where(~F.col("op").isin(known)).select("op").distinct().limit(5).collect()
    if bad:
        raise UnknownOperationError(
            f"unknown de-identification operation(s): {', '.join(sorted(r['op'] for r in bad))}"
        )
    return tag_rules.select(
        "project_name",
        "precedence",
        "manufacturer_regex",
        tag_hex("tag_group", "tag_element").alias("tag"),
        "op",
    )


def merge_tag_rules(rules: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Effective op per ``(project_name, manufacturer, tag)`` for the given distinct manufacturers
    (a null manufacturer included when present)."""
    per_project = rules.groupBy("project_name").agg(
            F.collect_list(F.struct("precedence", "manufacturer_regex", "tag", "op")).alias("_rules")
        )
    combos = manufacturers.select("manufacturer").distinct().crossJoin(per_project)
    applies = F.filter(
        "_rules",
        lambda r: r["manufacturer_regex"].isNull()
        | F.coalesce(
            F.regexp_like(F.col("manufacturer"), F.concat(F.lit("(?iu)"), r["manufacturer_regex"])),
            F.lit(False),
        ),
    )
    return (
        combos.select("project_name", "manufacturer", F.explode(applies).alias("r"))
        .groupBy("project_name", "manufacturer", F.col("r.tag").alias("tag"))
        .agg(F.max_by("r.op", "r.precedence").alias("op"))
    )


def rule_maps(merged: DataFrame) -> DataFrame:
    """One ``MapType(tag, op)`` per ``(project_name, manufacturer)``."""
    return merged.groupBy("project_name", "manufacturer").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "op"))).alias("_rules")
    )


def attach_rules(
    instances: DataFrame, rules: DataFrame, manufacturers: DataFrame | None = None
) -> DataFrame:
    """Give each ``(project_name, instance)`` row its effective rule map as ``_rules``.

    ``manufacturers`` (default: those of ``instances``) must cover the instances' manufacturers;
    passing a cheaper superset avoids computing ``instances`` twice. Instances with a manufacturer no
    rule set covers (or a project without rules) get an empty map, under which every element counts
    as unlisted and is removed.
    """
    source = instances if manufacturers is None else manufacturers
    maps = rule_maps(merge_tag_rules(rules, source.select("manufacturer"))).withColumnsRenamed(
        {"project_name": "_rp", "manufacturer": "_rm"}
    )
    # Read back from storage the maps have a known size. While they are small, Spark sends them to the
    # headers instead of moving the headers.
    spark = instances.sparkSession
    maps = JobOutputs(spark, new_run_dir(spark, "rules")).stage("rule_maps", maps.coalesce(1))
    j = instances.join(
        maps,
        (F.col("project_name") == F.col("_rp")) & F.col("manufacturer").eqNullSafe(F.col("_rm")),
        "left",
    ).drop("_rp", "_rm")
    return j.withColumn(
        "_rules", F.coalesce("_rules", F.create_map().cast("map<string,string>"))
    )


# Reference SQL (DuckDB) for the merged rules, manufacturers of the catalog plus none.
MERGE_TAG_RULES_SQL = """
WITH m AS (
  SELECT DISTINCT manufacturer FROM dicom_instances WHERE manufacturer IS NOT NULL
  UNION ALL SELECT NULL),
r AS (
  SELECT project_name, precedence, manufacturer_regex,
         printf('%04X%04X', tag_group, tag_element) AS tag, op
  FROM tag_rules)
SELECT r.project_name, m.manufacturer, r.tag, arg_max(r.op, r.precedence) AS op
FROM m JOIN r
  ON r.manufacturer_regex IS NULL
  OR (m.manufacturer IS NOT NULL AND regexp_matches(m.manufacturer, '(?i)' || r.manufacturer_regex))
GROUP BY r.project_name, m.manufacturer, r.tag
"""
