"""Header de-identification: the allow-list and the per-element operations.

Input rows are ``(project_name, instance columns, elements, _rules)``, ``_rules`` being the effective
``MapType(tag, op)`` of the project and the instance's manufacturer (see ``tagrules``).

* Allow-list: an element survives when its own tag and every enclosing sequence tag have an
  operation other than ``delete``; unlisted tags count as ``delete``. A removed sequence takes its
  children; a kept sequence does not protect unlisted children, and stays even when emptied.
* Operations: ``keep``; ``replace`` (a dummy that suits the VR; a sequence keeps its item count and
  its children, and kept leaves under a replaced sequence are replaced too); ``replace_UID`` (a new
  ``2.25`` UID derived by keyed hash, so equal sources give equal UIDs everywhere and references
  still resolve; on another VR it acts as ``replace``); ``secure-hash`` (keyed hash of each value,
  allowed on VR ``LO`` only, any other VR skips the whole instance); ``delete``.

The allow-list, the operation choice and the dummies are higher-order array functions evaluated in
the JVM, row by row, with no shuffle. Hashes run in an Arrow-batched UDF that gets one row per header
with only the values to hash, before headers become one row per element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.hashing import DIGEST, UID, HashSecrets, hash_lists
from cohortspark.operators.catalog import CACHED_INSTANCES_SQL
from cohortspark.operators.tagrules import MERGE_TAG_RULES_SQL

# Value representations and the dummy a replaced value gets.
TEXT_VRS = ["AE", "AS", "CS", "LO", "LT", "PN", "SH", "ST", "UC", "UT"]
NUMBER_VRS = ["IS", "DS", "US", "UL", "SS", "SL", "FL", "FD"]
TEXT_DUMMY = "ANONYMIZED"
DATE_DUMMY = "00010101"
TIME_DUMMY = "000000"
DATETIME_DUMMY = "00010101000000"
NUMBER_DUMMY = "0"
HASHABLE_VR = "LO"

CustomActions = dict[str, Callable[[Column], Column]]


def op_of(rules: Column, tag: Column) -> Column:
    """Effective operation of a tag; unlisted tags are ``delete``."""
    return F.coalesce(F.try_element_at(rules, tag), F.lit("delete"))


def survivors(elements: Column, rules: Column) -> Column:
    """Elements whose own tag and every enclosing sequence tag are listed and not ``delete``."""
    return F.filter(
        elements,
        lambda e: F.forall(F.array_append(e["ancestors"], e["tag"]), lambda t: op_of(rules, t) != "delete"),
    )


def dummy_values(vr: Column, vals: Column) -> Column:
    """The replacement values for a VR; a sequence keeps its item count."""
    return (
        F.when(vr.isin(TEXT_VRS), F.array(F.lit(TEXT_DUMMY)))
        .when(vr == "DA", F.array(F.lit(DATE_DUMMY)))
        .when(vr == "TM", F.array(F.lit(TIME_DUMMY)))
        .when(vr == "DT", F.array(F.lit(DATETIME_DUMMY)))
        .when(vr.isin(NUMBER_VRS), F.array(F.lit(NUMBER_DUMMY)))
        .when(vr == "SQ", vals)
        .otherwise(F.array().cast("array<string>"))
    )


def annotate(elements: Column, rules: Column) -> Column:
    """Surviving elements with ``op`` (the effective rule) and ``act`` (what is done to them)."""

    def one(e: Column) -> Column:
        op = op_of(rules, e["tag"])
        under_replaced = F.exists(e["ancestors"], lambda a: op_of(rules, a) == "replace")
        act = (
            F.when((op == "keep") & under_replaced, F.lit("replace"))
            .when((op == "replace_UID") & (e["vr"] != "UI"), F.lit("replace"))
            .otherwise(op)
        )
        return F.struct(
            e["path"].alias("path"),
            e["ancestors"].alias("ancestors"),
            e["tag"].alias("tag"),
            e["vr"].alias("vr"),
            e["vals"].alias("vals"),
            e["bytes"].alias("bytes"),
            op.alias("op"),
            act.alias("act"),
        )

    return F.transform(survivors(elements, rules), one)


def hash_skip(annotated: Column) -> Column:
    """An instance is skipped when a ``secure-hash`` element has a VR other than ``LO``."""
    return F.exists(annotated, lambda e: (e["op"] == "secure-hash") & (e["vr"] != HASHABLE_VR))


def with_annotations(df: DataFrame) -> DataFrame:
    """Add ``_surv`` (annotated survivors) and ``_hash_skip`` to rows carrying ``_rules``."""
    return df.withColumn("_surv", annotate(F.col("elements"), F.col("_rules"))).withColumn(
        "_hash_skip", hash_skip(F.col("_surv"))
    )


def element_rows(annotated: DataFrame, keep: list[str], more: list[str] | None = None) -> DataFrame:
    """One row per surviving element: ``keep`` columns plus the element's fields, and those named in
    ``more``."""
    return annotated.select(*keep, "_hash_skip", F.explode("_surv").alias("e")).select(
        *keep,
        F.col("_hash_skip").alias("skipped"),
        "e.path",
        "e.ancestors",
        "e.tag",
        "e.vr",
        F.col("e.vals").alias("source_vals"),
        F.col("e.bytes").alias("source_bytes"),
        "e.op",
        "e.act",
        *[f"e.{c}" for c in more or []],
    )


def apply_actions(
    annotated: DataFrame, keep: list[str], secrets: HashSecrets, custom: CustomActions | None = None
) -> DataFrame:
    """One row per surviving element with its new ``vals``, ``bytes`` and ``new_uid``, for annotated
    headers that carry their project's ``salt``.

    Binary values go on only where the operation is to keep them.

    ``replace_UID`` on VR UI gives null ``vals`` and the new UID of the first value; ``secure-hash``
    hashes every value (null when the instance is skipped); custom operations apply the caller's
    function to the values.
    """
    wanted = F.transform(
        "_surv",
        lambda e: F.when(
            e["act"] == "replace_UID", F.array(F.lit(UID), F.try_element_at(e["vals"], F.lit(1)))
        ).when((e["act"] == "secure-hash") & ~F.col("_hash_skip"), F.concat(F.array(F.lit(DIGEST)), e["vals"])),
    )
    hashed = F.zip_with(
        "_surv", hash_lists(wanted, F.col("salt"), secrets), lambda e, new: e.withField("_hashed", new)
    )
    rows = element_rows(annotated.withColumn("_surv", hashed), keep, ["_hashed"])
    act, vals = F.col("act"), F.col("source_vals")
    out = rows.withColumn("new_uid", F.when(act == "replace_UID", F.try_element_at("_hashed", F.lit(1))))
    new_vals = (
        F.when(act == "keep", vals)
        .when(act == "replace", dummy_values(F.col("vr"), vals))
        .when(act == "secure-hash", F.col("_hashed"))
    )
    for name, fn in (custom or {}).items():
        new_vals = new_vals.when(act == name, fn(vals))
    new_bytes = F.when(act == "keep", F.col("source_bytes"))
    return out.withColumns({"vals": new_vals, "bytes": new_bytes}).drop("_hashed", "source_bytes")


def released_value_texts(vals: Column, new_uid: Column) -> Column:
    """Every value a released element carries: its new values, or its new UID."""
    return F.when(new_uid.isNotNull(), F.array(new_uid)).otherwise(
        F.coalesce(vals, F.array().cast("array<string>"))
    )


def after_nonblank(e: Column, skipped: Column) -> Column:
    """Whether an annotated element still has a non-blank value after its operation.

    Mirrors ``apply_actions`` without computing hashes: a hash or a derived UID is non-blank exactly
    when its input value is non-null.
    """
    source_nonblank = F.exists(e["vals"], lambda v: F.coalesce(F.trim(v), F.lit("")) != "")
    has_value = F.exists(e["vals"], lambda v: v.isNotNull())
    dummy_nonblank = e["vr"].isin(TEXT_VRS + NUMBER_VRS + ["DA", "TM", "DT"]) | (
        (e["vr"] == "SQ") & source_nonblank
    )
    return (
        F.when(e["act"] == "keep", source_nonblank)
        .when(e["act"] == "replace", dummy_nonblank)
        .when(e["act"] == "replace_UID", F.try_element_at(e["vals"], F.lit(1)).isNotNull())
        .when(e["act"] == "secure-hash", ~skipped & has_value)
        .otherwise(source_nonblank)
    )


def _element_rules_sql(projects_sql: str) -> str:
    """DuckDB SQL: one row per (project, cached instance, element) with the element's own op,
    whether it survives the allow-list, and whether an enclosing sequence is replaced."""
    return f"""
WITH c AS ({CACHED_INSTANCES_SQL}),
m AS ({MERGE_TAG_RULES_SQL}),
pr AS ({projects_sql}),
e AS (SELECT pr.project_name, c.sop_uid, c.manufacturer, unnest(c.elements) AS el
      FROM c CROSS JOIN pr),
x AS (SELECT project_name, sop_uid, manufacturer, el.path AS path, el.tag AS tag, el.vr AS vr,
             el.vals AS vals, len(el.ancestors) AS depth,
             unnest(list_append(el.ancestors, el.tag)) AS t,
             generate_subscripts(list_append(el.ancestors, el.tag), 1) AS i
      FROM e)
SELECT x.project_name, x.sop_uid, x.path, x.tag, x.vr, x.vals,
       bool_and(coalesce(m.op, 'delete') <> 'delete') AS survives,
       bool_or(x.i <= x.depth AND m.op = 'replace') AS under_replaced,
       max(CASE WHEN x.i = x.depth + 1 THEN m.op END) AS op
FROM x LEFT JOIN m ON m.project_name = x.project_name
  AND m.manufacturer IS NOT DISTINCT FROM x.manufacturer AND m.tag = x.t
GROUP BY ALL
"""


_TAG_RULE_PROJECTS = "SELECT DISTINCT project_name FROM tag_rules"

# Reference SQL (DuckDB): allow-list survivors under every project of the rules.
ENFORCE_ALLOWLIST_SQL = f"""
SELECT project_name, sop_uid, path, tag, vr FROM ({_element_rules_sql(_TAG_RULE_PROJECTS)}) s
WHERE survives
"""

_TEXT_LIST = ", ".join(f"'{v}'" for v in TEXT_VRS)
_NUMBER_LIST = ", ".join(f"'{v}'" for v in NUMBER_VRS)

# Reference SQL (DuckDB): replaced elements and their dummy values.
REPLACE_VALUES_SQL = f"""
SELECT project_name, sop_uid, path, vr,
       CASE WHEN vr IN ({_TEXT_LIST}) THEN ['{TEXT_DUMMY}']
            WHEN vr = 'DA' THEN ['{DATE_DUMMY}']
            WHEN vr = 'TM' THEN ['{TIME_DUMMY}']
            WHEN vr = 'DT' THEN ['{DATETIME_DUMMY}']
            WHEN vr IN ({_NUMBER_LIST}) THEN ['{NUMBER_DUMMY}']
            WHEN vr = 'SQ' THEN vals
            ELSE []::VARCHAR[] END AS vals
FROM ({_element_rules_sql(_TAG_RULE_PROJECTS)}) s
WHERE survives AND (op = 'replace' OR (op = 'keep' AND under_replaced)
                    OR (op = 'replace_UID' AND vr <> 'UI'))
"""
