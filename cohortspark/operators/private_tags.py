"""Private tags: a marker element in a private block owned by a named creator.

A private group reserves blocks ``xx`` (0x10 to 0xFF) by writing the creator's name in element
``gggg00xx``. The block for a creator is the one whose creator value equals it exactly; otherwise
the lowest free ``xx`` from 0x10 is reserved. A release needs its marker in one fixed block, so any
other block is an error rather than a silent move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def creator_block(elements: Column, group: str, creator: str) -> Column:
    """The block (as an int) holding or receiving ``creator`` in ``group``."""
    creators = F.filter(
        elements,
        lambda e: (F.size(e["ancestors"]) == 0)
        & e["tag"].startswith(group + "00")
        & (F.conv(F.substring(e["tag"], 7, 2), 16, 10).cast("int") >= 16),
    )
    owned = F.filter(
        creators, lambda e: F.try_element_at(e["vals"], F.lit(1)) == F.lit(creator)
    )
    used = F.transform(creators, lambda e: F.conv(F.substring(e["tag"], 7, 2), 16, 10).cast("int"))
    free = F.array_min(F.array_except(F.sequence(F.lit(16), F.lit(255)), used))
    own_block = F.conv(
        F.substring(F.try_element_at(owned, F.lit(1))["tag"], 7, 2), 16, 10
    ).cast("int")
    return F.coalesce(own_block, free)


def add_private_tags(
    instances: DataFrame, group: str, creator: str, offset: str, required_block: str, value: Column
) -> DataFrame:
    """Per instance row: the creator's block, the tag added (``group + block + offset``) and the
    outcome ``added``, or ``error`` with no tag when the block is not ``required_block``.

    The added element ``{tag, vr LO, vals [value]}`` (and its creator element when reserved) is in
    ``elements_out``.
    """
    block_int = creator_block(F.col("elements"), group.upper(), creator)
    block = F.upper(F.lpad(F.hex(block_int), 2, "0"))
    ok = block == F.lit(required_block.upper())
    tag = F.concat(F.lit(group.upper()), block, F.lit(offset.upper()))
    added = F.struct(
        tag.alias("path"),
        F.array().cast("array<string>").alias("ancestors"),
        tag.alias("tag"),
        F.lit("LO").alias("vr"),
        F.array(value).alias("vals"),
        F.lit(None).cast("binary").alias("bytes"),
    )
    creator_tag = F.concat(F.lit(group.upper() + "00"), block)
    creator_el = F.struct(
        creator_tag.alias("path"),
        F.array().cast("array<string>").alias("ancestors"),
        creator_tag.alias("tag"),
        F.lit("LO").alias("vr"),
        F.array(F.lit(creator)).alias("vals"),
        F.lit(None).cast("binary").alias("bytes"),
    )
    has_creator = F.exists("elements", lambda e: (F.size(e["ancestors"]) == 0) & (e["tag"] == creator_tag))
    new_elements = F.when(
        ok,
        F.array_sort(
            F.concat(
                F.col("elements"),
                F.when(has_creator, F.array()).otherwise(F.array(creator_el)),
                F.array(added),
            ),
            lambda a, b: F.when(a["path"] < b["path"], -1).when(a["path"] > b["path"], 1).otherwise(0),
        ),
    ).otherwise(F.col("elements"))
    return instances.withColumns(
        {
            "block": block,
            "added_tag": F.when(ok, tag),
            "outcome": F.when(ok, F.lit("added")).otherwise(F.lit("error")),
            "elements_out": new_elements,
        }
    )


# Reference SQL (DuckDB): the marker block of creator 'DEID RELEASE' in group 0009 per cached
# instance and project; block 10 is required.
ADD_PRIVATE_TAGS_SQL = """
WITH c AS (SELECT * FROM dicom_instances WHERE store = 'cache'
           QUALIFY row_number() OVER (PARTITION BY sop_uid ORDER BY received_at DESC) = 1),
cr AS (SELECT sop_uid,
              list_filter(elements, lambda e: len(e.ancestors) = 0 AND starts_with(e.tag, '000900')
                          AND ('0x' || substr(e.tag, 7, 2))::INTEGER >= 16) AS creators
       FROM c),
b AS (SELECT sop_uid,
             coalesce(
               ('0x' || substr(list_filter(creators, lambda e: e.vals[1] = 'DEID RELEASE')[1].tag, 7, 2))::INTEGER,
               list_min(list_filter(range(16, 256), lambda x: NOT list_contains(
                 list_transform(creators, lambda e: ('0x' || substr(e.tag, 7, 2))::INTEGER), x)))
             ) AS blk
      FROM cr)
SELECT p.project_name, b.sop_uid, printf('%02X', blk) AS block,
       CASE WHEN blk = 16 THEN '0009' || printf('%02X', blk) || '01' END AS added_tag,
       CASE WHEN blk = 16 THEN 'added' ELSE 'error' END AS outcome
FROM b CROSS JOIN project_policies p
"""
