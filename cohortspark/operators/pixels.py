"""Ultrasound pixel masking: keep only the declared regions of a frame.

Region rectangles come from the top-level ultrasound region sequence (``00186011``): per item, the
first values of min X, min Y, max X and max Y. They must be read before the allow-list removes the
sequence. A pixel at row ``y``, column ``x`` survives when ``x0 <= x < x1`` and ``y0 <= y < y1`` for some
rectangle; everything else becomes 0 in every frame and sample. Compressed or mis-sized pixel data
is rejected, never passed through.

Rectangles are extracted per row with array functions; the masking itself is NumPy in an
Arrow-batched ``mapInPandas``. Pixel rows meet their header row in one join on ``sop_uid``; the header
side is reduced to the few columns masking needs before that shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import dicom

_ITEM = r"^00186011\[([0-9]+)\]\."
_CORNERS = [dicom.REGION_X0, dicom.REGION_Y0, dicom.REGION_X1, dicom.REGION_Y1]


def region_array(elements: Column) -> Column:
    """``ARRAY<STRUCT<item, x0, y0, x1, y1>>`` of complete region items, in item order."""
    children = F.filter(
        elements,
        lambda e: (F.size(e["ancestors"]) == 1)
        & (e["ancestors"][0] == F.lit(dicom.US_REGIONS))
        & e["path"].rlike(_ITEM),
    )
    items = F.array_sort(
        F.array_distinct(
            F.transform(children, lambda e: F.regexp_extract(e["path"], _ITEM, 1).cast("int"))
        )
    )

    def corner(k: Column, tag: str) -> Column:
        hit = F.try_element_at(
            F.filter(
                children,
                lambda e: (e["tag"] == F.lit(tag))
                & (F.regexp_extract(e["path"], _ITEM, 1).cast("int") == k),
            ),
            F.lit(1),
        )
        return F.try_element_at(hit["vals"], F.lit(1)).try_cast("bigint")

    rects = F.transform(
        items,
        lambda k: F.struct(
            k.alias("item"),
            corner(k, _CORNERS[0]).alias("x0"),
            corner(k, _CORNERS[1]).alias("y0"),
            corner(k, _CORNERS[2]).alias("x1"),
            corner(k, _CORNERS[3]).alias("y1"),
        ),
    )
    has_top = F.exists(elements, lambda e: dicom.is_top(e) & (e["tag"] == F.lit(dicom.US_REGIONS)))
    complete = F.filter(
        rects,
        lambda r: r["x0"].isNotNull() & r["y0"].isNotNull() & r["x1"].isNotNull() & r["y1"].isNotNull(),
    )
    return F.when(has_top, complete).otherwise(F.array())


def pixel_regions(instances: DataFrame) -> DataFrame:
    """One row per ``(sop_uid, item)`` rectangle of the instances given (one row per instance)."""
    return instances.select("sop_uid", F.explode(region_array(F.col("elements"))).alias("r")).select(
        "sop_uid", "r.item", "r.x0", "r.y0", "r.x1", "r.y1"
    )


MASK_SCHEMA = "sop_uid string, status string, masked_sum bigint, pixel_data binary"


def _mask_one(data: bytes, rows: int, cols: int, frames: int, samples: int, bits: int, rects) -> tuple:
    dtype = np.dtype("<u2") if bits == 16 else np.dtype("u1") if bits == 8 else None
    if dtype is None:
        return "rejected", None, None
    expected = rows * cols * frames * samples * bits // 8
    if len(data) != expected:
        return "rejected", None, None
    arr = np.frombuffer(data, dtype=dtype).reshape(frames, rows, cols, samples)
    keep = np.zeros((rows, cols), dtype=bool)
    for r in rects if rects is not None else []:
        x0, y0, x1, y1 = (int(r["x0"]), int(r["y0"]), int(r["x1"]), int(r["y1"]))
        keep[max(y0, 0) : max(y1, 0), max(x0, 0) : max(x1, 0)] = True
    out = np.where(keep[None, :, :, None], arr, 0).astype(dtype)
    return "masked", int(out.sum(dtype=np.uint64)), out.tobytes()


def _mask_batches(batches):
    for b in batches:
        status, sums, data = [], [], []
        for row in b.itertuples(index=False):
            if not row.uncompressed:
                s, t, d = "rejected", None, None
            else:
                s, t, d = _mask_one(
                    bytes(row.pixel_data), row.n_rows, row.n_cols, row.n_frames, row.samples,
                    row.bits, row.rects,
                )
            status.append(s)
            sums.append(t)
            data.append(d)
        yield pd.DataFrame(
            {
                "sop_uid": b["sop_uid"],
                "status": status,
                "masked_sum": pd.array(sums, dtype="Int64"),
                "pixel_data": data,
            }
        )


def mask_pixels(pixels: DataFrame, headers: DataFrame) -> DataFrame:
    """Mask pixel frames of the given header rows ``(sop_uid, transfer_syntax, elements)``.

    Returns ``(sop_uid, status, masked_sum, pixel_data)``: status ``masked`` or ``rejected``; a
    rejected frame has null sum and data.
    """
    slim = headers.select(
        "sop_uid",
        F.col("transfer_syntax").isin(dicom.UNCOMPRESSED_SYNTAXES).alias("uncompressed"),
        region_array(F.col("elements")).alias("rects"),
    )
    joined = pixels.join(slim, "sop_uid").select(
        "sop_uid", "n_rows", "n_cols", "n_frames", "samples", "bits", "pixel_data", "uncompressed", "rects"
    )
    return joined.mapInPandas(_mask_batches, MASK_SCHEMA)


# Reference SQL (DuckDB): region rectangles of each instance's newest copy.
PIXEL_REGIONS_SQL = """
WITH n AS (SELECT * FROM dicom_instances
           QUALIFY row_number() OVER (PARTITION BY sop_uid ORDER BY received_at DESC, store) = 1),
e AS (SELECT sop_uid, unnest(list_filter(elements, lambda x: len(x.ancestors) = 1
                                         AND x.ancestors[1] = '00186011'
                                         AND regexp_matches(x.path, '^00186011\\[[0-9]+\\]\\.'))) AS x
      FROM n WHERE len(list_filter(elements, lambda x: len(x.ancestors) = 0 AND x.tag = '00186011')) > 0),
v AS (SELECT sop_uid, CAST(regexp_extract(x.path, '^00186011\\[([0-9]+)\\]\\.', 1) AS INTEGER) AS item,
             x.tag AS tag, TRY_CAST(x.vals[1] AS BIGINT) AS v
      FROM e),
p AS (SELECT sop_uid, item,
             first(v ORDER BY v) FILTER (WHERE tag = '00186018') AS x0,
             first(v ORDER BY v) FILTER (WHERE tag = '0018601A') AS y0,
             first(v ORDER BY v) FILTER (WHERE tag = '0018601C') AS x1,
             first(v ORDER BY v) FILTER (WHERE tag = '0018601E') AS y1
      FROM v GROUP BY 1, 2)
SELECT * FROM p WHERE x0 IS NOT NULL AND y0 IS NOT NULL AND x1 IS NOT NULL AND y1 IS NOT NULL
"""
