"""Pixel masking against a NumPy brute force, on frames built here."""

from __future__ import annotations

import numpy as np

from cohortspark.operators import pixels

ELEMENTS = "array<struct<path:string,ancestors:array<string>,tag:string,vr:string,vals:array<string>,bytes:binary>>"


def region(k, x0, y0, x1, y1):
    out = []
    for tag, v in zip(["00186018", "0018601A", "0018601C", "0018601E"], [x0, y0, x1, y1]):
        out.append((f"00186011[{k}].{tag}", ["00186011"], tag, "UL", [str(v)], None))
    return out


def test_banner_outside_regions_is_zeroed(spark):
    rows_, cols = 32, 24
    frame = np.arange(rows_ * cols, dtype="<u2").reshape(rows_, cols) % 200 + 1
    header = [("00186011", [], "00186011", "SQ", ["2"], None)] + region(1, 2, 20, 10, 30) + region(2, 15, 22, 20, 25)
    heads = spark.createDataFrame(
        [("a", "1.2.840.10008.1.2.1", header), ("b", "1.2.840.10008.1.2.4.50", header),
         ("c", "1.2.840.10008.1.2", [])],
        f"sop_uid string, transfer_syntax string, elements {ELEMENTS}",
    )
    pix = spark.createDataFrame(
        [("a", rows_, cols, 1, 1, 16, 0, frame.tobytes()),
         ("b", rows_, cols, 1, 1, 16, 0, frame.tobytes()),
         ("c", rows_, cols, 1, 1, 16, 0, frame.tobytes()[:-2])],
        "sop_uid string, n_rows int, n_cols int, n_frames int, samples int, bits int, planar int, pixel_data binary",
    )
    got = {r["sop_uid"]: r for r in pixels.mask_pixels(pix, heads).collect()}
    keep = np.zeros_like(frame, dtype=bool)
    keep[20:30, 2:10] = True
    keep[22:25, 15:20] = True
    want = np.where(keep, frame, 0)
    out = np.frombuffer(got["a"]["pixel_data"], dtype="<u2").reshape(rows_, cols)
    assert (out == want).all()
    assert (out[:20] == 0).all()
    assert got["a"]["masked_sum"] == int(want.sum())
    assert got["b"]["status"] == "rejected" and got["b"]["pixel_data"] is None
    assert got["c"]["status"] == "rejected"


def test_regions_need_all_four_corners(spark):
    header = [("00186011", [], "00186011", "SQ", ["2"], None)] + region(1, 1, 2, 3, 4) + region(2, 1, 2, 3, 4)[:3]
    df = spark.createDataFrame([("a", header)], f"sop_uid string, elements {ELEMENTS}")
    got = [tuple(r) for r in pixels.pixel_regions(df).collect()]
    assert got == [("a", 1, 1, 2, 3, 4)]
