"""Column functions over a decoded DICOM header.

A header is ``elements ARRAY<STRUCT<path, ancestors, tag, vr, vals, bytes>>`` in tag order. ``tag`` is
eight upper-case hex digits; ``path`` adds item indexes (``00081140[2].00081155``); ``ancestors`` lists
the enclosing sequence tags, so every rule about nesting becomes a flat predicate on one element.
Everything here stays in the JVM as higher-order array functions: no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-known tags used by the jobs.
PATIENT_NAME = "00100010"
PATIENT_ID = "00100020"
ACCESSION = "00080050"
STUDY_UID = "0020000D"
SERIES_UID = "0020000E"
SOP_UID = "00080018"
PIXEL_DATA = "7FE00010"
US_REGIONS = "00186011"
# Region corner tags inside an ultrasound region item: min X, min Y, max X, max Y.
REGION_X0, REGION_Y0, REGION_X1, REGION_Y1 = "00186018", "0018601A", "0018601C", "0018601E"

# Transfer syntaxes whose pixel data is stored uncompressed (implicit and explicit VR little endian).
UNCOMPRESSED_SYNTAXES = ["1.2.840.10008.1.2", "1.2.840.10008.1.2.1"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_top(e: Column) -> Column:
    return F.size(e["ancestors"]) == 0


def top_elements(elements: Column | str) -> Column:
    return F.filter(_col(elements), is_top)


def top_subset(elements: Column | str, tags: list[str]) -> Column:
    """The top-level elements with one of ``tags``: one pass over the header, so that several
    lookups afterwards scan a handful of elements instead of the whole header each time."""
    return F.filter(_col(elements), lambda e: is_top(e) & e["tag"].isin(tags))


def top_element(elements: Column | str, tag: str) -> Column:
    """The top-level element with ``tag`` (null when absent); nested copies are ignored."""
    return F.try_element_at(
        F.filter(_col(elements), lambda e: is_top(e) & (e["tag"] == F.lit(tag))), F.lit(1)
    )


def first_value(elements: Column | str, tag: str) -> Column:
    """First value of a top-level element; null when absent or without values."""
    return F.try_element_at(top_element(elements, tag)["vals"], F.lit(1))


def joined_values(elements: Column | str, tag: str, missing: str = "NA") -> Column:
    """A top-level element's values joined by backslash; ``missing`` when absent or empty."""
    vals = top_element(elements, tag)["vals"]
    return F.when(F.coalesce(F.size(vals), F.lit(0)) > 0, F.array_join(vals, "\\")).otherwise(
        F.lit(missing)
    )


def tag_hex(group: Column | str, element: Column | str) -> Column:
    """``(group, element)`` integers as eight upper-case hex digits, e.g. ``00100020``."""
    return F.upper(
        F.concat(F.lpad(F.hex(_col(group)), 4, "0"), F.lpad(F.hex(_col(element)), 4, "0"))
    )
