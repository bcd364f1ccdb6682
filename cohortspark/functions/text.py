"""String column functions: white space, blanks, slugs and backslash lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s under (?U) is Unicode White_Space, which covers tabs, newlines and no-break spaces;
# plain ``trim`` only strips ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim all Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(trim_ws(c), F.lit("")) == ""


def non_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


# Common Latin accented letters and their base letters, in matching order.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿŠšŽžŁłŒœ"
BASE_LETTERS = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyySsZzLlOo"
# Letters that expand to two base letters.
LIGATURES = [("ß", "ss"), ("Æ", "AE"), ("æ", "ae")]


def slugify(c: Column | str) -> Column:
    """Folder-safe slug: accents folded, lower case, runs of other characters become one hyphen,
    leading and trailing hyphens removed. ``Really great cool project`` gives
    ``really-great-cool-project``."""
    out = F.translate(_col(c), ACCENTED, BASE_LETTERS)
    for letter, base in LIGATURES:
        out = F.replace(out, F.lit(letter), F.lit(base))
    out = F.regexp_replace(F.lower(out), r"[^a-z0-9]+", "-")
    return F.regexp_replace(out, r"^-+|-+$", "")


def slugify_text(value: str) -> str:
    """The same slug for a driver-side string, used to name folders."""
    import re

    table = str.maketrans(ACCENTED, BASE_LETTERS)
    out = value.translate(table)
    for letter, base in LIGATURES:
        out = out.replace(letter, base)
    out = re.sub(r"[^a-z0-9]+", "-", out.lower())
    return out.strip("-")


def split_series(c: Column | str) -> Column:
    """Split a backslash-joined list, pieces unchanged; ``""`` gives an empty array."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, r"\\"))


def series_list(c: Column | str) -> Column:
    """Requested series: backslash pieces trimmed, empty pieces dropped; blank gives ``[]``."""
    pieces = F.split(F.coalesce(_col(c), F.lit("")), r"\\")
    return F.filter(F.transform(pieces, lambda p: trim_ws(p)), lambda p: p != "")


# The white space trimmed by ``trim_ws``, as a DuckDB (RE2) character class for reference SQL.
_SQL_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_trim(expr: str) -> str:
    """DuckDB SQL trimming Unicode white space from ``expr``, as ``trim_ws`` does."""
    return "regexp_replace(" + expr + ", '^" + _SQL_WS + "+|" + _SQL_WS + "+$', '', 'g')"


# Reference SQL (DuckDB): the series lists of every distinct series text.
SPLIT_SERIES_SQL = """
SELECT value, CASE WHEN value = '' THEN []::VARCHAR[] ELSE string_split(value, '\\') END AS series
FROM (SELECT series_uid AS value FROM study_requests UNION SELECT series_uid FROM cohort_lines)
WHERE value IS NOT NULL
"""

# Reference SQL (DuckDB): slugs of project names and extract times.
SLUGIFY_SQL = """
SELECT value, regexp_replace(regexp_replace(lower(strip_accents(value)), '[^a-z0-9]+', '-', 'g'),
                             '^-+|-+$', '', 'g') AS slug
FROM (SELECT project_name AS value FROM cohort_lines
      UNION SELECT cdm_source_name FROM extract_summary
      UNION SELECT datetime FROM extract_summary)
WHERE value IS NOT NULL
"""
