"""Column functions: white space, slugs, series lists, strict times, keyed hashes, request JSON.

The keys, salts and identifiers below are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from cohortspark.functions import hashing, text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_unicode_white_space(spark):
    assert one_col(spark, [" \t a b\n", " x　", None, "   "], text.trim_ws) == [
        "a b", "x", None, "",
    ]


def test_slugify_examples(spark):
    got = one_col(
        spark,
        ["Really great cool project", "2020-06-10T18:00:00", "Chest XR  Triage", "--Café Straße--"],
        text.slugify,
    )
    assert got == ["really-great-cool-project", "2020-06-10t18-00-00", "chest-xr-triage", "cafe-strasse"]
    assert text.slugify_text("Chest XR  Triage") == "chest-xr-triage"


def test_split_series_empty_gives_empty_array(spark):
    got = one_col(spark, ["", "a\\b", "a\\\\b"], text.split_series)
    assert got == [[], ["a", "b"], ["a", "", "b"]]


def test_series_list_trims_and_drops_empty_pieces(spark):
    got = one_col(spark, ["", " a \\ \\b", None], text.series_list)
    assert got == [[], ["a", "b"], []]


def brute_force_digest(value, salt, key, local, length):
    return hashlib.blake2b(
        (value + salt + local).encode(), key=key.encode(), digest_size=length // 2
    ).hexdigest()


@pytest.mark.parametrize("length", [64, 16, 2, 7])
def test_keyed_hash_matches_hashlib(spark, length):
    secrets = hashing.HashSecrets(key="k-test", local_salt="local")
    rows = [("0001", "salt-a"), ("0001", "salt-b"), ("Ünïcode", "salt-a"), (None, "salt-a")]
    df = spark.createDataFrame(rows, "v string, s string")
    got = [r[0] for r in df.select(hashing.keyed_hash(F.col("v"), F.col("s"), secrets, length)).collect()]
    want = [None if v is None else brute_force_digest(v, s, "k-test", "local", length) for v, s in rows]
    assert got == want
    assert got[0] != got[1]
    assert len(got[0]) == 2 * (length // 2)


def test_short_digest_is_not_a_prefix():
    s = hashing.HashSecrets("k")
    assert not hashing.digest_text("x", "p", s, 64).startswith(hashing.digest_text("x", "p", s, 16))


@pytest.mark.parametrize("length", [0, 1, 65])
def test_keyed_hash_rejects_bad_lengths(length):
    with pytest.raises(ValueError):
        hashing.digest_text("x", "p", hashing.HashSecrets("k"), length)


def test_derived_uid_form_and_consistency(spark):
    secrets = hashing.HashSecrets("k")
    df = spark.createDataFrame([("1.2.3", "p"), ("1.2.3", "p"), ("1.2.3", "q"), ("1.2.4", "p")], "v string, s string")
    got = [r[0] for r in df.select(hashing.derived_uid(F.col("v"), F.col("s"), secrets)).collect()]
    assert all(u.startswith("2.25.") and len(u) <= 64 and not u[5:].startswith("0") for u in got)
    assert got[0] == got[1] and got[0] != got[2] and got[0] != got[3]


@pytest.mark.parametrize("length", [64, 16])
def test_native_hmac_mode_matches_python(spark, length):
    import hmac

    secrets = hashing.HashSecrets(key="k-test-secret", local_salt="site-secret-xyz")
    rows = [("0001", "salt-a"), ("Ünïcode", "salt-b")]
    df = spark.createDataFrame(rows, "v string, s string")
    out = hashing.with_keyed_hash(df, "v", "s", "d", secrets, length, "hmac-sha256")
    got = [r["d"] for r in out.orderBy("v").collect()]
    want = [
        hmac.new(b"k-test-secret", (v + s + "site-secret-xyz").encode(), "sha256").hexdigest()[: 2 * (length // 2)]
        for v, s in sorted(rows)
    ]
    assert got == want
    plan = out._jdf.queryExecution().toString()
    assert "k-test-secret" not in plan and "site-secret-xyz" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
