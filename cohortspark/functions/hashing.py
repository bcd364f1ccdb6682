"""Keyed hashing of identifiers and UIDs derived from it.

The digest is the lower-case hex of keyed BLAKE2b over the UTF-8 bytes of
``value + project salt + local salt``, keyed with the UTF-8 bytes of the secret key, with a digest size
of ``length // 2`` bytes. The digest size is part of BLAKE2b's parameter block, so a short digest is
not a prefix of the long one. Each project has its own salt, so projects never share a digest.

Spark has no BLAKE2b, so the hash runs in an Arrow-batched pandas UDF. The key and local salt travel
inside the function's closure and never appear as literals in a plan or an event log. Each batch hashes
its distinct inputs once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@dataclass(frozen=True)
class HashSecrets:
    """The hashing key and the site's local salt, supplied by the caller."""

    key: str
    local_salt: str = ""

    def __repr__(self) -> str:  # keep secrets out of logs and plan strings
        return "HashSecrets(<hidden>)"


def check_length(length: int) -> int:
    if not isinstance(length, int) or length < 2 or length > 64:
        raise ValueError(f"hash length must be an integer from 2 to 64, got {length!r}")
    return length


def digest_text(value: str, project_salt: str, secrets: HashSecrets, length: int = 64) -> str:
    """The keyed hash of one value, for driver-side checks and tests."""
    check_length(length)
    h = hashlib.blake2b(
        (value + project_salt + secrets.local_salt).encode("utf-8"),
        key=secrets.key.encode("utf-8"),
        digest_size=length // 2,
    )
    return h.hexdigest()


def uid_from_text(value: str, project_salt: str, secrets: HashSecrets) -> str:
    """A DICOM UID under the ``2.25`` root from a 120-bit keyed hash; at most 42 characters."""
    return "2.25." + str(int(digest_text(value, project_salt, secrets, 30), 16))


def _batch_map(values: pd.Series, salts: pd.Series, fn) -> pd.Series:
    cache: dict[tuple[str, str], str] = {}
    out = []
    for v, s in zip(values, salts):
        if v is None or s is None or (isinstance(v, float) and pd.isna(v)):
            out.append(None)
            continue
        k = (v, s)
        r = cache.get(k)
        if r is None:
            r = fn(v, s)
            cache[k] = r
        out.append(r)
    return pd.Series(out, dtype="object")


def keyed_hash(value: Column, project_salt: Column, secrets: HashSecrets, length: int = 64) -> Column:
    """Hex keyed hash of a string column under a per-row project salt; null in, null out."""
    check_length(length)

    @pandas_udf("string")
    def keyed_blake2b(values: pd.Series, salts: pd.Series) -> pd.Series:
        return _batch_map(values, salts, lambda v, s: digest_text(v, s, secrets, length))

    return keyed_blake2b(value, project_salt)


def derived_uid(value: Column, project_salt: Column, secrets: HashSecrets) -> Column:
    """A new ``2.25.<decimal>`` UID per (value, project): equal inputs give equal UIDs."""

    @pandas_udf("string")
    def keyed_uid(values: pd.Series, salts: pd.Series) -> pd.Series:
        return _batch_map(values, salts, lambda v, s: uid_from_text(v, s, secrets))

    return keyed_uid(value, project_salt)


#: What ``hash_lists`` makes of the values of a list; a list starts with one of these.
UID, DIGEST = "uid", "digest"


def hash_lists(lists: Column, project_salt: Column, secrets: HashSecrets) -> Column:
    """New values for the lists that one row holds, so that a header with many elements is one row to
    Python. Each list names ``UID`` or ``DIGEST`` and then its values; it comes back with a new UID or a
    digest for each of them. Nulls stay, as lists and as values."""
    make = {UID: uid_from_text, DIGEST: digest_text}

    @pandas_udf("array<array<string>>")
    def keyed_lists(rows: pd.Series, salts: pd.Series) -> pd.Series:
        known: dict[tuple[str, str, str], str] = {}

        def new(kind: str, value: str | None, salt: str) -> str | None:
            if value is None:
                return None
            if (kind, value, salt) not in known:
                known[kind, value, salt] = make[kind](value, salt, secrets)
            return known[kind, value, salt]

        return pd.Series(
            [
                None
                if row is None or salt is None
                else [None if one is None else [new(one[0], v, salt) for v in one[1:]] for one in row]
                for row, salt in zip(rows, salts, strict=True)
            ],
            dtype="object",
        )

    return keyed_lists(lists, project_salt)


ALGORITHMS = ("blake2b", "hmac-sha256")
_BLOCK = 64


def hmac_pads(secrets: HashSecrets) -> tuple[bytes, bytes]:
    """The inner and outer HMAC-SHA256 key blocks of the secret key."""
    key = secrets.key.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def with_keyed_hash(
    df: DataFrame,
    value: str,
    project_salt: str,
    out: str,
    secrets: HashSecrets,
    length: int = 64,
    algorithm: str = "blake2b",
) -> DataFrame:
    """Add ``out``: the keyed hash of ``value + project salt + local salt``.

    ``blake2b`` is the default (Arrow UDF, see ``keyed_hash``). ``hmac-sha256`` runs natively in the
    JVM as two nested ``sha2`` calls; its digest is the first ``2 * (length // 2)`` hex characters.
    The key blocks and the local salt travel in a one-row broadcast table, so they never appear as
    literals in a plan.
    """
    check_length(length)
    if algorithm == "blake2b":
        return df.withColumn(out, keyed_hash(F.col(value), F.col(project_salt), secrets, length))
    if algorithm != "hmac-sha256":
        raise ValueError(f"unknown hash algorithm {algorithm!r}; use one of {ALGORITHMS}")
    ipad, opad = hmac_pads(secrets)
    pads = df.sparkSession.createDataFrame(
        [(bytearray(ipad), bytearray(opad), secrets.local_salt)],
        "_ipad binary, _opad binary, _local string",
    )
    message = F.encode(F.concat(F.col(value), F.col(project_salt), F.col("_local")), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.col("_ipad"), message), 256))
    outer = F.sha2(F.concat(F.col("_opad"), inner), 256)
    return (
        df.crossJoin(F.broadcast(pads))
        .withColumn(out, F.substring(outer, 1, 2 * (length // 2)))
        .drop("_ipad", "_opad", "_local")
    )
