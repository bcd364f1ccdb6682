"""Hashes of all words of a batch of texts, computed on their UTF-8 bytes with NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; memory is about fifty times this.
PIECE = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xFF51AFD7ED558CCD)

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def byte_table(is_word: "callable") -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, and a blank for ASCII bytes outside words."""
    return bytes(_LOWER[b] if b > 127 or is_word(_LOWER[b]) else 32 for b in range(256))


#: Words are runs of digits, a-z and characters beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122)
#: Words are what blanks and line ends separate.
BLANK_SEPARATED = byte_table(lambda b: b != 32 and not 9 <= b <= 13)


def utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' bytes one after another, and the n + 1 offsets between them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (data.to_pybytes()[at[0] : at[-1]] if data else b""), at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * _SPREAD
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_ODD), run(pow(_ODD, -1, 1 << 64))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def hash_words(
    data: bytes, offsets: np.ndarray, table: bytes, head: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word in order: its 64-bit hash, its text's index, and its first and end byte in
    ``data``. Words never cross texts. With ``head``, only so many leading bytes are hashed."""
    data = data.translate(table)
    parts, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > PIECE:
            cut = data.find(b" ", at + PIECE)
            end = end if cut < 0 else cut
        b = np.frombuffer(data, np.uint8, end - at, at)
        edge = np.zeros(len(b) + 1, bool)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        edge[inside] = True
        word = np.zeros(len(b) + 2, bool)
        word[1:-1] = b != 32
        first = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        last = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        up, down = powers(1 << max(21, (len(b) + 1).bit_length()))
        total = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTE[b] * up[: len(b)], out=total[1:])
        to = last if head is None else np.minimum(last, first + head)
        parts.append((mix((total[to] - total[first]) * down[first]), first + at, last + at))
        at = end
    if not parts:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    hashes, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))
    return hashes, np.searchsorted(offsets, first, side="right") - 1, first, last


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` hashes."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(_ODD) + hashes[i : i + count]
    return mix(out)


def slices(batches, most: int = 4 << 20, column: str = "text"):
    """The record batches again, cut so that each holds about ``most`` bytes of ``column`` or one row."""
    for batch in batches:
        at = 0
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most)))
            yield batch.slice(at, end - at)
            at = end
