"""Quality of texts by how a public tokeniser's vocabulary fits them, next to plain rules."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import stage
from cohortspark.llm.words import grams, hash_words, mix, slices, utf8

#: Token entropy is taken over runs of this many tokens, so it doesn't rise with a text's length.
RUN = 100
#: Tokenised at once; longer texts are cut at a blank.
PIECE_CHARS = 1 << 16
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The least distance of a band's edges from the quartiles: in characters, as a share, in bits.
LEAST_MARGIN = {"chars_per_token": 0.2, "byte_share": 0.05, "token_entropy": 0.5}
#: Where, from this code point on, letters of a script lie; None: no letters, or of no script told apart.
SCRIPT_FROM = {
    0: None, 0x41: "latin", 0x5B: None, 0x61: "latin", 0x7B: None, 0xC0: "latin", 0x250: None, 0x370: "greek",
    0x400: "cyrillic", 0x530: None, 0x590: "hebrew", 0x600: "arabic", 0x700: None, 0x900: "devanagari", 0x980: None,
    0xE00: "thai", 0xE80: None, 0x1E00: "latin", 0x1F00: "greek", 0x2000: None, 0x3040: "cjk", 0xA000: None,
    0xAC00: "hangul", 0xD7B0: None,
}
#: A blank that begins a new word; others are part of the word after them or end the text.
_WORD_BEGINS = re.compile("(?<=[^ ]) (?=.)", re.DOTALL)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Words as they are, capitals too.
_AS_WRITTEN = bytes(32 if _BLANK[b] else b for b in range(256))


@lru_cache(maxsize=2)
def _model(model_file: str):
    """The tokeniser, loaded once in a worker, which of its tokens stand for single bytes, and whether words
    can be encoded apart: no token goes on past a word, and each word gets a blank put before it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    tokens = range(model.get_piece_size())
    apart = not any("\u2581" in model.id_to_piece(i).lstrip("\u2581") for i in tokens)
    apart = apart and model.encode("a  b ") == model.encode("a") + model.encode(" b ")
    return model, np.array([model.is_byte(i) for i in tokens]), apart


def _pieces(text: str) -> list[str]:
    """``text`` in parts of bounded length. The blank at a cut is dropped: a tokeniser of this kind puts
    one before every text."""
    parts, at = [], 0
    while len(text) - at > PIECE_CHARS:
        cut = text.find(" ", at + PIECE_CHARS - 4096, at + PIECE_CHARS)
        end = cut if cut > 0 else at + PIECE_CHARS
        parts.append(text[at:end])
        at = end + (cut > 0)
    return [*parts, text[at:]]


def _entropy(ids: np.ndarray) -> float | None:
    """Mean entropy, in bits, of the tokens in full runs of ``RUN``; None if there is no full run."""
    runs = np.sort(ids[: len(ids) // RUN * RUN].reshape(-1, RUN), axis=1)
    if not len(runs):
        return None
    new = np.ones(runs.shape, bool)
    new[:, 1:] = runs[:, 1:] != runs[:, :-1]
    counts = np.diff(np.r_[np.flatnonzero(new), runs.size])
    return float(np.log2(RUN) - (counts * np.log2(counts)).sum() / runs.size)


def _words(text: str) -> list[str]:
    """``text`` cut at each blank that begins a new word."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return _WORD_BEGINS.split(text)
    return text.split(" ")


def _tokens(texts: list[str], model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all ``texts`` one after another, and the n + 1 offsets between them. Where the
    tokeniser allows it, a word is encoded once for all texts that have it."""
    model, _, apart = _model(model_file)
    parts = [_pieces(t) for t in texts]
    if apart:
        parts = [[w for p in some for w in _words(p)] for some in parts]
    ends = np.cumsum([0, *map(len, parts)])
    coded = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
    of, ids = coded.indices.to_numpy(), model.encode(coded.dictionary.to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    known = np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum())
    at = np.r_[0, np.cumsum(sizes[of])]
    first = np.cumsum(sizes) - sizes
    return known[np.arange(at[-1]) + np.repeat(first[of] - at[:-1], sizes[of])], at[ends]


def _fits(texts: list[str], model_file: str) -> list[tuple[float | None, float | None, float | None]]:
    """``MEASURES`` for each text."""
    is_byte = _model(model_file)[1]
    ids, ends = _tokens(texts, model_file)
    each = zip(texts, np.split(ids, ends[1:-1]), strict=True)
    return [(len(t) / len(i), float(is_byte[i].mean()), _entropy(i)) if len(i) else (None, None, None) for t, i in each]


def _repeats(lines: list[str]) -> int:
    """How many lines with a word equal an earlier one."""
    some = [line for line in lines if line.strip(" \t\n\x0b\x0c\r")]
    return len(some) - len(set(some))


def _counted(batch: pa.RecordBatch) -> list[np.ndarray]:
    """``COUNTS`` but for lines, for each text of a batch."""
    raw, offsets = utf8(batch["text"])
    hashes, text, _, _ = hash_words(raw, offsets, _AS_WRITTEN)
    n = batch.num_rows
    data = np.frombuffer(raw, np.uint8)
    # Bytes that go on with a character start with the bits 10.
    letters, symbols = ~_BLANK[data] & (data & 0xC0 != 0x80), _SYMBOL[data]
    sums = [np.r_[0, np.cumsum(x)] for x in (letters, symbols)]
    at = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    # One hash for a run of three and its text, so a single sort brings a text's equal runs together.
    found = mix(grams(hashes, 3)[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1)))
    sort = np.argsort(found)
    order, found = at[sort], found[sort]
    same = found[1:] == found[:-1]
    again = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    repeated = np.zeros(len(text), bool)
    for step in range(3):
        repeated[again + step] = True
    return [np.bincount(text, minlength=n), *[s[offsets[1:]] - s[offsets[:-1]] for s in sums], np.bincount(text, repeated, n).astype(np.int64)]


def _measured(model_file: str):
    def run(batches):
        for batch in slices(batches):
            n_words, word_chars, n_symbols, n_repeat_words = _counted(batch)
            texts = [t or "" for t in batch["text"].to_pylist()]
            fit = zip(*_fits(texts, model_file), strict=True)
            columns = [n_words, word_chars, n_symbols, [_repeats(t.split("\n")) for t in texts], n_repeat_words]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array(map(_script, texts), pa.string())]
                + [pa.array(c, pa.int64()) for c in columns]
                + [pa.array(f, pa.float64()) for f in fit],
                names=["doc_id", "lang", "script", *COUNTS, *MEASURES],
            )

    return run


def _script(text: str) -> str | None:
    """The script that most letters of ``text`` are in."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    names = list(SCRIPT_FROM.values())
    counts = np.bincount(np.searchsorted(list(SCRIPT_FROM), codes, side="right") - 1, minlength=len(names))
    totals: dict[str, int] = {}
    for name, n in zip(names, counts.tolist(), strict=True):
        if name and n:
            totals[name] = totals.get(name, 0) + n
    return max(sorted(totals), key=totals.get, default=None)


def measure_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``script``, ``COUNTS`` and ``MEASURES`` for each row of ``docs``.

    Words are what blanks and line ends separate. ``word_chars`` counts characters in words, ``n_symbols``
    those of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one, and
    ``n_repeat_words`` words in runs of three that the text has more than once. The measures say how the
    tokeniser's vocabulary fits: characters per token, the share of tokens that are single bytes for want
    of a piece, and token entropy in bits; they are null where a text has too few tokens. ``lang`` is
    null if ``docs`` has no such column. The model file defaults to that of ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    types = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in MEASURES])
    rows = docs.select("doc_id", lang.alias("lang"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_measured(model_file), f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, script string, {types}")


def _edges(rows: DataFrame, by: list[str], margin: float) -> DataFrame:
    """For each group the number of texts, and the band of each measure."""
    out = [F.count("chars_per_token").alias("texts")]
    for name in MEASURES:
        low, high = (F.get(F.percentile_approx(name, [0.25, 0.75]), F.lit(i)) for i in (0, 1))
        wide = F.greatest(margin * (high - low), F.lit(LEAST_MARGIN[name]))
        out.append(F.struct((low - wide).alias("low"), (high + wide).alias("high")).alias(name))
    return rows.groupBy(*by).agg(*out)


def fertility_bands(measured: DataFrame, margin: float = 3.0, enough: int = 200) -> DataFrame:
    """``script``, ``lang`` and a band (``low``, ``high``) for each of ``MEASURES``.

    A band reaches from the quartiles of all of a language's texts outwards by ``margin`` times the
    distance between them. Languages with fewer than ``enough`` texts, and texts of unknown language,
    take the band of their script.
    """
    own = _edges(measured.where("lang IS NOT NULL"), ["script", "lang"], margin)
    whole = _edges(measured, ["script"], margin)
    rare = whole.select(F.col("script").alias("_script"), *[F.col(m).alias(f"_{m}") for m in MEASURES])
    few = F.col("texts") < enough
    named = own.join(rare, F.col("script").eqNullSafe(F.col("_script"))).select(
        "script", "lang", *[F.when(few, F.col(f"_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES]
    )
    return named.unionByName(whole.select("script", F.lit(None).cast("string").alias("lang"), *MEASURES))


def judge_quality(docs: DataFrame, model_file: str | None = None, min_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``measure_texts`` with ``base_failed`` and ``kept`` for each row of ``docs``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``most_repeated``
    per cent of them lie in repeated runs of three. Of the others those stay whose measures all lie in the
    bands of their language or script; the bands come from all texts that pass the base rules. A null
    measure rejects nothing. Null and empty texts have no words, so they fail. Rows that repeat are judged
    alike; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stage(measure_texts(docs, model_file).withColumn("base_failed", failed), "fertility")
    bands = fertility_bands(measured.where("NOT base_failed"))
    bands = bands.select(F.col("script").alias("_script"), F.col("lang").alias("_lang"), *[F.col(m).alias(f"_{m}") for m in MEASURES])
    inside = F.lit(True)
    for name in MEASURES:
        inside = inside & F.coalesce(F.col(name).between(F.col(f"_{name}.low"), F.col(f"_{name}.high")), F.lit(True))
    mine = F.col("script").eqNullSafe(F.col("_script")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return measured.join(bands, mine, "left").select(*measured.columns, (~F.col("base_failed") & inside).alias("kept"))
