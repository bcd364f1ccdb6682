"""Toxic spans by a linear-chain conditional random field over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import labelled_sample
from cohortspark.llm.words import ALPHANUMERIC, hash_words, mix, slices, utf8

WORD_BITS = 21
#: The chain runs over blocks of so many successive words of a text.
BLOCK = 64
#: What each of a new word's three slots adds to the score of being toxic.
START = -2.0


@dataclass
class ToxicityModel:
    """State 1 is toxic. ``word`` scores state 1 by a word's slots, ``step`` holds the scores of going
    from state to state, and ``document`` turns a text's largest and summed marginals into its score."""

    word: np.ndarray
    step: np.ndarray
    document: np.ndarray


def _slots(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Three slots for each word, of the whole word and of its first 4 and 6 bytes, which inflected
    forms share; then what ``hash_words`` tells about the words' places."""
    words, text, first, end = hash_words(data, offsets, ALPHANUMERIC)
    heads = [hash_words(data, offsets, ALPHANUMERIC, head)[0] for head in (4, 6)]
    hashes = [words, *(mix(h + np.uint64(i + 1)) for i, h in enumerate(heads))]
    return np.stack([(h >> np.uint64(64 - WORD_BITS)).astype(np.int64) for h in hashes]), text, first, end


def _blocks(text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in a table of blocks, flattened, and the words in each block."""
    length = np.bincount(text, minlength=n_texts)
    blocks = -(-length // BLOCK)
    start = (np.cumsum(blocks) - blocks) * BLOCK
    within = np.arange(len(text)) - (np.cumsum(length) - length)[text]
    place = start[text] + within
    return place, np.bincount(place // BLOCK, minlength=int(blocks.sum()))


def _marginals(score: np.ndarray, length: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all blocks at once: the probability of state 1 at each word, and the
    expected number of steps from state to state. ``score`` is (blocks, BLOCK)."""
    n, t = np.exp(step), score.shape[1]
    up = np.exp(np.clip(score.T, -30, 30)).astype(np.float32)
    p = np.empty_like(up)
    # Forwards: the probability of state 1 given the words so far.
    for i in range(t):
        a1 = p[i - 1] if i else np.float32(0.5)
        one, zero = (a1 * n[1, 1] + (1 - a1) * n[0, 1]) * up[i], a1 * n[1, 0] + (1 - a1) * n[0, 0]
        p[i] = one / (one + zero)
    # Backwards: the share of state 1 in what the words after this one say.
    expected, b1 = np.zeros((2, 2)), np.full(len(score), 0.5, np.float32)
    for i in range(t - 1, -1, -1):
        ahead = p[i].copy()
        if i < t - 1:
            inside = i + 1 < length
            both = np.array([[(1 - ahead) * n[0, 0] * (1 - b1), (1 - ahead) * n[0, 1] * b1 * up[i + 1]],
                             [ahead * n[1, 0] * (1 - b1), ahead * n[1, 1] * b1 * up[i + 1]]])
            expected += (both / both.sum(axis=(0, 1)))[:, :, inside].sum(axis=2)
            zero = n[0, 0] * (1 - b1) + n[0, 1] * b1 * up[i + 1]
            one = n[1, 0] * (1 - b1) + n[1, 1] * b1 * up[i + 1]
            b1 = np.where(inside, one / (one + zero), 0.5).astype(np.float32)
        p[i] = ahead * b1 / (ahead * b1 + (1 - ahead) * (1 - b1))
    return p.T, expected


def _surprise(a: np.ndarray, of_a: int, b: np.ndarray, of_b: int) -> np.ndarray:
    """The likelihood ratio statistic of ``a`` in ``of_a`` texts and ``b`` in ``of_b`` having one rate."""
    rate = (a + b) / (of_a + of_b)
    return 2 * (a * np.log(np.maximum(a, 1) / (of_a * rate)) + b * np.log(np.maximum(b, 1) / (of_b * rate)))


def _toxic_slots(slots: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which slots set toxic texts apart: found in at least three in a hundred of them, and twenty times
    as often as in the others.

    The vocabulary of a language with few toxic texts is too rare among all of them for that. So toxic
    texts that hold no chosen slot are looked at again on their own, until nothing is added: a slot
    counts if it is in five of them, clearly more often than in texts that are not toxic, and
    five times as often in all toxic texts as in the others.
    """
    pairs = np.unique(text * (1 << WORD_BITS) + slots)
    of, slot = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
    n = [np.bincount(slot[toxic[of] == k], minlength=1 << WORD_BITS) for k in (0, 1)]
    total = np.bincount(toxic, minlength=2)
    ratio = (n[1] + 0.5) / (total[1] + 1) / ((n[0] + 0.5) / (total[0] + 1))
    chosen = (n[1] >= max(5, 0.03 * total[1])) & (ratio >= 20)
    while True:
        left = (toxic == 1) & (np.bincount(of[chosen[slot]], minlength=len(toxic)) == 0)
        found = np.bincount(slot[left[of]], minlength=1 << WORD_BITS)
        new = np.flatnonzero((found >= 5) & (ratio >= 5) & ~chosen)
        new = new[_surprise(found[new], left.sum(), n[0][new], total[0]) >= 20]
        if not len(new):
            return chosen
        chosen[new] = True


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 1000, rounds: int = 60, penalty: float = 1e-3
) -> ToxicityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``per_label`` texts of either label are read. Words that set toxic texts apart are labelled
    in them as toxic, and the field learns these token labels with gradient steps; a logistic fit then
    maps marginals to document labels. None without examples of both labels.
    """
    some = labelled_sample(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "toxic", per_label)
    table = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("toxic", "text").toArrow()
    toxic = table["toxic"].to_numpy().astype(np.int64)
    if len(set(toxic)) < 2:
        return None
    slots, text, _, _ = _slots(*utf8(table["text"].combine_chunks()))
    goal = (_toxic_slots(slots, text, toxic)[slots].any(axis=0) & (toxic[text] == 1)).astype(float)
    place, length = _blocks(text, len(toxic))
    flat = np.zeros((len(length), BLOCK), np.float32)
    flat.reshape(-1)[place] = goal
    joined = np.arange(1, BLOCK) < length[:, None]
    before, after = flat[:, :-1][joined], flat[:, 1:][joined]
    steps = np.array([[((1 - before) * (1 - after)).sum(), ((1 - before) * after).sum()], [(before * (1 - after)).sum(), (before * after).sum()]])

    word, step = np.full(1 << WORD_BITS, START), np.zeros((2, 2))
    speed_w, speed_s = np.zeros_like(word), np.zeros_like(step)
    for _ in range(rounds):
        flat.reshape(-1)[place] = word[slots].sum(axis=0)
        p, expected = _marginals(flat, length, step)
        miss = goal - p.reshape(-1)[place]
        grad = sum(np.bincount(s, weights=miss, minlength=len(word)) for s in slots) - penalty * (word - START)
        turn = (steps - expected) - penalty * step
        speed_w, speed_s = speed_w + grad**2, speed_s + turn**2
        word += grad / np.sqrt(speed_w + 1e-8)
        step += 0.3 * turn / np.sqrt(speed_s + 1e-8)
    flat.reshape(-1)[place] = word[slots].sum(axis=0)
    p = _marginals(flat, length, step)[0].reshape(-1)[place]
    x = _document_features(p, text, len(toxic))
    fit = np.zeros(3)
    for _ in range(200):
        q = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (q * (1 - q))[:, None]).T @ x + 1e-2 * np.eye(3)
        fit += np.linalg.solve(curve, x.T @ (toxic - q) - 1e-2 * fit)
    return ToxicityModel(word.astype(np.float32), step, fit)


def _document_features(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    most = np.zeros(n_texts)
    np.maximum.at(most, text, p)
    return np.stack([np.ones(n_texts), most, np.log1p(np.bincount(text, weights=np.where(p > 0.1, p, 0), minlength=n_texts))], 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``spans``, the words that are toxic with a probability of at
    least ``threshold``: start, end (in characters, end exclusive) and that probability.

    Whole texts are read. Null and empty texts get the score of a text without toxic words; without a
    model every score is 0.
    """

    def run(batches):
        for batch in slices(batches):
            n = batch.num_rows
            data, offsets = utf8(batch["text"])
            slots, text, first, end = _slots(data, offsets)
            score, p = np.zeros(n), np.zeros(len(text))
            if model is not None:
                place, length = _blocks(text, n)
                flat = np.zeros((len(length), BLOCK))
                flat.reshape(-1)[place] = model.word[slots].sum(axis=0)
                p = _marginals(flat, length, model.step)[0].reshape(-1)[place] if len(text) else p
                score = 1 / (1 + np.exp(-np.clip(_document_features(p, text, n) @ model.document, -30, 30)))
            hit = np.flatnonzero(p >= threshold)
            # Characters before each byte: all bytes but those that continue a character.
            chars = np.r_[0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)] if len(hit) else np.zeros(len(data) + 1, int)
            base = chars[offsets[:-1]][text[hit]]
            spans = pa.StructArray.from_arrays(
                [pa.array((chars[first[hit]] - base).astype(np.int32)), pa.array((chars[end[hit]] - base).astype(np.int32)), pa.array(p[hit].astype(np.float64))],
                names=["start", "end", "probability"],
            )
            ends = np.r_[0, np.cumsum(np.bincount(text[hit], minlength=n))].astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": pa.array(score), "spans": pa.ListArray.from_arrays(pa.array(ends), spans)}
            )

    id_type = dict(docs.dtypes)["doc_id"]
    spans = "array<struct<start: int, end: int, probability: double>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, spans {spans}")
