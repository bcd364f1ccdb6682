"""SentencePiece encoding and decoding with the n best segmentations of each text."""

from __future__ import annotations

import heapq
import math
import os
import re
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.llm.words import mix, slices

BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Segments that a task remembers before it starts anew.
CACHED = 300_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ALTERNATIVES = "array<struct<score: double, changes: array<struct<at: int, drop: int, ids: array<int>>>>>"


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback and a normaliser that changes nothing.

    A unigram model's scores are used as they are. A merge model's only rank its pieces, so the r-th
    piece counts as a word of that rank does in a natural text: its log probability falls with log r.
    """

    def __init__(self, model_file: str | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        self.texts: list[bytes] = []
        self.bytes: dict[int, int] = {}
        scores = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            if model.is_byte(i):
                self.bytes[int(BYTE_PIECE.fullmatch(piece)[1], 16)] = i
                self.texts.append(bytes([int(BYTE_PIECE.fullmatch(piece)[1], 16)]))
            else:
                self.texts.append(b"" if special else piece.replace("▁", " ").encode())
                if not special:
                    scores[piece.replace("▁", " ")] = (i, model.get_score(i))
        if all(s == int(s) for _, s in scores.values()):
            scores = {p: (i, -math.log(2 - s)) for p, (i, s) in scores.items()}
        self.scores = scores
        self.longest = max(map(len, scores))
        #: A byte costs more than any piece, so bytes stand only for characters without a piece.
        self.byte_score = min(s for _, s in scores.values()) - 10
        # Where no piece goes on after a word or over a line end, texts fall apart into short segments.
        apart = not any(re.search(r"[^ ] |.\n|\n.", p, re.S) for p in scores)
        self.segment = re.compile(r" *[^ \n]+|\n| +" if apart else r"[\s\S]+")

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "search"}

    def __getattr__(self, name: str):
        if name != "search":
            raise AttributeError(name)
        self.search = lru_cache(maxsize=50_000)(self.best)
        return self.search

    def best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``text``, best first.

        A forward pass finds the best score of every prefix. The backward search extends partial
        segmentations from the end; with the prefix's best score as its estimate of what is missing,
        which is exact, it finishes complete ones in order and opens no others than it needs.

        Where several score best, the first is the one whose last piece is shortest, and so on backwards.
        """
        size, arcs = len(text), [[] for _ in range(len(text) + 1)]
        forward, back = [0.0] + [-math.inf] * size, [(0, ())] * (size + 1)
        for end in range(1, size + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                if found := self.scores.get(text[start:end]):
                    arcs[end].append((start, found[1], (found[0],)))
            if text[end - 1] not in self.scores:
                raw = text[end - 1].encode()
                arcs[end].append((end - 1, self.byte_score * len(raw), tuple(self.bytes[b] for b in raw)))
            for start, s, new in arcs[end]:
                if forward[start] + s > forward[end]:
                    forward[end], back[end] = forward[start] + s, (start, new)
        at, first = size, ()
        while at:
            at, new = back[at]
            first = new + first
        done, order = [], count()
        heap = [(-forward[size], next(order), size, 0.0, ())]
        while heap and len(done) < n:
            total, _, at, behind, ids = heapq.heappop(heap)
            if at == 0:
                done.append((-total, ids))
            for start, s, new in arcs[at]:
                heapq.heappush(heap, (-(forward[start] + s + behind), next(order), start, s + behind, new + ids))
        return [(forward[size], first), *(found for found in done if found[1] != first)][:n]

    def decode(self, ids) -> str:
        """The text of ``ids``; the blank that encoding puts in front is taken off."""
        texts = self.texts
        return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


class _Encoder:
    """Encodes texts in one task. It remembers segments by number: their ids (in ``ids`` from ``start``
    on), their best score, and how much the second best segmentation loses."""

    def __init__(self, vocabulary: PieceVocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        texts = list(vocabulary.scores)
        codes, length = self._codes(texts)
        hashes = self._prefixes(codes)[np.arange(len(texts)), length]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.piece = np.array([vocabulary.scores[t][0] for t in texts])[order]
        self.score = np.array([vocabulary.scores[t][1] for t in texts])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.best, self.loss = np.zeros(0), np.zeros(0)

    @staticmethod
    def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.zeros((len(texts), int(length.max(initial=1))), np.uint64)
        codes[np.arange(codes.shape[1]) < length[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        return codes, length

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Column k holds the hash of the first k characters."""
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for k in range(codes.shape[1]):
            out[:, k + 1] = out[:, k] * FACTOR + mix(codes[:, k] + np.uint64(1))
        return out

    def _forward(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The forward pass for many segments at once: best ids, best score, and loss of the second."""
        codes, length = self._codes(texts)
        prefix, (n, size) = self._prefixes(codes), codes.shape
        best, second = np.full((2, size + 1, n), -np.inf)
        best[0] = 0
        back, piece = np.zeros((2, size + 1, n), np.int32)
        rows = np.arange(n)
        powers = [np.uint64(pow(int(FACTOR), k, 1 << 64)) for k in range(1, self.vocabulary.longest + 1)]
        for end in range(1, size + 1):
            for long in range(1, min(end, self.vocabulary.longest) + 1):
                h = prefix[:, end] - prefix[:, end - long] * powers[long - 1]
                some = rows[self.maybe[h >> np.uint64(44)]]
                at = np.minimum(np.searchsorted(self.hashes, h[some]), len(self.hashes) - 1)
                real = self.hashes[at] == h[some]
                some, at = some[real], at[real]
                one, two, old = best[end - long, some] + self.score[at], second[end - long, some] + self.score[at], best[end, some]
                second[end, some] = np.maximum(np.maximum(second[end, some], two), np.minimum(old, one))
                best[end, some] = np.maximum(old, one)
                won = one > old
                back[end, some[won]], piece[end, some[won]] = long, self.piece[at[won]]
        total, next_best = best[length, rows], second[length, rows]
        at, steps = np.where(np.isfinite(total), length, 0), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, rows], -1))
            at = at - np.where(at > 0, back[at, rows], 0)
        table = np.array(steps[::-1], np.int32).reshape(len(steps), n).T
        ids = [t[t >= 0] for t in table]
        # Characters without a piece, which become bytes, are left to the full search.
        for i in np.flatnonzero(~np.isfinite(total)):
            found = self.vocabulary.best(texts[i], 2)
            ids[i], total[i] = np.array(found[0][1], np.int32), found[0][0]
            next_best[i] = found[1][0] if len(found) > 1 else -np.inf
        return ids, total, total - next_best

    def _learn(self, texts: list[str]) -> None:
        texts = sorted(texts, key=len)
        at = 0
        ids, best, loss = [self.ids], [self.best], [self.loss]
        counts = []
        while at < len(texts):
            # Rows of like length, so that little of the table is empty.
            end = at + max(1, min(20_000, 2_000_000 // len(texts[at]) ** 2))
            while end > at + 1 and end <= len(texts) and len(texts[end - 1]) > 2 * len(texts[at]) + 8:
                end = at + (end - at) // 2
            some = texts[at:end]
            if len(some[-1]) > 200:
                found = [self.vocabulary.best(t, 2) for t in some]
                new = [np.array(f[0][1], np.int32) for f in found], np.array([f[0][0] for f in found]), np.array([f[0][0] - f[1][0] if len(f) > 1 else np.inf for f in found])
            else:
                new = self._forward(some)
            ids += new[0]
            counts += map(len, new[0])
            best.append(new[1])
            loss.append(new[2])
            at += len(some)
        self.known |= zip(texts, range(len(self.texts), len(self.texts) + len(texts)), strict=True)
        self.texts += texts
        self.ids, self.best, self.loss = map(np.concatenate, (ids, best, loss))
        self.start = np.r_[self.start, self.start[-1] + np.cumsum(counts)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """For some texts: all ids, the offsets between the texts', best scores and next best ones."""
        if len(self.known) > CACHED:
            self._forget()
        parts = [self.vocabulary.segment.findall(" " + t) for t in texts]
        if new := set().union(*parts) - self.known.keys():
            self._learn(list(new))
        numbers = [np.fromiter(map(self.known.__getitem__, p), np.int64, len(p)) for p in parts]
        ids, scores, others = [], [], []
        for own in numbers:
            first, count = self.start[own], self.start[own + 1] - self.start[own]
            ends = np.cumsum(count)
            ids.append(self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1])])
            scores.append(self.best[own].sum())
            others.append(self._others(own, ends - count, scores[-1]))
        return np.concatenate(ids), np.r_[0, np.cumsum([len(i) for i in ids])], np.array(scores), others

    def _others(self, own: np.ndarray, places: np.ndarray, score: float) -> list[dict]:
        """The next best segmentations. Segments are independent, so these differ from the best one
        only in the segments that lose least by it, and only those are searched."""
        few = min(self.n - 1, len(own))
        if not few:
            return []
        ways = [(0.0, ())]
        for i in np.sort(np.argpartition(self.loss[own], few - 1)[:few]):
            k = own[i]
            best = tuple(self.ids[self.start[k] : self.start[k + 1]].tolist())
            other = [(s - self.best[k], ids) for s, ids in self.vocabulary.search(self.texts[k], self.n + 1) if ids != best]
            change = [(s, {"at": places[i], "drop": len(best), "ids": ids}) for s, ids in other]
            ways = heapq.nlargest(
                self.n, ways + [(total + s, (*done, c)) for total, done in ways for s, c in change], key=lambda w: w[0]
            )
        return [{"score": score + total, "changes": done} for total, done in ways if done]


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, n_best: int = 4) -> DataFrame:
    """``doc_id``, ``ids``, ``score`` and ``alternatives`` for each row of ``docs``.

    ``ids`` is the best segmentation of the whole text. ``alternatives`` holds up to ``n_best`` - 1
    next ones with their scores; each change replaces ``drop`` of the best ids from position ``at`` on
    (``apply_changes``). Null and empty texts are the encoding's leading blank alone; decoding gives
    an empty text.
    """

    def run(batches):
        encoder = _Encoder(vocabulary, n_best)
        for batch in slices(batches, 2 << 20):
            ids, ends, scores, others = encoder.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                    "score": pa.array(scores),
                    "alternatives": pa.array(others, _ALTERNATIVES),
                }
            )

    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, ids array<int>, score double, alternatives {ALTERNATIVES}"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


_CHANGE = pa.struct({"at": pa.int32(), "drop": pa.int32(), "ids": pa.list_(pa.int32())})
_ALTERNATIVES = pa.list_(pa.struct({"score": pa.float64(), "changes": pa.list_(_CHANGE)}))


def apply_changes(ids: list[int], changes: list) -> list[int]:
    """The ids of an alternative."""
    out, at = [], 0
    for c in changes:
        out += [*ids[at : c["at"]], *c["ids"]]
        at = c["at"] + c["drop"]
    return out + list(ids[at:])


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with the text of ``ids`` in ``text``; null ids give a null text."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                texts = [None if not i.is_valid else vocabulary.decode(i.values.to_numpy()) for i in some["ids"]]
                yield pa.RecordBatch.from_pydict({c: some[c] for c in columns} | {"text": pa.array(texts, pa.string())})

    kept = encoded.drop("text")
    columns = kept.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, text string")
