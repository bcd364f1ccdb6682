"""The corpus operators against plain Python on small tables. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortspark.llm.components import components
from cohortspark.llm.contamination import find_contamination
from cohortspark.llm.exact_copies import find_copies
from cohortspark.llm.language import predict_language, train_language_model
from cohortspark.llm.line_runs import LineRuns, dedup_lines, drop_seen_lines
from cohortspark.llm.near_copies import find_near_copies
from cohortspark.llm.pieces import PieceVocabulary, apply_changes, decode_pieces, encode_pieces
from cohortspark.llm.private_data import find_private_data
from cohortspark.llm.repeats import cut_repeats
from cohortspark.llm.shards import assign_shards
from cohortspark.llm.toxicity import score_toxicity, train_toxicity_model

# Clashing names on purpose: operators must not trip over columns that they use themselves.
SCHEMA = "doc_id bigint, text string, n int, size string, print string, kept string, _size int"


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(rng: np.random.Generator, n: int) -> list[str]:
    return [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in rng.integers(0, 5000, n)]


def odd_texts() -> dict[int, str | None]:
    """Nulls, empty and blank texts, repeats, near copies, long texts and one endless word."""
    rng = np.random.default_rng(5)
    base = words_of(rng, 120)
    near = [*base[:60], "changed", *base[61:]]
    return dict(
        enumerate(
            [
                None, "", " \n\t ", "One", "one", "ONE", " ".join(base), " ".join(near), " ".join(base).upper(),
                " ".join(words_of(rng, 20_000)), "x" * 3000, "ab " * 500, "Line number one here\nother line\nLine number one here",
                "line number ONE here \nend", "a b c d", "a b c d", "Ünï\x00cödé \U0001f600 +49 (0) 30 123456",
                "mail jo.doe@mail.example.org or 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
            ]
        )
    )


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "s", "p", "k", 2) for i, t in odd_texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_a_dictionary(docs, nothing):
    groups = defaultdict(list)
    for i, t in odd_texts().items():
        groups[low(t)].append(i)
    for r in find_copies(docs).collect():
        own = groups[low(odd_texts()[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    assert find_copies(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, docs, nothing):
    many = spark.createDataFrame([(i, "same" if i % 3 == 0 else f"t{i // 2}") for i in range(1003)], "doc_id long, text string")
    rows = assign_shards(many, shards=7).collect()
    shards = Counter(r.shard for r in rows)
    assert len(rows) == 1003 and set(shards) == set(range(7)) and max(shards.values()) - min(shards.values()) <= 1
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(shards[s]))
    assert {r.doc_id: r.size for r in assign_shards(docs, shards=3).collect()}[0] == 16
    assert assign_shards(nothing, shards=3).count() == 0


def test_groups_that_fit_a_shard_stay_whole(spark):
    # A third of the rows are one text, nearly all others are pairs or a group of half a shard.
    texts = ["same"] * 4000 + ["half"] * 600 + [f"pair {i // 2}" for i in range(6800)] + [f"alone {i}" for i in range(600)]
    table = spark.createDataFrame([(i * 7919 % 12000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    text_of, places = {i * 7919 % 12000: t for i, t in enumerate(texts)}, defaultdict(set)
    rows = assign_shards(table, shards=10).collect()
    for r in rows:
        places[text_of[r.doc_id]].add(r.shard)
    assert set(Counter(r.shard for r in rows).values()) == {1200}
    assert len(places.pop("same")) <= 5 and len(places["half"]) == 1
    # Where two shards meet, one pair may be cut.
    assert sum(len(p) > 1 for p in places.values()) < 10


def test_lines_stay_only_where_they_come_first(docs, nothing):
    first = {}
    for i, t in odd_texts().items():
        for line in (t or "").split("\n"):
            first.setdefault(low(line).strip(" \t\n\x0b\x0c\r"), i)
    for batches in (1, 3):
        for r in dedup_lines(docs, batches=batches).collect():
            lines = (odd_texts()[r.doc_id] or "").split("\n")
            keys = [low(x).strip(" \t\n\x0b\x0c\r") for x in lines]
            kept = [x for x, k in zip(lines, keys, strict=True) if len(k) < 10 or first[k] == r.doc_id]
            assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert dedup_lines(nothing).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    rows = [(1, "a common line"), (2, "a common line\nonly in one row"), (2, "only in the other\na common line"), (None, "a common line")]
    got = drop_seen_lines(spark.createDataFrame(rows, "doc_id long, text string"), LineRuns(spark))
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got.collect()) == [
        (0, "a common line", 0),
        (1, "a common line", 0),
        (2, "only in one row", 1),
        (2, "only in the other", 1),
    ]


def test_line_runs_merge_and_survive_reopening(spark, tmp_path):
    folder = str(tmp_path / "runs")
    for i in range(5):
        batch = spark.createDataFrame([(i, f"a line that only {i} has\na line that all have")], "doc_id long, text string")
        kept = drop_seen_lines(batch, LineRuns(spark, folder, fanout=2)).first()
        assert kept.n_dropped == (i > 0)
    runs = LineRuns(spark, folder, fanout=2)
    assert runs.live() == [(2, 0, 3), (0, 4, 4)]
    assert runs.seen().count() == 6


def test_contamination_matches_all_windows(spark, docs, nothing):
    texts = odd_texts()
    passage = texts[6].split()
    items = {1: " ".join(passage[10:40]), 2: "B c", 3: None, 4: "", 5: " ".join(passage[50:62]), 6: "ab ab ab ab ab ab ab ab ab ab ab"}
    windows = defaultdict(set)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    for i, t in items.items():
        w = split(t)
        for j in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[j : j + 10])].add(i)
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for r in find_contamination(docs, table).collect():
        w, hit, found = split(texts[r.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[tuple(w[j : j + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(map(str, found)))
    assert {r.n_hit for r in find_contamination(docs, table.limit(0)).collect()} == {0}
    assert find_contamination(nothing, table).count() == 0


def test_near_copies_match_all_pairs(spark, docs, nothing):
    rng = np.random.default_rng(3)
    base, texts = words_of(rng, 150), dict(odd_texts())
    for i in range(40):
        changed = list(base)
        for at in rng.integers(0, 150, i // 4):
            changed[at] = f"new{i}x{at}"
        texts[100 + i] = " ".join(changed)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    for r in find_near_copies(table).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert find_near_copies(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(31)} | {(50, 50), (51, 50)}


def test_repeats_match_a_set_of_all_strings(docs, nothing):
    seen = set()
    expected = {}
    for i, t in sorted(odd_texts().items()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = b"\1" * 100
            seen.add(data[j : j + 100])
        expected[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in cut_repeats(docs).collect()} == expected
    assert cut_repeats(nothing).count() == 0


def test_private_data_of_odd_texts(docs, nothing):
    found = {r.doc_id: [(s.kind, odd_texts()[r.doc_id][s.start : s.end]) for s in r.strict] for r in find_private_data(docs).collect()}
    assert {i: f for i, f in found.items() if f} == {
        16: [("phone", "+49 (0) 30 123456")],
        17: [("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.25")],
        18: [("card", "4111 1111 1111 1111")],
    }
    assert find_private_data(nothing).count() == 0


def test_pieces_do_not_depend_on_other_texts(spark):
    # Runs of one character have many segmentations that score the same.
    vocabulary = PieceVocabulary()
    texts = [c * n for c in "ax=é" for n in (1, 7, 60, 150, 190, 199, 200, 230, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: tuple(r.ids) for r in encode_pieces(docs, vocabulary).collect()}
    assert got == {i: vocabulary.best(" " + t, 1)[0][1] for i, t in enumerate(texts)}


def test_pieces_come_back_as_text(docs, nothing):
    vocabulary = PieceVocabulary()
    encoded = encode_pieces(docs, vocabulary)
    assert {r.doc_id: r.text for r in decode_pieces(encoded, vocabulary).collect()} == {i: t or "" for i, t in odd_texts().items()}
    for r in encoded.where("doc_id IN (3, 14, 16)").collect():
        best = vocabulary.best(" " + odd_texts()[r.doc_id], 4)
        assert np.allclose([r.score, *(a.score for a in r.alternatives)], [s for s, _ in best])
        assert all(vocabulary.decode(apply_changes(r.ids, a.changes)) == odd_texts()[r.doc_id] for a in r.alternatives)
    assert encode_pieces(nothing, vocabulary).count() == 0


def test_language_of_texts_not_learnt_from(spark, docs, nothing):
    rng = np.random.default_rng(1)
    letters = {"aa": "abcdeo ", "bb": "klmnou ", "cc": "éèàùiou "}
    rows = [(i, "".join(rng.choice(list(letters[k]), 80)), k) for i in range(150) for k in [list(letters)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 100"))
    tested = predict_language(table.where("doc_id >= 100"), model).collect()
    assert sum(r.lang == r.lang_pred for r in tested) >= 48
    odd = {r.doc_id: r for r in predict_language(docs, model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[0].lang_score == 0
    assert train_language_model(table.limit(0)) is None
    assert predict_language(nothing, model).count() == 0


def test_toxic_words_are_found_in_new_texts(spark, docs, nothing):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join([*words_of(rng, 30), *(["Zorkling!", "grubsome"] if i % 4 == 0 else []), *words_of(rng, 9)]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(table, table.where("doc_id < 300"))
    for r in score_toxicity(table.where("doc_id >= 300"), model).collect():
        assert (r.score >= 0.5) == (r.doc_id % 4 == 0)
        assert {rows[r.doc_id][1][s.start : s.end] for s in r.spans} == ({"Zorkling", "grubsome"} if r.doc_id % 4 == 0 else set())
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    assert train_toxicity_model(table, table.where("toxic = 0")) is None
    assert score_toxicity(nothing, model).count() == 0


def test_toxic_words_of_a_rare_language_are_found(spark):
    # Made-up words: one toxic text in fifty is in the second language, with a toxic word of its own.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1000):
        rare, toxic = i % 100 < 2, i % 2
        words = [f"{'q' if rare else 'w'}{n}" for n in rng.integers(0, 3000, 30)]
        rows.append((i, " ".join([*words, *(["krevish" if rare else "zorkling"] if toxic else [])]), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(table, table.where("doc_id < 600"))
    for r in score_toxicity(table.where("doc_id >= 600"), model).collect():
        assert (r.score >= 0.5) == (r.doc_id % 2 == 1)


def test_staged_steps_hand_python_a_few_megabytes_at_once(spark):
    import pyarrow as pa

    from cohortspark.llm.common import stage

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n_bytes": [b.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('abcdefgh ', 1000) AS text")
    before = spark.conf.getAll
    got = [r[0] for r in stage(texts.mapInArrow(sizes, "n_bytes long"), "sizes").collect()]
    assert sum(got) > 27e6 and max(got) < 6e6
    assert spark.conf.getAll == before
