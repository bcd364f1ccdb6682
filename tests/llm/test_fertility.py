"""Quality counts against regular expressions, and the verdict against labels. Odd texts are made up."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from cohortspark.llm import fertility
from cohortspark.llm.fertility import fertility_bands, judge_quality, measure_texts
from cohortspark.llm.queries import fitting_texts

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    runs = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(runs)
    repeated = {k + i for k, run in enumerate(runs) if often[run] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_of_odd_texts(spark):
    texts = [
        None, "", " \t\n", "one", "a b c a b c", "A b c a b c", "same line\nsame line\n same line\n\n\n", "#*$%&|<> é\x00\U0001f600 x",
        "x" * 200_000, "ab cd " * 40_000, "a b c\na b\nc a b c", "слово и ещё слово " * 30, "日本語の文章です。" * 50,
    ]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate([*texts, "one"])], "doc_id long, text string, n_words int, kept string")
    rows = {r.doc_id: r for r in measure_texts(table).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), i
    assert rows[0].chars_per_token is None and rows[11].script == "cyrillic" and rows[12].script == "cjk"
    judged = judge_quality(table).collect()
    assert len(judged) == 14 and not any(r.kept for r in judged if r.n_words < 50)
    assert judge_quality(table.limit(0)).count() == 0


def test_words_encoded_apart_give_the_tokens_of_whole_texts():
    texts = ["", " ", "a", " a", "a ", "a  b", "a \n b  ", "x\t y", "one two one two", "¨ a\x00 \u2581b", "日本語 の 文章", "ab cd " * 30_000]
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, _, apart = fertility._model(model_file)
    ids, ends = fertility._tokens(texts, model_file)
    assert apart
    for text, found in zip(texts, np.split(ids, ends[1:-1]), strict=True):
        assert found.tolist() == [i for part in model.encode(fertility._pieces(text)) for i in part], text[:20]


def test_rare_languages_take_their_scripts_band(spark):
    schema = "script string, lang string, chars_per_token double, byte_share double, token_entropy double"
    rows = [("latin", "en", 4.0 + i / 1000, 0.0, 6.0) for i in range(300)] + [("latin", "is", 2.0, 0.0, 6.0)]
    bands = {r.lang: r.chars_per_token for r in fertility_bands(spark.createDataFrame(rows, schema)).collect()}
    assert bands["is"] == bands[None] and bands["en"].low > 3


def test_verdict_agrees_with_quality_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    verdicts = Counter((labels.get(r.doc_id), r.kept) for r in fitting_texts(spark, tables).collect() if not r.base_failed)
    assert verdicts[1, True] > 0.98 * (verdicts[1, True] + verdicts[1, False])
    assert verdicts[0, False] > 0.7 * (verdicts[0, True] + verdicts[0, False])
