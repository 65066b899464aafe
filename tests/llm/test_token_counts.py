"""Prefix token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from corpus import documents, odd_rows, prose, row
from pyspark.sql import functions as F

from tripline.llm.token_counts import PrefixCounter, chars_within, counter, prefix_counts, token_totals, tokens_of_prefix

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  a  b ", "the quick brown fox", "x\n\n\ty", "é½Ａ ﬁ", "▁▁a ▁", "</s><s> <0x0A>", "aaaaaaaaaaaaaaaaaaaaaaaa", "\u0000 ﷽ 日本語のテキスト", "1234567890 3.14", "x²).½a 3b_c e\u0301,a \n\nb", prose(random.Random(1), 40)]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix_has_the_count_of_its_own_encoding(model, text):
    assert counter(MODEL).prefixes(text).tolist() == [len(model.encode(text[:k])) for k in range(len(text) + 1)]


def test_a_word_is_counted_once_whatever_stands_beside_it():
    count = PrefixCounter(MODEL)
    count.totals("word, word. word\n(word) word", 100)
    assert {u for u in count.units if "word" in u} == {"▁word", "word"}


def test_units_keep_every_piece_of_the_vocabulary_whole():
    count = PrefixCounter(MODEL)
    assert count._splitter()("▁ab,c▁▁1▁") == ["▁ab", ",", "c", "▁▁1", "▁"]
    count.scores = {"b,": 0.0}
    assert count._splitter()("▁ab,c▁▁1▁") == ["▁ab,c", "▁▁1", "▁"]
    count.scores = {"b▁c": 0.0}
    with pytest.raises(ValueError):
        count._splitter()


@pytest.mark.parametrize("limit", [0, 1, 5, 17, 60])
def test_longest_prefix_within_a_limit(model, limit):
    for text in TEXTS:
        total, fit = counter(MODEL).totals(text, limit)
        counts = [len(model.encode(text[:k])) for k in range(len(text) + 1)]
        assert (total, fit) == (counts[-1], max(k for k, n in enumerate(counts) if n <= limit))


def test_totals_of_odd_documents(spark, model):
    docs = odd_rows()
    found = token_totals(documents(spark, docs), MODEL, limit=100).collect()
    brute = [(d[0], len((d[1] or "").encode()), n := len(model.encode(d[1] or "")), n > 100) for d in docs]
    assert sorted(map(repr, [tuple(r)[:4] for r in found])) == sorted(map(repr, brute))
    assert token_totals(documents(spark, []), MODEL).collect() == []


def test_stored_counts_answer_budget_questions(spark, model):
    text = prose(random.Random(3), 50)
    stored = prefix_counts(documents(spark, [row(1, text), row(2, None)]), MODEL)
    found = {r.doc_id: r for r in stored.select("doc_id", tokens_of_prefix(F.col("counts"), F.lit(30)).alias("n"), chars_within(F.col("counts"), 40).alias("fit")).collect()}
    counts = [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    assert found[1].n == counts[30] and found[1].fit == max(k for k, n in enumerate(counts) if n <= 40)
    assert (found[2].n, found[2].fit) == (0, 0)
