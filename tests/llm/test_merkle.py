"""Merkle fingerprints and edited versions against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from corpus import documents, odd_rows, prose, row
from pyspark.sql import functions as F

from tripline.llm.merkle import PARAGRAPH, PIECE, SECTION, edited_branches, fingerprint, fingerprints, likeness, tree


def test_edits_and_likeness(spark):
    rng = random.Random(6)
    docs = [row(i * 3 % 101, prose(rng, rng.randint(1, 400))) for i in range(60)] + [row(200, "ab"), row(201, ""), row(202, None)]
    found = {r.doc_id: r for r in fingerprints(documents(spark, docs)).collect()}
    order = sorted(docs)
    for d, after in zip(order, order[1:] + order[:1]):
        text, n, r = d[1] or "", len(d[1] or "") // 4, found[d[0]]
        edited = text[: len(text) - n] + (after[1] or "")[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next < 0.3 or not text and not after[1]
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        if len(text.split()) > 60:
            assert 0.55 < r.near_edited < 0.9


def test_odd_rows(spark):
    docs = odd_rows()
    rows = fingerprints(documents(spark, docs)).collect()
    assert len(rows) == len(docs)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.doc_id, set()).add(r.fingerprint)
    assert len(by_id[7]) == 1 and by_id[1] == by_id[2] and len({f for s in by_id.values() for f in s}) == 8
    assert fingerprints(documents(spark, [])).collect() == []


def test_each_text_is_cut_into_its_tree_once(spark):
    def cuts(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count(PIECE)

    docs = documents(spark, [row(1, "a b"), row(2, "c d")])
    assert cuts(fingerprints(docs)) == 3 * cuts(docs.select(tree(F.col("text")).alias("tree"))) > 0  # a text, its edited version and the next text


@pytest.mark.parametrize("pattern", [SECTION, PARAGRAPH, PIECE])
def test_branches_hold_every_character(spark, pattern):
    texts = [" a\n\n\nb c\n \nd", "\n\n", "  ", "x" * 5000, "one\u00a0two\tthree \r\n", "é\n" * 50, "\n" * 100_000, "a" + "\n \t" * 50_000 + "\nb", prose(random.Random(1), 90)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    joined = df.select("t", F.array_join(F.regexp_extract_all("t", F.lit(pattern), F.lit(0)), "").alias("j")).collect()
    assert all(r.t == r.j for r in joined)


def test_differing_branches_locate_an_edit(spark):
    old, new = "a b\nc d\n\ne f\ng h", "a b\nc d\n\ne f\ng X\ni"
    df = spark.createDataFrame([(old, new)], "a string, b string")
    found = df.select(edited_branches(tree(F.col("a")), tree(F.col("b"))).alias("e"), fingerprint(tree(F.col("a"))).alias("f")).first()
    assert [tuple(x) for x in found.e] == [(1, 1), (1, 2)]


def share(a, b):
    """The pieces, eight words each, that the larger text shares; the texts have one line and short words."""
    a, b = ({" ".join(t[i : i + 8]) + " " * (i + 8 < len(t)) for i in range(0, len(t), 8)} for t in (a, b))
    return len(a & b) / max(len(a), len(b), 1)


def test_likeness_comes_from_two_fingerprints(spark):
    rng, pairs = random.Random(8), []
    for _ in range(80):
        old = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([40, 200, 3000]))]
        new = list(old)
        for _ in range(rng.choice([0, 1, 5, 60, 400])):
            new[rng.randrange(len(new))] = "edited"
        new = new[: rng.randint(len(new) // 2, len(new))]
        pairs.append((" ".join(old), " ".join(new), share(old, new)))
    df = spark.createDataFrame(pairs, "a string, b string, exact double")
    a, b = (fingerprint(tree(F.col(c))).alias(c) for c in "ab")
    for r in df.select(a, b, "exact").select(likeness(F.col("a"), F.col("b")).alias("near"), "a", "b", "exact").collect():
        sizes = [int(r[c].split(":")[2]) for c in "ab"]
        assert abs(r.near - r.exact) < (1e-9 if sum(sizes) <= 64 else 0.25)
        assert len(r.a.split(":")[3].split()) == min(sizes[0], 64)


def test_a_hundred_thousand_blank_lines(spark):
    docs = [row(1, "\n" * 100_000), row(2, "a\n" + " \n" * 100_000 + "b"), row(3, "c")]
    found = {r.doc_id: r for r in fingerprints(documents(spark, docs)).collect()}
    assert found[1].n_chars == 100_000 and len({r.fingerprint for r in found.values()}) == 3
