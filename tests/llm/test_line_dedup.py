"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus import documents, odd_rows, prose, row, words

from tripline.llm.line_dedup import BUCKETS, _marked, _split, rarity, removed_lines, without_repeated_lines


def brute(docs):
    seen, removed = [], {}
    for d in sorted(docs):
        removed[d[0]] = []
        for n, line in enumerate((d[1] or "").split("\n")):
            w = set(line.lower().split())
            if w and any(5 * len(w & v) >= 4 * len(w | v) for v in seen):
                removed[d[0]].append(n)
            if w:
                seen.append(w)
    return removed


def corpus():
    rng = random.Random(3)
    lines = [" ".join(words(rng, rng.randint(1, 30))) for _ in range(60)]
    docs = []
    for i in range(80):
        out = []
        for _ in range(rng.randint(1, 6)):
            w = rng.choice(lines).split(" ") if rng.random() < 0.6 else words(rng, rng.randint(1, 30))
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = rng.choice(["edited", "Changed", "new", ""])
            out.append(" ".join(w))
        docs.append(row(i, "\n".join(out)))
    return docs


def test_matches_all_pairs(spark):
    docs = corpus()
    want = brute(docs)
    assert {r.doc_id: r.removed for r in removed_lines(documents(spark, docs)).collect()} == want
    texts = {r.doc_id: (r.text, r.n_chars) for r in without_repeated_lines(documents(spark, docs)).collect()}
    for d in docs:
        left = "\n".join(x for n, x in enumerate(d[1].split("\n")) if n not in want[d[0]])
        assert texts[d[0]] == (left, len(left))


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    out = without_repeated_lines(docs)
    assert out.schema.names == docs.schema.names
    rows = out.collect()
    assert len(rows) == len(odd_rows()) and {r.text for r in rows if r.doc_id == 1} == {None}
    assert sorted(len(r.text) > 0 for r in rows if r.doc_id == 7) == [False, False, True]
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_a_large_group_of_near_copies(spark):
    base = prose(random.Random(1), 20).split(" ")
    docs = [row(i, " ".join([*base[: i % 19], f"x{i}", *base[i % 19 + 1 :]])) for i in range(300)]
    found = {r.doc_id: r.removed for r in removed_lines(documents(spark, docs)).collect()}
    assert found == brute(docs)


def test_plans_stay_short(spark):
    # Spark keeps several descriptions of each plan on the driver.
    docs = documents(spark, corpus())
    assert len(docs.where(_marked(docs["doc_id"], docs.select("doc_id")))._jdf.queryExecution().toString()) < 100_000
    assert len(rarity(docs)) == BUCKETS and isinstance(rarity(docs), bytes)


def test_words_end_at_any_space(spark):
    lines = ["One  two three ", "one\ttwo \x0b three\x0c", " ", "", "a\u00a0b c\r", None]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(_split(F.col("line")).alias("w")).collect()
    assert [r.w for r in rows] == [["one", "two", "three"], ["one", "two", "three"], [], [], ["a\u00a0b", "c"], None]


def test_marks_are_gathered_in_one_shuffle(spark):
    docs = documents(spark, corpus())
    plan = docs.where(_marked(docs["doc_id"], docs.select("doc_id")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
