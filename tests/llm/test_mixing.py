"""The source mix: targets, limits, repeatability."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from corpus import documents, odd_rows, prose, row
from pyspark.sql import functions as F

from tripline.llm.mixing import mix, mixed_documents, schedule


def filled(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out what is left, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-6 and open_:
        share, left = left / sum(w[s] for s in open_), 0.0
        for s in sorted(open_, key=str):
            target[s] += share * w[s]
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_.discard(s)
    return target


def corpus():
    rng = random.Random(9)
    count = {"a": 10, "b": 200, "c": 90, "É": 30, None: 60, "big": 500, "one": 1}
    return [row(10_000 + 1000 * k + i, prose(rng, rng.randint(1, 300)), s) for k, (s, n) in enumerate(count.items()) for i in range(n)] + odd_rows()


def test_sources_come_near_their_targets(spark):
    docs = corpus()
    rows = mix(documents(spark, docs)).collect()
    assert len(rows) == len(docs)
    sizes, taken, target, source = Counter(), Counter(), {}, {d[0]: d[3] for d in docs}
    for d in docs:
        sizes[d[3]] += len((d[1] or "").split())
    for r in rows:
        s = source[r.doc_id]
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken <= 3 * r["size"] and r.source_size == sizes[s]
    brute = filled(sizes)
    for s in brute:
        assert target[s] == pytest.approx(brute[s], rel=1e-6)
        assert taken[s] == pytest.approx(target[s], rel=0.03, abs=3)


def test_reruns_agree_however_the_rows_are_dealt(spark):
    docs = documents(spark, corpus())
    first, second = (sorted(map(repr, mix(d).collect())) for d in (docs, docs.repartition(7, "text")))
    assert first == second


def test_every_stretch_of_the_schedule_is_mixed(spark):
    targets = spark.createDataFrame([(0, 10_000, 5000.0, 10), (1, 10_000, 2000.0, 10), (2, 500, 1000.0, 10)], "s long, source_size long, target double, step long")
    slots = schedule(targets, 10).collect()
    stretches = defaultdict(Counter)
    for r in slots:
        stretches[r.slot // 80][r.s] += 1
    assert all(abs(c[0] - 50) <= 4 and abs(c[1] - 20) <= 4 and abs(c[2] - 10) <= 4 for c in stretches.values())
    assert max(Counter(r.block for r in slots if r.s == 2).values()) <= 3


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, corpus())
    out = mixed_documents(docs)
    assert out.schema == docs.schema
    words = out.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert words == pytest.approx(sum(len((d[1] or "").split()) for d in corpus()), rel=0.1)
    assert mixed_documents(documents(spark, [])).count() == 0 and mix(documents(spark, [])).count() == 0


def test_mixed_documents_hold_the_words_that_the_mix_takes(spark):
    rng = random.Random(7)
    # One source is a single long document, of which the mix takes less than half.
    docs = [row(i, prose(rng, 50 + i), "b") for i in range(40)] + [row(100, prose(rng, 9000), "c"), row(101, "few words", "a")]
    df, texts = documents(spark, docs), {d[0]: d[1] for d in docs}
    want = {r.doc_id: r.taken for r in mix(df).collect() if r.taken}
    got = Counter()
    for r in mixed_documents(df).collect():
        assert texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        got[r.doc_id] += len(r.text.split())
    assert got == want and 0 < want[100] < 4500
