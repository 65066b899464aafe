"""Held-out accuracy of the toxicity model on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from corpus import documents, odd_rows, prose, row

from tripline.llm.toxicity import fit, reject_toxic, score_documents, terms, train

# Made-up insults and groups: only the two together are toxic.
INSULTS, GROUPS = ["zorgish", "blurky"], ["martians", "venusians"]


def corpus():
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(2400):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        w = prose(rng, rng.randint(5, 60)).split(" ")
        for extra in [rng.choice(INSULTS)] * insult + [rng.choice(GROUPS)] * group:
            w.insert(rng.randrange(len(w) + 1), extra)
        docs.append(row(i, " ".join(w)))
        labels.append((i, int(insult and group), "x"))
    return docs, labels + [(None, 1, "x"), (5000, 1, "x"), (3, None, "x"), (4, labels[4][1], "x")]


def test_pairs_of_terms_are_learnt(spark):
    docs, labels = corpus()
    df = documents(spark, docs + odd_rows())
    model = train(df, spark.createDataFrame(labels, "doc_id long, toxic int, text string"), per_label=600)
    rows = score_documents(df, model).collect()
    assert len(rows) == len(docs) + len(odd_rows())
    truth = {i: t for i, t, _ in labels[: len(docs)]}
    held = [r for r in rows if r.held_out and r.doc_id in truth and r.doc_id > 10]
    assert 300 < len(held) < 700 and sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    kept = reject_toxic(df, model)
    assert kept.schema == df.schema and 0.7 < kept.count() / len(rows) < 0.8


def made_up_texts(n, seed):
    """Half of the texts name a group.  Half of each half is toxic: by an insult if a group is named, else by a threat."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group, toxic = i % 2, i // 2 % 2
        insult, threat = (toxic, 0) if group else (rng.random() < 0.3, toxic)
        w = [f"w{rng.randrange(400)}" for _ in range(30)] + ["zorgish"] * insult + ["martians"] * group + ["crushya"] * threat
        out.append((terms(" ".join(w)), toxic if group or threat else 0))
    return [t for t, _ in out], np.array([y for _, y in out], float)


def test_a_group_name_that_tells_nothing_alone():
    model = fit(*made_up_texts(3000, 1), most=20)
    texts, toxic = made_up_texts(1000, 2)
    assert terms("martians")[0] in model.terms
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts, toxic)]) > 0.97
    assert model.score(terms("zorgish martians")) > model.score(terms("zorgish")) + 0.3


def test_scores_keep_their_level_with_fewer_toxic_rows():
    texts, toxic = made_up_texts(8000, 3)
    fewer = [i for i in range(len(texts)) if not toxic[i] or i % 5 < 1]
    test, _ = made_up_texts(400, 4)
    many, few = fit(texts, toxic), fit([texts[i] for i in fewer], toxic[fewer])
    assert np.mean([(many.score(t) >= 0.5) == (few.score(t) >= 0.5) for t in test]) > 0.95


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(documents(spark, odd_rows()), none)
    assert {r.predicted for r in score_documents(documents(spark, odd_rows()), model).collect()} == {0}
    assert score_documents(documents(spark, []), model).collect() == []
