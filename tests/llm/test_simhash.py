"""SimHash near-duplicates against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from corpus import documents, odd_rows, prose, row

from tripline.llm.simhash import fingerprint_links, keep_one_of_each, near_documents, near_pairs


def brute_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall("[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def classes(ids, linked):
    """Smallest id reachable, by repeated passes over all pairs."""
    least = dict(ids)
    while True:
        new = {a: min([least[a], *(least[b] for b in least if linked(a, b))]) for a in least}
        if new == least:
            return least
        least = new


def near_corpus():
    rng = random.Random(2)
    texts = [prose(rng, 150) for _ in range(15)]
    for base in list(texts[:5]):
        for _ in range(6):
            w = base.split(" ")
            w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    return [row(i, t) for i, t in enumerate(texts)] + [row(100, texts[0]), row(101, ""), row(102, None), row(103, "two words")]


def test_documents_match_brute_force(spark):
    docs = near_corpus()
    prints = {d[0]: brute_fingerprint(d[1]) for d in docs}
    least = classes({i: i for i in prints}, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_documents(documents(spark, docs)).collect()}
    assert found == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert len({c for _, c in found.values()}) < len(docs) - 10


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_planes_find_the_pairs_of_each_bucket(radius):
    rng = np.random.default_rng(radius)
    sizes = np.array([200, 90, 5, 5, 2, 1])
    values = rng.integers(0, 1 << 63, sizes.sum(), dtype=np.uint64)
    for i in range(0, len(values) - 9, 3):
        values[i + 7] = values[i] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)))
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    brute = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
             if bucket[i] == bucket[j] and int(values[i] ^ values[j]).bit_count() <= radius}
    assert set(zip(*(x.tolist() for x in near_pairs(values, sizes, radius)))) == brute


def test_large_buckets_are_split_without_losing_links(spark):
    # Fingerprints that all share three of the four parts, each one bit from the next.
    chain = [(1 << k) - 1 for k in range(16)] + [3 << 40]
    prints = spark.createDataFrame([(x,) for x in chain], "fp long")
    for block in (3, 1024):
        links = fingerprint_links(prints, 1, block=block).collect()
        least = classes({x: x for x in chain}, lambda a, b: any({a, b} == {r.a, r.b} for r in links))
        assert set(least.values()) == {0, 3 << 40}


def test_odd_rows_keep_one_of_each_and_their_columns(spark):
    docs = documents(spark, odd_rows())
    kept = keep_one_of_each(docs)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(7) == 1 and {3, 4, 6, 8} <= set(ids) and 1 in ids and not {2, 5} & set(ids)
    assert keep_one_of_each(documents(spark, [])).count() == 0
