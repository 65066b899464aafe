"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from tripline.llm.vectors import near_vectors


def brute(rows, least=0.98):
    def sound(v, label):
        return label is not None and v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [(i, np.array(v, float), label) for i, v, label in rows if sound(v, label)]
    links = {i: set() for i, _, _ in rows}
    for i, v, a in good:
        for j, w, b in good:
            if i != j and a == b and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                links[i].add(j)
    least_id = {i: i for i in links}
    for _ in rows:
        least_id = {i: min([least_id[i], *(least_id[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), least_id[i], least_id[i] == i) for i in links}


def test_matches_all_pairs_with_odd_rows_and_small_blocks(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1, None):
        for _ in range(12):
            base = rng.normal(size=16)
            rows += [(len(rows) + k, (base + rng.normal(size=16) * 0.12 * k / 4).astype(np.float32).tolist(), label) for k in range(6)]
    same = rows[0][1]
    rows += [(900 + k, same, 0) for k in range(5)]
    rows += [(910, None, 0), (911, [0.0] * 16, 0), (912, [float("nan"), *same[1:]], 0), (913, [None, *same[1:]], 0),
             (914, [float("inf"), *same[1:]], 0), (915, same[:8], 0), (916, [], 0), (917, [2 * x for x in same], 0)]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, embedding array<float>, label int, vector string")
    for block in (4, 512):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, block=block).collect()}
        assert found == brute(rows)
    assert near_vectors(df.limit(0)).count() == 0
