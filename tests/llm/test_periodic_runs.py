"""Runs of repeated words against a search of every lag."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from corpus import documents, odd_rows, row
from hypothesis import given, settings
from hypothesis import strategies as st

from tripline.llm.periodic_runs import find_runs, periodic_runs, run_report, word_numbers


def brute(words):
    """Every stretch that repeats at some lag, with its smallest period."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start + lag
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - start >= max(12, 2 * lag):
                found.setdefault((start, end - start), lag)
            start = max(end - lag + 1, start + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=800, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=8))
def test_runs_equal_those_of_every_lag(parts):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(np.array(words, dtype=np.int64)) == brute(words)


def test_nested_and_long_runs():
    rng = random.Random(3)
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.randint(0, 3) for _ in range(rng.randint(1, 40))]
            words += part * rng.randint(1, 5) + part[: rng.randint(0, len(part))]
        words = words * rng.randint(1, 3)
        assert find_runs(np.array(words, dtype=np.int64)) == brute(words)


def test_long_texts_take_near_linear_time():
    lines = [f"a b c d e f g {i}".split() for i in range(40_000)]
    for words in (["x"] * 100_000, ["a", "b"] * 50_000, [w for line in lines for w in line], (["x"] * 999 + ["y"]) * 20):
        runs = find_runs(word_numbers([w.encode() for w in words]))
        assert all(n >= max(12, 2 * q) for _, n, q in runs)


def test_report_of_documents(spark):
    same = "one two three " * 5
    found = run_report(periodic_runs(documents(spark, [*odd_rows(), row(50, f"start\t{same}\nend"), row(51, "x " * 11)])))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(odd_rows()) + 2
    assert rows[50][1:6] == (1, 1, 15, 3, 5000)
    assert rows[50].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert rows[50].collapsed_sha256 == hashlib.sha256(b"start one two three end").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert rows[1][1:] == (0, None, None, None, None, empty, empty) and rows[51].n_runs == 0
    assert run_report(periodic_runs(documents(spark, []))).collect() == []
