"""Reordered texts against a plain construction, and restored from their output."""

from __future__ import annotations

import hashlib
import random
import re

from corpus import documents, odd_rows, prose, row
from pyspark.sql import functions as F

from tripline.llm.fill_in_middle import checksums, fill_in_middle, frame_texts, texts_of


def brute(doc_id, text, percent=100, suffix_first=50):
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(k in text for k in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def rows_to_move():
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(1, 400)) + "\n" * rng.randint(0, 2) for _ in range(150)]
    texts += ["\n" * 50, "é\nü", "a <P> b\nc", "one\r\ntwo three", "ends\n"]
    return [*odd_rows(), *(row(100 + i, t) for i, t in enumerate(texts))]


def test_texts_are_moved_at_line_ends_and_come_back(spark):
    rows = rows_to_move()
    for size, percent in ((1 << 16, 100), (40, 100), (7, 60)):
        moved = fill_in_middle(frame_texts(documents(spark, rows), size), percent=percent).cache()
        got = sorted(map(tuple, moved.select(F.coalesce("doc_id", F.lit(-1)), "lines", "form", "prefix_chars", "middle_chars", texts_of("output")).collect()), key=repr)
        assert got == sorted(((-1 if r[0] is None else r[0], *brute(r[0], r[1] or "", percent)) for r in rows), key=repr)
        sums = sorted((r.output_sha256, r.restored_sha256) for r in checksums(moved).collect())
        assert sums == sorted((hashlib.sha256(brute(r[0], r[1] or "", percent)[-1].encode()).hexdigest(),
                               hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
        moved.unpersist()


def test_no_documents(spark):
    assert checksums(fill_in_middle(frame_texts(documents(spark, [])))).collect() == []
