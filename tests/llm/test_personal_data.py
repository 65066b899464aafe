"""Personal data in texts.  All identifiers here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from corpus import documents, odd_rows, row
from hypothesis import given, settings
from hypothesis import strategies as st

from tripline.llm.personal_data import KINDS, added_spans, personal_data, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(d):
    return sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(reversed(d))) % 10 == 0


def brute(text):
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(d) <= 19 and luhn(d), "phone": 10 <= len(d) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return sorted(found)


@settings(max_examples=600, deadline=None)
@given(st.text("a@.-+ 0125()x%é", max_size=40))
def test_plain_spans_follow_the_patterns(text):
    assert plain_spans(text) == brute(text)


def test_luhn_numbers_are_found():
    assert [k for _, k, _ in plain_spans("4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999, 1.2.3.400")] == [2, 3]


@pytest.mark.parametrize(("text", "kind", "source"), [
    ("write to jane [at] mail [dot] example [dot] com now", "email", "jane [at] mail [dot] example [dot] com"),
    ("write to jane at example dot com now", "email", "jane at example dot com"),
    ("é jаne@exаmple.com.", "email", "jаne@exаmple.com"),  # Cyrillic letters
    ("host １０.0.0.７ up", "ip", "１０.0.0.７"),
    ("call plus one five five five zero one zero nine nine nine nine today", "phone", "plus one five five five zero one zero nine nine nine nine"),
    ("pay four one one one 1111 1111 one one one one please", "card", "four one one one 1111 1111 one one one one"),
    ("host one nine two dot one six eight dot zero dot one is up", "ip", "one nine two dot one six eight dot zero dot one"),
    ("host 10.0.zero.one is up", "ip", "10.0.zero.one"),
    ("host one.two.three.4 is up", "ip", "one.two.three.4"),
    ("call +1 415 555 01 nine nine today", "phone", "+1 415 555 01 nine nine"),
    ("call +1 four 15 555 0199 today", "phone", "+1 four 15 555 0199"),
    ("ja\u200bne@exa\u00admple.com", "email", "ja\u200bne@exa\u00admple.com"),
])
def test_disguises_map_back_to_the_source(text, kind, source):
    start = text.index(source)
    assert (start, KINDS.index(kind), start + len(source)) in added_spans(text, plain_spans(text))


@pytest.mark.parametrize("text", ["meet me at example.com today", "one two three go", "look at the red dot there", "he was at home. dot", "Über étage çà"])
def test_clean_texts_stay_clean(text):
    assert plain_spans(text) == [] and added_spans(text, []) == []


@pytest.mark.parametrize("text", ["call +1 415 555 0199 one more time", "pay 4111 1111 1111 1111 two times", "at 5 one two.lee@example.com", "x 10.0.0.1 one two"])
def test_a_few_spelled_digits_leave_complete_identifiers_alone(text):
    assert len(plain_spans(text)) == 1 and added_spans(text, plain_spans(text)) == []


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "a@" * 100_000, "one " * 80_000, " " * 200_000, "one." * 80_000, "1 one x " * 40_000, "one dot " * 40_000, "( at" * 60_000):
        plain = plain_spans(text)
        added_spans(text, plain)


def test_odd_documents(spark):
    found = personal_data(documents(spark, [*odd_rows(), row(50, "x@y.zz")]))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(odd_rows()) + 1 and rows[50].spans == "email:0:6" and rows[50].n_email == 1 and rows[1].spans == ""
    assert personal_data(documents(spark, [])).collect() == []
