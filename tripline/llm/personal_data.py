"""Find personal data in texts, also where it is disguised, at its place in the source.

Identifiers are matched in the text as it stands, and again in a normalised text
in which lookalike letters and digits, spelled digits and written-out "at" and
"dot" are resolved.  The normalised text remembers which source characters each
stretch came from, so matches there map back to the source.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets that look like the Latin letters below them.
LOOKALIKES = dict(zip("АВСЕНІЈКМОРЅТХУаеіјорсѕухԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵɡ",
                      "ABCEHIJKMOPSTXYaeijopcsyxdhqwABEZHIKMNOPTYXovg"))
#: Full-width forms of the printable ASCII characters, and other marks for "@" and ".".
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-"}
#: Characters that take no room and are dropped.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DIGITS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_digit = rf"(?:{'|'.join(DIGITS)})"
_dot = r"(?:\s{0,3}[\[({<]\s{0,3}dot\s{0,3}[\])}>]\s{0,3}|\s{1,3}dot\s{1,3})"
#: What may part the digits of one number.
_gap = r"[\s.,()-]{0,3}"
#: What is rewritten.  A bare "at" counts only before a name with a written-out dot; for spelled digits see :meth:`Normalised.counts`.
DISGUISE = re.compile(
    rf"(?P<odd>[{re.escape(''.join(LOOKALIKES) + INVISIBLE)}]+)"
    rf"|(?P<at>\s{{0,3}}[\[({{<]\s{{0,3}}at\s{{0,3}}[\])}}>]\s{{0,3}}|\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}{_dot}))"
    rf"|(?P<dot>{_dot})"
    rf"|(?P<digits>\b(?:plus[\s-]{{1,3}})?{_digit}\b(?:[\s,-]{{1,3}}{_digit}\b)*)",
    re.IGNORECASE,
)
#: A cheap sign that a text may hold a disguise.
SIGN = re.compile(rf"[{re.escape(''.join(LOOKALIKES) + INVISIBLE)}]|(?i:\bdot\b)|[\[({{<]\s{{0,3}}(?i:at)\b|(?i:\b{_digit}{_gap}(?:{_digit}\b|\d))|\d{_gap}(?i:{_digit})\b")
#: What stands before or after a few spelled digits that belong to a number: a figure, or (after) a written-out dot or two more digits.
FIGURE_BEFORE = re.compile(rf"\d{_gap}\Z")
FIGURE_AFTER = re.compile(rf"(?:{_gap}{_digit}\b){{0,18}}{_gap}\d", re.IGNORECASE)
NUMBER_AFTER = re.compile(rf"(?:{_gap}{_digit}\b){{0,18}}{_dot}|(?:{_gap}{_digit}\b){{2}}", re.IGNORECASE)
_resolved = str.maketrans(LOOKALIKES | dict.fromkeys(INVISIBLE, ""))

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written: (start, place of the kind in KINDS, end), in order."""
    found, past, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at), at
        while domain and start > past and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            past = domain.end()
            found.append((start, 0, past))
        at = text.find("@", max(past, at + 1))
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Normalised:
    """A text with its disguises resolved, and the way back to the source."""

    def __init__(self, text: str, plain: list[Span] = ()):
        parts, self.at, self.source, past, length = [], [0], [(0, False)], 0, 0
        starts, ends, number = [s for s, _, _ in plain], list(accumulate((e for _, _, e in plain), max)), -9
        for m in DISGUISE.finditer(text):
            kind = m.lastgroup
            if kind == "digits" and not self.counts(text, m, number, starts, ends):
                continue
            if kind in ("digits", "dot"):
                number = m.end()
            if kind == "odd":
                new = m[0].translate(_resolved)
            elif kind == "digits":
                new = "+" * m[0].lower().startswith("plus") + "".join(DIGITS[w] for w in re.findall(_digit, m[0].lower()))
            else:
                new = "@" if kind == "at" else "."
            same = kind == "odd" and len(new) == len(m[0])  # character for character
            parts += text[past : m.start()], new
            length += m.start() - past
            self.at.append(length)
            self.source.append((m.start(), not same))
            length, past = length + len(new), m.end()
            self.at.append(length)
            self.source.append((past, False))
        self.text = "".join([*parts, text[past:]])

    @staticmethod
    def counts(text: str, m: re.Match, number: int, starts: list[int], ends: list[int]) -> bool:
        """Whether spelled digits are part of a number: three or more are, and fewer beside another part of one.

        ``number`` is where the last resolved digit or dot ended.  ``starts`` and
        ``ends`` are those of the identifiers as written, which are complete: fewer
        than three digits inside or beside one don't change it.
        """
        start, end = m.span()
        if len(re.findall(_digit, m[0], re.IGNORECASE)) > 2:
            return True

        def written(room: int) -> bool:
            before = bisect_left(starts, end + room)
            return before > 0 and ends[before - 1] > start - room

        if written(0):
            return False
        if start - number <= 3 and not text[number:start].strip(" \t\r\n.,()-") or NUMBER_AFTER.match(text, end):
            return True
        return bool(FIGURE_BEFORE.search(text[max(0, start - 4) : start]) or FIGURE_AFTER.match(text, end)) and not written(4)

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a span of the normalised text; resolved words count whole."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        begin, whole = self.source[first]
        stop, whole_end = self.source[last]
        return (begin if whole else begin + start - self.at[first]), (self.source[last + 1][0] if whole_end else stop + end - self.at[last])


def added_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, at their source places."""
    if not SIGN.search(text):
        return []
    normal = Normalised(text, plain)
    found = {(begin, kind, stop) for start, kind, end in plain_spans(normal.text) for begin, stop in [normal.back(start, end)]}
    return sorted(x for x in found if not any(k == x[1] and s <= x[0] and x[2] <= e for s, k, e in plain))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document how many of each kind it holds, and where.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) of plain and
    disguised identifiers, by start and then kind; ``base_sha256`` is the SHA-256
    of the same list of the plain ones.  A partly disguised identifier whose plain part
    counts by itself is listed twice, as found and whole.  A null text counts as empty, with no
    spans; repeated rows each give a row.
    """
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            spans = sorted(plain + added_spans(text or "", plain))
            kinds = [kind for _, kind, _ in spans]
            rows.append((*map(kinds.count, range(4)), hashlib.sha256(_written(plain).encode()).hexdigest(), _written(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
