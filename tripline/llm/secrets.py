"""Find credentials in texts: those that patterns show, and others of the same formats.

Passwords and tokens written after their name, access keys and long hexadecimal
numbers are found by patterns, which also label them by kind.  From a bounded sample
of them a probabilistic automaton is inferred for each kind: the prefix tree of its
values, with states merged where the same characters follow about equally often.
Two more are inferred from ordinary long tokens, without and with digits.  Every other long token is
then scored by how likely each automaton makes it, and reported where a credential
format explains it far better than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Ordinary tokens without and with digits, against which the kinds are weighed.
ORDINARY = ("word", "figure")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST = 12
#: Long tokens that may be credentials; marks at their ends are left out.
TOKEN = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9=]")

#: The most values a kind's automaton learns from, the longest of them, and the fewest.
SAMPLE, LONGEST, FEWEST = 1000, 128, 20
#: Log-odds from which a token counts as a credential (a thousand to one).
ODDS = math.log(1000)

Span = tuple[int, int, int]


class Automaton:
    """A probabilistic automaton over characters, inferred by merging states of a prefix tree.

    State ``s`` was passed ``passed[s]`` times, ended ``ended[s]`` values and goes on by
    ``steps[s]``: character -> [next state, times].
    """

    def __init__(self, values: list[str], certainty: float = 0.05):
        self.passed, self.ended, self.steps = [0], [0], [{}]
        for value in sorted(values):
            state = 0
            for char in value:
                self.passed[state] += 1
                step = self.steps[state].setdefault(char, [len(self.steps), 0])
                if step[0] == len(self.steps):
                    self.passed.append(0), self.ended.append(0), self.steps.append({})
                step[1] += 1
                state = step[0]
            self.passed[state] += 1
            self.ended[state] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / certainty))
        self._merge_states()
        self._weigh()
        #: What 99 % of the values reach, less a tenth, as new values vary more.
        self.usual = 1.1 * float(np.quantile([self.per_character(v) for v in values], 0.01))

    def _merge_states(self) -> None:
        """Settle states breadth first; each new one joins the first settled state it is compatible with."""
        settled, waiting = [0], [(0, char) for char in sorted(self.steps[0])]
        for state, char in waiting:  # grows while it is walked
            new = self.steps[state][char][0]
            if new in settled:
                continue
            same = next((old for old in settled if self._alike(old, new)), None)
            if same is None:
                settled.append(new)
                waiting += [(new, c) for c in sorted(self.steps[new])]
            else:
                self.steps[state][char][0] = same
                self._fold(same, new)
                # Folding may have given settled states new ways on.
                waiting += [(s, c) for s in settled for c in sorted(self.steps[s]) if self.steps[s][c][0] not in settled]
        self.settled = settled

    def _differ(self, few: int, of: int, other: int, of_other: int) -> bool:
        """Whether two shares are too far apart to come from one distribution (Hoeffding's bound)."""
        return abs(few / of - other / of_other) > self.bound * (of**-0.5 + of_other**-0.5)

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m, ways, others = self.passed[a], self.passed[b], self.steps[a], self.steps[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for char in ways.keys() | others.keys():
                way, other = ways.get(char), others.get(char)
                if self._differ(way[1] if way else 0, n, other[1] if other else 0, m):
                    return False
                if way and other:
                    pairs.append((way[0], other[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a state that is still a tree to another state."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.passed[into] += self.passed[tree]
            self.ended[into] += self.ended[tree]
            for char, (after, times) in self.steps[tree].items():
                step = self.steps[into].get(char)
                if step is None:
                    self.steps[into][char] = [after, times]
                else:
                    step[1] += times
                    pairs.append((step[0], after))

    def _weigh(self, unseen: float = 0.1, characters: int = 67) -> None:
        """Turn counts into log-probabilities; characters never seen in a state keep a little."""
        self.ways, self.ends, self.others = {}, {}, {}
        for s in self.settled:
            total = self.passed[s] + unseen * (characters + 1)
            self.ways[s] = {c: (after, math.log((times + unseen) / total)) for c, (after, times) in self.steps[s].items()}
            self.ends[s] = math.log((self.ended[s] + unseen) / total)
            self.others[s] = math.log(unseen / total)
        del self.passed, self.ended, self.steps

    def log_likelihood(self, value: str) -> float:
        state, total = 0, 0.0
        for char in value:
            way = self.ways[state].get(char)
            if way is None:  # go on from the start
                total += self.others[state]
                state = 0
            else:
                state, total = way[0], total + way[1]
        return total + self.ends[state]

    def per_character(self, value: str) -> float:
        return self.log_likelihood(value) / (len(value) + 1)

    def fits(self, value: str) -> bool:
        """Whether a value is as likely as those that the automaton was inferred from."""
        return self.per_character(value) >= self.usual


def plain_spans(text: str) -> list[tuple[Span, str]]:
    """Credentials that the patterns show: (start, place of the kind in KINDS, end) and the value, in order."""
    found = [((m.start(), 0, m.end()), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST]
    found += [((m.start(), 1, m.end()), m[0]) for m in ACCESS.finditer(text)]
    found += [((m.start(), 2, m.end()), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, plain: list[tuple[Span, str]]) -> list[tuple[int, str]]:
    """Long tokens that touch none of the spans, with their places."""
    tokens = [(m.start(), m[0]) for m in TOKEN.finditer(text)]
    if not plain:
        return tokens
    taken = np.array([(s, e) for (s, _, e), _ in plain])
    return [(at, t) for at, t in tokens if not ((taken[:, 0] < at + len(t)) & (at < taken[:, 1])).any()]


def labelled_values(docs: DataFrame) -> DataFrame:
    """``kind`` and ``value`` of the credentials and other long tokens of all documents.

    A credential of digits alone says nothing of its format and is left out: cards and
    phones are as long.
    """
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def values(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            found = {(KINDS[kind], value) for (_, kind, _), value in plain if not value.isdigit()}
            found |= {(ORDINARY[any(map(str.isdigit, t))], t) for _, t in other_tokens(text or "", plain)}
            rows.append([{"kind": k, "value": v} for k, v in sorted(found) if len(v) <= LONGEST])
        return pd.Series(rows, dtype=object)

    return docs.select(F.explode(values("text")).alias("found")).select("found.*")


def learn_formats(docs: DataFrame, sample: int = SAMPLE) -> dict[str, tuple[Automaton, float]]:
    """An automaton for each kind of credential and of ordinary token, and the log of how often each occurs.

    Counts cover all documents.  An automaton learns from at most ``sample`` values of up
    to 128 characters: hashes deal the values of a kind into that many groups, and each
    group gives one, so the choice depends on the values alone and any number of rows is
    reduced inside its task.  Kinds with fewer than 20 such values get none.  Ordinary
    tokens that a credential's format explains as well as its own values don't count as
    ordinary.
    """
    value = F.col("value")
    chosen = (
        labelled_values(docs)
        .groupBy("kind", F.pmod(F.xxhash64(value), F.lit(sample)).alias("group"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64(value, F.lit("pick")), value)).alias("first"))
        .select("kind", "n", "first.value").collect()
    )
    times = Counter()
    for row in chosen:
        times[row.kind] += row.n
    picked = {kind: [row.value for row in chosen if row.kind == kind] for kind in times}
    formats = {kind: Automaton(picked[kind]) for kind in KINDS if len(picked.get(kind, ())) >= FEWEST}
    credentials = list(formats.values())
    for kind in ORDINARY:
        # Credentials without a name lie among the ordinary tokens, which must not learn their formats.
        values = [v for v in picked.get(kind, ()) if v.isdigit() or not any(a.fits(v) for a in credentials)]
        if len(values) >= FEWEST:
            formats[kind] = Automaton(values)
    return {kind: (automaton, math.log(times[kind])) for kind, automaton in formats.items()}


def format_of(token: str, formats: dict[str, tuple[Automaton, float]]) -> int | None:
    """The kind of credential that a token looks like, or None."""
    score = {kind: weight + automaton.log_likelihood(token) for kind, (automaton, weight) in formats.items()
             if kind in ORDINARY or automaton.fits(token)}
    ordinary = [score.pop(kind) for kind in ORDINARY if kind in score]
    best = max(score, key=score.get, default=None)
    return KINDS.index(best) if best and ordinary and score[best] - max(ordinary) > ODDS else None


def find_secrets(docs: DataFrame, formats: dict[str, tuple[Automaton, float]]) -> DataFrame:
    """Per document the places of its credentials, by start and then kind.

    ``found`` lists kind, start and end (code points, end exclusive) of each; ``added``
    marks those that only their format shows.  A value after its name counts from the
    name on.  A null text counts as empty; repeated rows each give a row.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long, added: boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            spans = [(*span, False) for span, _ in plain]
            for at, token in other_tokens(text or "", plain):
                kind = format_of(token, formats)
                if kind is not None:
                    spans.append((at, kind, at + len(token), True))
            rows.append([{"kind": KINDS[k], "start": s, "end": e, "added": new} for s, k, e, new in sorted(spans)])
        return pd.Series(rows, dtype=object)

    return docs.select("doc_id", find("text").alias("found"))


def secret_report(found: DataFrame) -> DataFrame:
    """One line per document of :func:`find_secrets`: how many of each kind, and all places as text.

    ``spans`` joins ``kind:start:end`` by commas; ``base_sha256`` is the SHA-256 of the
    same list of the credentials that patterns show.
    """
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(of_kind, KINDS),
        F.sha2(written(F.filter("found", lambda s: ~s["added"])), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
