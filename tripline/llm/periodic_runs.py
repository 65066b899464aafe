"""Find stretches of a text that repeat themselves over and over, word for word.

A run is a stretch of words with a period: every word equals the one ``period``
words before it.  Words that equal an earlier word at the same distance, one after
the other, form a diagonal.  One walk over the words keeps the length of every
diagonal that is under way, keyed by its lag, and emits a run as soon as a diagonal
that is long enough ends.

What keeps the walk sparse: a run of period ``q`` is at least ``2 * q`` and 12 words
long, so its diagonal matches at least ``max(12 - q, q)`` words.  Lags are therefore
handled in classes that double, and for lags from ``g`` to ``2 * g`` an earlier
occurrence counts only if the last ``g`` words recur there, not just one.  Most texts
repeat no six words within reach and end there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fewest words of a run, and of a diagonal that can become one.
SHORTEST, FEWEST_MATCHES = 12, 6

Run = tuple[int, int, int]  # start, length, period


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    number = dict(zip(words, range(len(words))))
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def _paired(numbers: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the stretches that start at each place and at ``shift`` places on."""
    pairs = numbers[:-shift] * (int(numbers.max()) + 1) + numbers[shift:]
    return np.unique(pairs, return_inverse=True)[1]


def _all_differ(numbers: np.ndarray, size: int) -> bool:
    """True only if no ``size`` words in a row recur anywhere; a sum of scrambled numbers stands for each stretch."""
    mixed, last = numbers.astype(np.uint64) + np.uint64(1), len(numbers) - size + 1
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(last, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + mixed[i : last + i]
    total.sort()
    return bool((total[1:] != total[:-1]).all())


def _recurring(stretches: np.ndarray, reach: int) -> np.ndarray:
    """Places whose stretch also starts fewer than ``reach`` places away, in order."""
    order = np.argsort(stretches, kind="stable")
    near = (np.diff(stretches[order]) == 0) & (np.diff(order) < reach)
    return np.sort(order[np.append(near, False) | np.insert(near, 0, False)])


def _walk(words: list[int], stretches: list[int], size: int, lags: tuple[int, int], places: list[int],
          known: dict[int, list[tuple[int, int]]]) -> list[Run]:
    """Runs whose period lies in ``lags``; ``stretches`` numbers the ``size`` words from each place.

    ``known`` holds the (period, end) of the runs with shorter periods by their start:
    a lag that is a multiple of such a period just finds that run again.
    """
    low, high = lags
    latest: dict[int, int] = {}  # where each stretch occurred last
    before: dict[int, int] = {}  # the occurrence before that one
    other: dict[int, int] = {}  # the latest one before it that follows another word
    active: dict[int, int] = {}  # matches so far, by lag
    runs, past = [], 0

    def emit(lag: int, end: int) -> None:
        length = active.pop(lag) + lag
        if length >= max(SHORTEST, 2 * lag):
            runs.append((end - length, length, lag))

    for place in places:
        end = place + size  # the words of this stretch end here
        if active:
            for lag in list(active):
                # Inside a diagonal every place recurs, so a gap between places ends it too.
                if past + 1 == end and words[end - 1] == words[end - 1 - lag]:
                    active[lag] += 1
                else:
                    emit(lag, past)
        past = end
        stretch, left = stretches[place], words[place - 1] if place else -1

        def follows(at: int) -> int:
            return words[at - 1] if at else -1

        earlier = latest.get(stretch, -1)
        before[place], latest[stretch] = earlier, place
        other[place] = earlier if earlier < 0 or follows(earlier) != left else other[earlier]
        # A diagonal begins where the words before the two stretches differ.
        at = other[place]
        while at >= 0 and place - at < high:
            lag = place - at
            if lag >= low and not any(lag % p == 0 and e >= end for p, e in known.get(at, ())):
                active[lag] = size
            at = before[at]
            if at >= 0 and follows(at) == left:
                at = other[at]
    for lag in list(active):
        emit(lag, past)
    return runs


def find_runs(numbers: np.ndarray) -> list[Run]:
    """All runs of a sequence of word numbers, by start and then period.

    A run can't be made longer and keep its period, which is the smallest it has.
    """
    if len(numbers) < SHORTEST or _all_differ(numbers, FEWEST_MATCHES):
        return []
    fours = _paired(_paired(numbers, 1), 2)
    stretches, size, lags = _paired(fours, 2), FEWEST_MATCHES, (1, 8)
    words, best = numbers.tolist(), {}
    known: dict[int, list[tuple[int, int]]] = {}
    while True:
        places = _recurring(stretches, lags[1])
        if len(places):
            for start, length, period in _walk(words, stretches.tolist(), size, lags, places.tolist(), known):
                if best.get((start, length), period) >= period:
                    best[start, length] = period
            known = {}
            for (start, length), period in best.items():
                known.setdefault(start, []).append((period, start + length))
        size, lags = lags[1], (lags[1], 2 * lags[1])
        if 2 * size > len(numbers):
            break
        stretches = _paired(fours, 4) if size == 8 else _paired(stretches, size // 2)
        if stretches.max() + 1 == len(stretches):
            break  # all differ, so longer ones don't recur either
    return sorted((start, length, period) for (start, length), period in best.items())


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs, by start and then period, and its words without their repeats.

    Words are what space, tab, line feed, vertical tab, form feed and carriage return
    part.  ``runs`` holds the start (a word number from 0), length and period of each;
    ``collapsed`` is the text's words, one space between them, less those that a run
    repeats.  A null text counts as empty, with no runs and an empty ``collapsed``;
    repeated rows each give a row.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = find_runs(word_numbers(words))
            kept = without_repeats(words, runs) if runs else words
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                         b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def longest_run(runs: Column) -> Column:
    """The longest run; of equally long ones the first, then that with the smaller period.  Null if there is none."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"),
                                                  r["length"].alias("length")))
    return F.array_min(ranked)


def run_report(found: DataFrame) -> DataFrame:
    """One line per document of :func:`periodic_runs`: the number of runs, the longest, and checksums of the runs and the collapsed text.

    ``exponent_milli`` is how many periods the longest run holds, in thousandths.
    """
    written = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(written, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = longest_run(F.col("runs"))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
