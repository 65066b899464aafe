"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

In byte-pair encoding, the tokens of a prefix are those of a shorter prefix
plus one last token.  So the count at each position follows from an earlier
one: find the last token that the encoding would keep beside the token before
it, and add one.  The stored counts then answer how many tokens any truncated
text has, or how much of a text fits a budget, without encoding it again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The mark that the vocabulary uses for a space.
SPACE = "▁"


class PrefixCounter:
    """Token counts of prefixes under one sentencepiece byte-pair vocabulary.

    A text falls into units that encode on their own, as no piece of the vocabulary
    reaches from one into the next: spaces, then either letters or other characters.
    If there are pieces with letters and other characters, only spaces part units.
    Counts of up to ``remembered`` short units are kept for the next texts.
    """

    def __init__(self, model_file: str, remembered: int = 400_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.split = self._splitter()
        if model.encode("Ａ  ½", out_type=str)[-1:] == ["2"] or model.encode("a  b ", out_type=str)[-1:] != [SPACE]:
            raise ValueError("this vocabulary rewrites texts before it encodes them")
        # Lengths of the tokens that end in given characters, longest first, so that few are tried.
        ends: dict[str, set[int]] = {}
        for piece in self.scores:
            ends.setdefault(piece[-3:], set()).add(len(piece))
        self.ends, self.lengths = ends, {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered

    def _splitter(self):
        """What cuts a text into units: the finest way that leaves every piece whole."""
        digits = {c for p in self.scores for c in p if c.isnumeric() and not c.isalpha()}  # such as ², which isn't in \d
        other = "\\W\\d_" + "".join(sorted(digits))
        words_alone = f"{SPACE}*+(?:[^{other}]++|(?:[{other}](?<!{SPACE}))++)|{SPACE}++"
        for pattern in (words_alone, f"{SPACE}+[^{SPACE}]*+|[^{SPACE}]++"):
            split = re.compile(pattern).findall
            if all(len(split(p)) == 1 for p in self.scores):
                return split
        raise ValueError("this vocabulary has pieces that span words")

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether the encoding of ``a + b`` is just ``a`` (if not empty) and ``b``."""
        parts = list(a + b)
        while len(parts) > 1:
            merged = [(self.scores.get(x + y, -np.inf), -i) for i, (x, y) in enumerate(zip(parts, parts[1:]))]
            score, at = max(merged)
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        known = parts == ([a, b] if a else [b])
        if len(self.pairs) >= 500_000:
            self.pairs.clear()
        self.pairs[a, b] = known
        return known

    def _lengths(self, tail: str) -> tuple[int, ...]:
        """Lengths of the tokens that may end a stretch with the last three characters ``tail``."""
        found = set().union(*(self.ends.get(tail[i:], ()) for i in range(len(tail))))
        if len(self.lengths) >= 500_000:
            self.lengths.clear()
        self.lengths[tail] = known = tuple(sorted(found, reverse=True))
        return known

    def unit(self, unit: str) -> tuple[int, ...]:
        """Token counts of the prefixes of one unit, of 1, 2, ... characters."""
        known = self.units.get(unit)
        if known is not None:
            return known
        scores, pairs, lengths, counts, last = self.scores, self.pairs, self.lengths, [0], [""]
        for end in range(1, len(unit) + 1):
            tail = unit[end - 3 if end > 3 else 0 : end]
            for length in lengths.get(tail) or self._lengths(tail):
                start = end - length
                if start < 0:
                    continue
                token = unit[start:end]
                if token in scores:
                    pair = last[start], token
                    apart = pairs.get(pair)
                    if self._stay_apart(*pair) if apart is None else apart:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            else:  # a character outside the vocabulary: one token for each byte, which never merge
                counts.append(counts[-1] + len(unit[end - 1].encode()))
                last.append("")
        known = tuple(counts[1:])
        if len(unit) <= 64:
            if len(self.units) >= self.remembered:
                self.units.clear()
            self.units[unit] = known
        return known

    def _units(self, text: str) -> list[tuple[int, ...]]:
        # The encoder puts one space before a text that isn't empty.
        known, make = self.units.get, self.unit
        return [known(u) or make(u) for u in self.split(SPACE + text.replace(" ", SPACE))] if text else []

    def totals(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the whole text, and characters of its longest prefix of at most ``limit`` tokens."""
        units = self._units(text)
        ends = list(accumulate([u[-1] for u in units]))
        total = ends[-1] if ends else 0
        if total <= limit:
            return total, len(text)
        at = bisect_left(ends, limit + 1)  # the unit in which the limit is passed; each unit has a token at least
        before = ends[at - 1] if at else 0
        within = max((i for i, n in enumerate(units[at], 1) if before + n <= limit), default=0)
        return total, max(0, sum(map(len, units[:at])) + within - 1)

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of all prefixes, of 0, 1, 2, ... characters."""
        units = self._units(text)
        if not units:
            return np.zeros(1, np.int32)
        before = np.repeat(np.cumsum([0] + [u[-1] for u in units[:-1]]), [len(u) for u in units])
        counts = np.concatenate([np.array(u) for u in units]) + before
        counts[0] = 0  # the empty prefix has no space before it
        return counts.astype(np.int32)


@lru_cache(maxsize=2)
def counter(model_file: str) -> PrefixCounter:
    """The counter of a vocabulary file, one for each Python worker."""
    return PrefixCounter(model_file)


def token_totals(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Columns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars``.

    ``n_tokens`` counts the whole text; ``fit_chars`` is the length in characters
    of its longest prefix of at most ``limit`` tokens.  A null text counts as
    empty and has no tokens; repeated rows each give a row.
    """
    @F.pandas_udf("n_tokens long, fit_chars long")
    def totals(texts: pd.Series) -> pd.DataFrame:
        count = counter(model_file)
        return pd.DataFrame([count.totals(t or "", limit) for t in texts], columns=["n_tokens", "fit_chars"])

    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), totals("text").alias("found")
    ).select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > limit).alias("over_limit"), "found.fit_chars")


def prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Columns ``doc_id`` and ``counts``: ``counts[k]`` is the token count of the first k characters.

    Written once, the table answers any truncation or budget question with
    :func:`tokens_of_prefix` and :func:`chars_within`.  A null text counts as empty.
    """
    def counts(batches):
        count = counter(model_file)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):  # a row at a time: 4 bytes a character
                found = pa.ListArray.from_arrays(pa.array([0, len(c := count.prefixes(text.as_py() or ""))], pa.int32()), pa.array(c))
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], pa.int64()), found], ["doc_id", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counts, "doc_id long, counts array<int>")


def tokens_of_prefix(counts, chars):
    """Tokens of the first ``chars`` characters, from stored counts; of the whole text if it is shorter."""
    return F.element_at(counts, F.least(chars + 1, F.size(counts)).cast("int"))


def chars_within(counts, budget):
    """Length of the longest prefix of at most ``budget`` tokens, from stored counts."""
    fits = F.transform(counts, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
