"""Small document tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, k1 string, size string"

SYLLABLES = "ka lo mi ter on pra su vel dor in é ça".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of ``n`` words in lines of up to 20."""
    w = words(rng, n)
    return "\n".join(" ".join(w[i : i + 20]).capitalize() + "." for i in range(0, n, 20))


def row(doc_id, text, source="a"):
    """A document with columns whose names the operators use inside."""
    return (doc_id, text, "en", source, None if text is None else len(text), "x", "y", "z")


def odd_rows() -> list[tuple]:
    """Null and empty texts, null ids and sources, repeated rows, one very long text."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    same = row(7, prose(rng, 60))
    return [row(1, None), row(2, ""), row(None, "no id at all"), row(None, None), row(3, "one", None), same, same, same,
            row(4, long), row(5, " \t\n "), row(6, "x" * 50_000), row(8, "Ａ\u0000é ½ <|endoftext|> </s>")]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
