"""Score texts for toxicity with a factorization machine over hashed terms.

The model adds a weight for each term that a text has and, for each pair of its
terms, the product of their factors.  So it learns that an insult beside the name
of a group weighs more than the two apart, which added weights miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms are hashed into so many places, which bounds what a text of any length sends to the driver.
PLACES = 1 << 20
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms (below ``PLACES``) of a whole text's lower-cased words."""
    words = TERM.findall((text or "").lower().encode())
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % PLACES)


def _places(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Places in the sorted ``known`` of those ``found`` that it has."""
    if not len(known):
        return np.zeros(0, np.int64)
    at = np.searchsorted(known, found)
    return at[known[np.minimum(at, len(known) - 1)] == found]


@dataclass
class Model:
    """Weights and factors of the known terms, which are sorted."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability of toxicity of a text with the terms ``found``."""
        at = _places(self.terms, found)
        pull = self.factors[at]
        pairs = 0.5 * float((pull.sum(0) ** 2 - (pull**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray, least: int, most: int) -> np.ndarray:
    """The ``most`` terms, of ``least`` texts or more, whose share of toxic texts is furthest from the others' in standard errors.

    Terms more common in toxic texts come first, then the others, the furthest first in both.
    """
    known, place, counts = np.unique(np.concatenate([*texts, np.zeros(0, np.uint32)]), return_inverse=True, return_counts=True)
    with_label = np.bincount(place, np.repeat(toxic, [len(t) for t in texts]), len(known))
    share = toxic.mean() if len(toxic) else 0.0
    distance = (with_label - counts * share) / np.sqrt(counts * max(share * (1 - share), 1e-9))
    kept = np.flatnonzero(counts >= least)
    kept = kept[np.argsort(-np.abs(distance[kept]), kind="stable")[:most]]
    return known[np.concatenate([kept[distance[kept] > 0], kept[distance[kept] <= 0]])]


def terms_to_learn(texts: list[np.ndarray], toxic: np.ndarray, least: int, most: int, guides: int, beside: int) -> np.ndarray:
    """The ``most`` terms that tell toxic texts from others alone, and ``beside`` more for each of the ``guides`` most toxic terms.

    Those are the most telling among the texts with that term.  The second kind finds the name of a group that is as common in clean texts as in
    toxic ones, but makes a text with an insult toxic.
    """
    found = [telling_terms(texts, toxic, least, most)]
    for guide in found[0][:guides]:
        has = np.fromiter((guide in t for t in texts), bool, len(texts))
        found.append(telling_terms([t for t, h in zip(texts, has) if h], toxic[has], least, beside))
    return np.unique(np.concatenate(found))


def fit(texts: list[np.ndarray], toxic: np.ndarray, rank: int = 4, least: int = 5, most: int = 500, guides: int = 20, beside: int = 10,
        share: float = 0.2, epochs: int = 40, seed: int = 7) -> Model:
    """Fit a model to the terms of texts and their labels (0 or 1).

    Only the :func:`terms_to_learn` count.  The labels are weighted as if ``share``
    of the texts were toxic, so scores don't move with the number of rows of each
    label.  With labels of one kind, or none, every text gets that kind's score.
    """
    known = terms_to_learn(texts, toxic, least, most, guides, beside)
    ratio = toxic.mean() if len(toxic) else 0.0
    weight = np.where(toxic == 1, share / max(ratio, 1e-9), (1 - share) / max(1 - ratio, 1e-9))
    rng = np.random.default_rng(seed)
    size = len(known)
    # Row 0 is the bias; all parameters learn by Adam with one rate each.
    params = np.zeros((size + 1, rank + 1))
    params[1:, 1:] = rng.normal(0, 0.1, (size, rank))
    mean, spread, step = np.zeros_like(params), np.zeros_like(params), 0
    rows = [_places(known, t) + 1 for t in texts]
    for epoch in range(epochs if 0 < toxic.sum() < len(toxic) else 0):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            at = np.concatenate([rows[i] for i in batch])
            text = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            pull = params[at]
            sums = np.stack([np.bincount(text, pull[:, k], len(batch)) for k in range(rank + 1)], 1)
            squares = np.bincount(text, (pull[:, 1:] ** 2).sum(1), len(batch))
            logit = params[0, 0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
            error = weight[batch] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[batch]) / len(batch)
            slope = np.concatenate([error[text][:, None], error[text][:, None] * (sums[text, 1:] - pull[:, 1:])], 1)
            grad = np.stack([np.bincount(at, slope[:, k], size + 1) for k in range(rank + 1)], 1)
            grad[0, 0] = error.sum()
            grad[1:] += 3e-4 * params[1:]
            step += 1
            mean = 0.9 * mean + 0.1 * grad
            spread = 0.999 * spread + 0.001 * grad**2
            params -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    if not step:
        params[0, 0] = 10.0 if len(toxic) and toxic[0] else -10.0
        params[1:] = 0
    return Model(known, float(params[0, 0]), params[1:, 0].copy(), params[1:, 1:].copy())


def _terms_of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"toxic": batch["toxic"], "terms": [terms(t).astype(np.int64) for t in batch["text"]]})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id; those without an id are."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> Model:
    """Fit the model to at most ``per_label`` toxic and as many other labelled documents.

    Held-out documents and rows without a label are never used.  Of a larger set
    the documents with the smallest hashed ids are taken.  Only their hashed
    terms reach the driver.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(labels["doc_id"]))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    drawn = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for t in (0, 1)]
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id").select("toxic", "text")
        .mapInPandas(_terms_of_rows, "toxic int, terms array<long>").toPandas()
    ).sort_values("toxic", kind="stable", ignore_index=True)
    return fit([np.asarray(t, np.uint32) for t in sample["terms"]], sample["toxic"].to_numpy(np.float64))


def toxicity_score(model: Model):
    """A column function: the score (0 to 1) of a text column; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(terms(t)) for t in texts], dtype="float64")

    return score


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Columns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5), a row for each document."""
    score = toxicity_score(model)
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def reject_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without those of a score of 0.5 or more."""
    return docs.where(toxicity_score(model)(docs["text"]) < 0.5)
