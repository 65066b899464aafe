"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints are stored vertically: plane k holds bit k of many fingerprints.
One XOR of two planes then compares that bit for 64 pairs at once, carry-save
counters add up the differing bits, and stretches in which every pair is past
the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.components import connected_components
from tripline.llm.rows import packed, row_keys, saved, spanning_links

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text.

    ASCII letters are lower-cased; shingles of ``words`` words are hashed with
    XXH64 (seed 42); a bit is 1 if it is set in over half the hashes.  A text of
    fewer words has one shingle, and one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of ``values``: row k holds bit k of each value, 64 values a word, with two spare words."""
    lanes = np.zeros((-(-len(values) // 64) + 2) * 64, np.uint64)
    lanes[: len(values)] = values
    planes = np.empty((64, len(lanes) // 64), np.uint64)
    for k in range(64):
        planes[k] = np.packbits((lanes >> np.uint64(k) & np.uint64(1)).astype(np.uint8), bitorder="little").view("<u8")
    return planes


def near_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in one bucket that differ in ``radius`` bits or fewer.

    ``values`` holds the buckets one after the other, the largest first;
    ``sizes`` has their lengths.  Turn k compares each value with the one k
    places on.
    """
    planes, row_sizes = bit_planes(values), np.repeat(sizes, sizes)
    after = row_sizes - (np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    counters = max(1, radius.bit_length())
    spare = (1 << counters) - 1 - radius
    found_a, found_b = [], []
    for k in range(1, int(sizes[0]) if len(sizes) else 0):
        lanes = int(np.searchsorted(-row_sizes, -k))  # rows of buckets with over k values
        outside = np.ones(-(-lanes // 64) * 64, np.uint8)
        outside[:lanes] = after[:lanes] <= k
        over = np.packbits(outside, bitorder="little").view("<u8").copy()
        at = np.flatnonzero(over != ALL)
        over = over[at]
        count = [np.full(len(at), ALL if spare >> i & 1 else 0, np.uint64) for i in range(counters)]
        word, bit = divmod(k, 64)
        for plane in range(64):
            own, there = planes[plane], at + word
            other = own[there] if not bit else own[there] >> np.uint64(bit) | own[np.minimum(there + 1, len(own) - 1)] << np.uint64(64 - bit)
            carry = own[at] ^ other
            for i in range(counters):
                count[i], carry = count[i] ^ carry, count[i] & carry
            over |= carry
            if plane % 8 == 7:
                open_ = over != ALL
                if not open_.all():
                    at, over, count = at[open_], over[open_], [c[open_] for c in count]
                if not len(at):
                    break
        if len(at):
            word_of, lane = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64))
            a = at[word_of] * 64 + lane
            found_a.append(a)
            found_b.append(a + k)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(found_a or none), np.concatenate(found_b or none)


def _bucket_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy().view(np.uint64)
            order = np.argsort(-sizes, kind="stable")
            starts = (np.cumsum(sizes) - sizes)[order]
            sizes = sizes[order]
            laid = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            values = values[laid]
            a, b = spanning_links(len(values), *near_pairs(values, sizes, radius))
            yield pa.RecordBatch.from_arrays([pa.array(values[x].view(np.int64)) for x in (a, b)], ["a", "b"])

    return links


def fingerprint_links(prints: DataFrame, radius: int, parts: int | None = None, block: int = 1024) -> DataFrame:
    """Links ``a``-``b`` that connect the same distinct fingerprints as all near pairs do.

    The 64 bits are cut into ``parts`` parts (default ``radius + 1``).  Two
    fingerprints within ``radius`` bits agree on at least ``parts - radius`` of
    them, so each such choice of parts is a table of buckets, and no pair is
    missed.  More parts make smaller buckets and more tables, for very large
    corpora.  A bucket of over ``block`` fingerprints is dealt to a task for
    each pair of its blocks.
    """
    parts = parts or radius + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(parts), parts - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    rows = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("t", "key"))
    large = (
        rows.groupBy("t", "key").count().where(F.col("count") > block)
        .select("t", "key", F.ceil(F.col("count") / block).alias("blocks"))
    )
    dealt = (
        rows.join(large, ["t", "key"], "left")
        .withColumn("own", F.pmod(F.xxhash64("fp", F.lit("block")), F.coalesce("blocks", F.lit(1))))
        .withColumn("with", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
            F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own")))))
    )
    buckets = (
        dealt.groupBy("t", "key", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))
        .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")
    )
    return buckets.mapInArrow(_bucket_links(radius), "a long, b long")


def _print_udf(words: int):
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return prints


def near_documents(docs: DataFrame, words: int = 3, radius: int = 3, parts: int | None = None) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint``, ``component_id`` and the row keys, one row per document.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked.
    ``component_id`` is the smallest ``doc_id`` reachable by links; it is null
    where every reachable id is.  Null and empty texts have fingerprint 0 and
    link like any other.  Only ids and fingerprints are shuffled, equal
    fingerprints are compared once, and an empty table gives no rows.
    """
    rows = saved(docs.select("doc_id", *row_keys(docs["doc_id"], docs["text"]), _print_udf(words)("text").alias("fp")))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    classes = connected_components(fingerprint_links(distinct, radius, parts)).withColumnRenamed("node", "fp")
    known = distinct.join(classes, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select("fp", "component", "component_id")
    return rows.join(known, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component", "k1", "k2"
    )


def keep_one_of_each(docs: DataFrame, words: int = 3, radius: int = 3, parts: int | None = None) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest id.

    Of repeated rows one stays; of a group without ids, one document stays.
    """
    found = near_documents(docs, words, radius, parts)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "k1", "k2")).alias("first")
    kept = found.groupBy("component").agg(first).select("first.k1", "first.k2")
    copies = Window.partitionBy("k1", "k2").orderBy("k1")
    return (
        packed(docs).join(kept, ["k1", "k2"])
        .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")
    )
