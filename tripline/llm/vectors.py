"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import connected_components
from tripline.llm.rows import saved, spanning_links


def _signed(bits: int, tables: int, seed: int):
    """Add ``keys``: for each table, which side of its ``bits`` random planes a vector lies on."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            column = batch.column("vector")
            ends, flat = column.offsets.to_numpy(), column.flatten().to_numpy()
            sizes, keys = np.diff(ends), np.zeros((batch.num_rows, tables), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                planes = np.random.default_rng([seed, int(size)]).normal(size=(int(size), tables * bits))
                vectors = flat[(ends[rows] - ends[0])[:, None] + np.arange(size)]
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                keys[rows] = (vectors @ planes > 0).reshape(len(rows), tables, bits) @ weights
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * tables, keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    return add


def _bucket_links(least: float):
    """Compare the vectors of each bucket; see :func:`near_vectors` for what is counted where."""
    def compare(rows: pa.RecordBatch, table: int, crossing: bool):
        flat = rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)
        flat = flat / np.abs(flat).max(1, keepdims=True)
        norms = np.sqrt((flat * flat).sum(1))
        keys = rows.column("keys").flatten().to_numpy().reshape(rows.num_rows, -1)[:, :table]
        copies, own = rows.column("copies").to_numpy(), rows.column("own").to_numpy()
        links, a, b = np.zeros(rows.num_rows, np.int64), [], []
        for at in range(0, rows.num_rows, 256):
            part = slice(at, at + 256)
            near = flat[part] @ flat.T >= least * norms[part, None] * norms
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
            if crossing:
                near &= own[part, None] != own
            i, j = np.nonzero(near)
            first = ~(keys[at + i] == keys[j]).any(1)  # else an earlier table has counted the pair
            links[part] += np.bincount(i[first], copies[j[first]], len(near)).astype(np.int64)
            a.append(at + i)
            b.append(j)
        to = np.arange(rows.num_rows)
        linked, root = spanning_links(rows.num_rows, np.concatenate(a), np.concatenate(b))
        to[linked] = root
        return links, to

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_a, out_b, out_n = [], [], []
            members, ends = batch.column("members"), batch.column("members").offsets.to_numpy()
            for k, (table, crossing) in enumerate(zip(batch.column("t").to_pylist(), batch.column("crossing").to_pylist())):
                rows = pa.RecordBatch.from_struct_array(members.values.slice(ends[k], ends[k + 1] - ends[k]))
                links, to = compare(rows, table, crossing)
                ids = rows.column("vec").to_numpy()
                told = np.flatnonzero((links > 0) | (to != np.arange(len(to))))
                out_a.append(ids[told])
                out_b.append(ids[to[told]])
                out_n.append(links[told])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or [np.zeros(0, np.int64)])) for x in (out_a, out_b, out_n)], ["a", "b", "links"])

    return buckets


def near_vectors(embeddings: DataFrame, least: float = 0.98, bits: int = 10, tables: int = 16, block: int = 512, seed: int = 11) -> DataFrame:
    """Links and components of vectors whose cosine is ``least`` or more, among equal labels.

    Columns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``.  Vectors
    that are null, zero, or hold a null or non-finite component, and those
    without a label, link with nothing; vectors of different lengths don't link.

    Equal vectors are compared as one.  Each table puts vectors on the same side
    of its random planes into one bucket; at a cosine of 0.98 the chance that 16
    tables of 10 planes all part a pair is below one in 100,000.  Every pair that
    meets is checked exactly, and counted in the first table it meets in.  Buckets
    of over ``block`` vectors are dealt to a task for each pair of their blocks.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", vector.alias("vector")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    # Two hashes name a label and vector; -0.0 and 0.0 are one value.
    plain = F.transform("vector", lambda x: x + F.lit(0.0))
    keyed = rows.withColumn("k1", F.xxhash64("label", plain)).withColumn("k2", F.xxhash64(F.lit("second"), plain, "label"))
    distinct = saved(
        keyed.where("sound").groupBy("k1", "k2").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("vec", F.monotonically_increasing_id())
    )
    signed = distinct.select("vec", "copies", F.col("label").cast("string"), "vector").mapInArrow(
        _signed(bits, tables, seed), "vec long, copies long, label string, vector array<double>, keys array<int>"
    )
    in_tables = saved(signed).select("*", F.size("vector").alias("length"), F.posexplode("keys").alias("t", "key"))
    bucket = ["label", "length", "t", "key"]
    large = in_tables.groupBy(*bucket).count().where(F.col("count") > block).select(*bucket, F.ceil(F.col("count") / block).alias("blocks"))
    dealt = (
        in_tables.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("vec"), F.col("blocks")))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "with")).withColumn("j", F.greatest("own", "with"))
    )
    found = saved(
        dealt.groupBy(*bucket, "i", "j").agg(F.collect_list(F.struct("vec", "copies", "own", "keys", "vector")).alias("members"))
        .where(F.size("members") > 1).select("t", (F.col("i") != F.col("j")).alias("crossing"), "members")
        .mapInArrow(_bucket_links(least), "a long, b long, links long")
    )
    classes = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec")
    counts = found.groupBy(F.col("a").alias("vec")).agg(F.sum("links").alias("others"))
    known = distinct.drop("vector", "label").join(classes, "vec", "left").join(counts, "vec", "left").withColumn("component", F.coalesce("component", "vec"))
    smallest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(smallest, "component").select("k1", "k2", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    linked = keyed.where("sound").select("vec_id", "k1", "k2").join(known, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
