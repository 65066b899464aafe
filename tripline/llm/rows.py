"""Helpers shared by the corpus operators: row keys, running totals, small graphs.

The corpus operators take any table that has the columns they name.  Other
columns never clash with an operator's own: rows travel packed in one struct.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.workspace import run_folder, shared_root

#: The characters that separate words: space and the ASCII control spaces.
WORD = "[^\\x20\\x09-\\x0D]++"


def row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Two 64-bit hashes that name a row by its id and text, never null.

    Rows equal in both are interchangeable and share their keys.
    """
    return [
        F.xxhash64(doc_id, text).alias("k1"),
        F.xxhash64(F.lit("second"), text, doc_id).alias("k2"),
    ]


def packed(docs: DataFrame) -> DataFrame:
    """One column ``row`` with all of ``docs``, plus the row keys ``k1`` and ``k2``."""
    return docs.select(F.struct("*").alias("row"), *row_keys(docs["doc_id"], docs["text"]))


def running_total(df: DataFrame, by: list[str], chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``by`` before this one.

    ``chunk`` cuts the order into stretches (a later chunk holds only later
    rows), so a ``by`` group of any size is summed by many tasks: totals per
    chunk first, then the rows inside each chunk.
    """
    before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*by, chunk).agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    inside = Window.partitionBy(*by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, [*by, chunk])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_start")
    )


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` links that connect the same nodes 0..n-1 as the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so lost executors cost no earlier work."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read from there: compressed, for larger tables.

    The files stay until the owner of the shared folder clears it.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
