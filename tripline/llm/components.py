"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.rows import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of the links ``a``-``b`` (long).

    Nodes share a component value, one of their own, if and only if links
    connect them.  Each turn merges every node into its least neighbour and
    keeps the links between merged nodes.  "Least" goes by value and by a new
    hash in turns: values settle the usual stars at once, and hashes shorten
    long chains by a constant share.  Each turn is a grouping and two joins, and
    its tables are checkpointed, so lost executors cost no earlier turn.
    Links with a null end are ignored; no links give no rows.
    """
    left = saved(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    merges, turn = [], 0
    while not left.isEmpty():
        def place(node: str, turn: int = turn):
            return F.struct((F.xxhash64(F.col(node), F.lit(turn)) if turn % 2 else F.col(node)).alias("h"), F.col(node).alias("n"))

        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merge = saved(
            both.groupBy("a").agg(F.min(place("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", place("a"))["n"].alias("into"))
        )
        merges.append(merge)
        left = saved(
            left.join(merge.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        turn += 1
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[-1].withColumnRenamed("into", "component")
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("node").alias("into"), "component")
        found = merge.join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
