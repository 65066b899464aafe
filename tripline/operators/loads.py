"""Pure load logic over DataFrames: upsert, replay of many upserts, reconciliation.

These functions compute what a table holds after a load; writing it is the job
of ``tripline.sinks.tables``.  Upserts are an anti-join plus a union, which
Spark plans as a broadcast or sort-merge join depending on measured sizes.
A NULL key never equals anything, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.schemas import MEASURES


def upsert(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete every current row equal to a batch row on ``keys``, then append the batch.

    Equality is plain SQL equality, so rows with a NULL key are never replaced.
    ``keys=['date']`` replaces whole days, all copies included.
    """
    if not keys:
        raise ValueError("upsert needs at least one key column")
    return current.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*current.columns))


def replay_upserts(initial: DataFrame, batches: DataFrame, keys: list[str], seq_col: str = "seq",
                   fresh: dict | None = None) -> DataFrame:
    """The table after upserting many batches one after another, in one pass.

    ``batches`` holds the rows of every batch tagged with ``seq_col``, any
    orderable value that grows in load order, with at most one row per key
    within a batch (a daily rollup has one row per date).  A batch deletes
    earlier rows equal on all ``keys`` and never its own, so per key only the
    row of the latest batch carrying it survives, and an initial row survives
    when no batch carries its key.  Rows with a NULL key never match and
    always survive.  The latest row per key is an aggregate (``max_by``), which
    is combined inside each task before the shuffle, so a key repeated by
    thousands of batches never piles up in one task; old rows need one
    anti-join against the distinct batch keys.

    ``fresh`` maps column names to expressions evaluated on surviving batch
    rows only (for example new random ids).
    """
    cols = [c for c in initial.columns]
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    values = [c for c in cols if c not in keys and c not in (fresh or {})]
    keyed = batches.where(~has_null)
    if values:
        latest = keyed.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col(seq_col)).alias("_row")
        ).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    else:  # rows of one key are equal, so none has to be chosen, which would sort them all
        latest = keyed.select(*keys).distinct()
    unkeyed = batches.where(has_null).select(*keys, *values)
    new_rows = latest.unionByName(unkeyed)
    for name, expr in (fresh or {}).items():
        new_rows = new_rows.withColumn(name, expr)
    old_kept = initial.where(has_null).unionByName(
        initial.where(~has_null).join(latest.select(*keys), keys, "left_anti")
    )
    return old_kept.select(*cols).unionByName(new_rows.select(*cols))


def reconcile(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Compare a daily batch with the table, day by day.

    One row per date in either side: ``table_rows`` counts the table's rows for
    the date and ``status`` is ``new`` (only in the batch), ``old_only`` (only in
    the table), ``unchanged`` (some table row equals the batch row on all
    measures, NULL equal to NULL) or ``changed``.

    Both sides are tagged and appended, then grouped twice: by date and
    measures (grouping treats NULLs as equal) to see whether a table row and
    the batch row share their totals, then by date.  Each side is read once and
    no join is needed.
    """
    tagged = table.select("date", *MEASURES, F.lit(1).alias("t"), F.lit(0).alias("b")).unionByName(
        batch.select("date", *MEASURES, F.lit(0).alias("t"), F.lit(1).alias("b"))
    )
    per_totals = tagged.groupBy("date", *MEASURES).agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
    per_date = per_totals.groupBy("date").agg(
        F.sum("t").alias("table_rows"),
        F.max("b").alias("in_batch"),
        F.max((F.col("t") > 0) & (F.col("b") > 0)).alias("same"),
    )
    status = (
        F.when(F.col("table_rows") == 0, "new")
        .when(F.col("in_batch") == 0, "old_only")
        .when(F.col("same"), "unchanged")
        .otherwise("changed")
    )
    return per_date.select("date", F.col("table_rows").cast("bigint").alias("table_rows"), status.alias("status"))
