"""Loading monthly files one at a time, computed as the state after the last load.

Loading files in name order, each upserted by date, is a sequence of table
rewrites whose end state has a closed form: a day ends up holding the rollup
of whichever load touched it last.  Both plans below compute that end state in
one pass from exact per-(file, day) partials, instead of rewriting the table
once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.ids import random_row_id
from tripline.operators.loads import upsert
from tripline.operators.rollup import (
    PARTIAL_COLUMNS,
    daily_partials,
    daily_rollup,
    rollup_measures,
)
from tripline.schemas import STORED_COLUMNS


def load_each_file_by_date(trips: DataFrame, table: DataFrame, file_col: str = "source_file") -> DataFrame:
    """The table after loading every file in name order, each as its own run upserted by date.

    Each run's batch is the rollup of that file's rows only, so a day found in
    several files ends with the rollup of the last file (in name order) that
    has rows for it; days in no file keep their old rows.
    """
    partials = daily_partials(trips, [file_col])
    last = partials.groupBy("date").agg(F.max(F.struct(F.col(file_col), *PARTIAL_COLUMNS)).alias("last"))
    batch = last.select("date", *[F.col(f"last.{c}").alias(c) for c in PARTIAL_COLUMNS]).select(
        "date", *rollup_measures(), random_row_id().alias("uuid")
    )
    return upsert(table.select(*STORED_COLUMNS), batch, ["date"])


def load_each_file_with_recompute(trips: DataFrame, table: DataFrame) -> DataFrame:
    """The table after loading files one at a time, recomputing touched days over all files so far.

    The last recompute of a day happens at the last file holding it, over
    every file up to that one, which covers all of the day's rows; so every
    day with trips ends with its rollup over all files, and other days keep
    their old rows.
    """
    batch = daily_rollup(trips).withColumn("uuid", random_row_id())
    return upsert(table.select(*STORED_COLUMNS), batch, ["date"])
