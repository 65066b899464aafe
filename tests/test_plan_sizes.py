"""What plans group and keep, which decides how much memory a task needs."""

from __future__ import annotations

import re

from tripline.operators.loads import replay_upserts
from tripline.operators.quality import repeated_rows_per_file
from tripline.plans import jobs


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_runs_of_the_same_files_share_one_rollup(spark, sf001):
    sums = [line for line in plan(jobs.rollup_per_run_request_job(spark, sf001)).split("\n") if "Aggregate [" in line and "sum(" in line]
    assert sums and not any(re.search(r"Aggregate \[[^\]]*run_id", line) for line in sums)


def test_replay_keyed_on_whole_rows_chooses_no_row(spark):
    table = spark.createDataFrame([(1, 2, "old"), (3, None, "old")], "a int, b int, uuid string")
    batches = spark.createDataFrame([(1, 2, 1), (1, 2, 2), (4, None, 1), (4, None, 2)], "a int, b int, seq int")
    from pyspark.sql import functions as F

    out = replay_upserts(table, batches, ["a", "b"], fresh={"uuid": F.lit("new")})
    assert "max_by" not in plan(out)
    assert sorted((r.a, r.b, r.uuid) for r in out.collect()) == [(1, 2, "new"), (3, None, "old"), (4, None, "new"), (4, None, "new")]


def test_repeated_rows_are_counted_exactly(spark):
    # The first two rows differ, though nulls don't enter Spark's hash of a row.
    rows = [("f", 1, None), ("f", None, 1), ("f", 2, 2), ("f", 2, 2), ("f", 2, 2), ("g", 2, 2), (None, 1, 1), (None, 1, 1)]
    out = repeated_rows_per_file(spark.createDataFrame(rows, "source_file string, a int, b int"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("f", 5, 3, 2), ("g", 1, 1, 0), (None, 2, 1, 1)], key=str)
