"""Loads: overwrite, upserts, one-pass replays against step-by-step replays, reconciliation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripline.operators.loads import reconcile, replay_upserts, upsert
from tripline.schemas import ALL_VALUE_KEYS, STORED_COLUMNS

D = dt.date
SCHEMA = "date date, passengers int, distance double, max_trip_distance double, uuid string"

# Made-up table and batch rows: (date, passengers, distance, max_trip_distance, id).
TABLE = [
    (D(2024, 1, 1), 3, 4.0, 2.5, "old1"),
    (D(2024, 1, 2), 4, 7.25, 7.25, "old2"),
    (D(2024, 1, 3), 1, None, None, "old3"),
    (D(2024, 1, 4), 2, 2.0, 2.0, "old4"),
]
BATCH = [
    (D(2024, 1, 1), 3, 4.0, 2.5, "new1"),
    (D(2024, 1, 2), 5, 8.25, 7.25, "new2"),
    (D(2024, 1, 3), 1, None, None, "new3"),
    (D(2024, 1, 5), 1, 1.0, 1.0, "new5"),
]


def ids(df):
    return sorted(r["uuid"] for r in df.collect())


def test_upsert_on_all_value_columns(spark):
    out = upsert(spark.createDataFrame(TABLE, SCHEMA), spark.createDataFrame(BATCH, SCHEMA), ALL_VALUE_KEYS)
    assert ids(out) == sorted(["new1", "new2", "new3", "new5", "old2", "old3", "old4"])
    assert out.columns == STORED_COLUMNS


def test_upsert_by_date(spark):
    out = upsert(spark.createDataFrame(TABLE, SCHEMA), spark.createDataFrame(BATCH, SCHEMA), ["date"])
    assert ids(out) == sorted(["new1", "new2", "new3", "new5", "old4"])


def test_upsert_by_date_removes_every_copy(spark):
    table = spark.createDataFrame(TABLE + [(D(2024, 1, 2), 9, 9.0, 9.0, "dup2")], SCHEMA)
    out = upsert(table, spark.createDataFrame(BATCH, SCHEMA), ["date"])
    assert "dup2" not in ids(out)


def test_repeating_an_upsert_with_non_null_keys_changes_nothing(spark):
    batch = spark.createDataFrame([r for r in BATCH if r[2] is not None], SCHEMA)
    once = upsert(spark.createDataFrame(TABLE, SCHEMA), batch, ALL_VALUE_KEYS)
    twice = upsert(once, batch, ALL_VALUE_KEYS)
    assert ids(once) == ids(twice)


def random_batches(seed: int, n_batches: int):
    """Made-up batches over a few days with repeating and NULL totals."""
    rng = random.Random(seed)
    days = [D(2024, 1, d) for d in range(1, 6)]
    out = []
    for b in range(n_batches):
        for day in rng.sample(days, rng.randint(1, len(days))):
            p = rng.choice([1, 2, None])
            d = rng.choice([1.0, 2.0, None])
            out.append((day, p, d, d, f"b{b}-{day.day}", b + 1))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keys", [ALL_VALUE_KEYS, ["date"]], ids=["all", "date"])
def test_one_pass_replay_equals_step_by_step(spark, seed, keys):
    initial = spark.createDataFrame(TABLE + [(D(2024, 1, 2), 4, 7.25, 7.25, "old2b")], SCHEMA)
    rows = random_batches(seed, 4)
    batches = spark.createDataFrame(rows, SCHEMA + ", seq long")
    table = initial
    for b in range(1, 5):
        table = upsert(table, batches.where(F.col("seq") == b).drop("seq"), keys)
    assert ids(replay_upserts(initial, batches, keys, "seq")) == ids(table)


def test_reconcile_statuses(spark):
    table = spark.createDataFrame(TABLE + [(D(2024, 1, 1), 9, 9.0, 9.0, "dup1")], SCHEMA)
    batch = spark.createDataFrame(BATCH, SCHEMA).drop("uuid")
    got = {r["date"]: (r["table_rows"], r["status"]) for r in reconcile(batch, table).collect()}
    assert got == {
        D(2024, 1, 1): (2, "unchanged"),
        D(2024, 1, 2): (1, "changed"),
        D(2024, 1, 3): (1, "unchanged"),
        D(2024, 1, 4): (1, "old_only"),
        D(2024, 1, 5): (0, "new"),
    }
