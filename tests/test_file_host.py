"""Whole runs that download monthly files from a file:// host, and the command line."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from brute import Warehouse, upsert, values
from tripline.cli import main
from tripline.schemas import ALL_VALUE_KEYS
from tripline.sinks.tables import Target, read_table, replace_table
from tripline.sources.tables import table


def host_of(folder: str, out: str, skip: tuple[str, ...] = ()) -> list[str]:
    """Write one Parquet file per source file of both trip tables, with each table's own types."""
    os.makedirs(out, exist_ok=True)
    paths = []
    for name in ("trip_records", "trip_records_legacy"):
        data = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        for source in sorted(set(data.column("source_file").to_pylist())):
            if source in skip:
                continue
            rows = data.filter(data.column("source_file").to_numpy(zero_copy_only=False) == source)
            path = os.path.join(out, source)
            pq.write_table(rows, path)
            paths.append(path)
    return paths


@pytest.mark.parametrize("provider", ["Google Cloud Platform", "Amazon Web Services"])
def test_run_downloads_from_a_file_host(spark, sf001, tmp_path, provider):
    host = str(tmp_path / "host")
    host_of(sf001, host, skip=("yellow_tripdata_2024-03.parquet",))
    target = Target.path(str(tmp_path / "wh" / "daily"))
    replace_table(spark, table(spark, sf001, "daily_trip_analytics"), target)
    before = Warehouse(sf001).table()
    published = main([
        "run", "--start", "2024-01-01", "--end", "2024-05-01", "--provider", provider,
        "--base-url", "file://" + host, "--landing", str(tmp_path / "landing"),
        "--publish", str(tmp_path / "pub"), "--bucket", str(tmp_path / "bucket"),
        "--table", target.location, "--table-is-path",
    ], spark=spark)
    assert published.endswith("analytics-202401-202405.parquet")
    assert sorted(os.listdir(tmp_path / "landing")) == [
        "yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet", "yellow_tripdata_2024-04.parquet"]
    batch = Warehouse(sf001).rollup(["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet",
                                     "yellow_tripdata_2024-04.parquet"])
    expected = batch if provider == "Google Cloud Platform" else upsert(before, batch, ALL_VALUE_KEYS)
    assert values(read_table(spark, target).toPandas()) == values(expected)


def test_transform_command(spark, sf001, tmp_path):
    paths = host_of(sf001, str(tmp_path / "files"))
    out = main(["transform", str(tmp_path / "out" / "analytics-202401-202405.parquet"), *paths], spark=spark)
    wh = Warehouse(sf001)
    every_file = [os.path.basename(p) for p in paths]
    assert values(spark.read.parquet(out).toPandas()) == values(wh.rollup(every_file))
    with pytest.raises(ValueError):
        main(["transform", str(tmp_path / "out2")], spark=spark)
