"""Loading monthly trip files one by one, where a file may arrive again corrected.

The loaded table keeps, beside the daily rollup, what each file adds to each day as exact
partial sums.  A file that arrives replaces its own partials, and the rollup is added up
from the partials of all files, so a load reads no trip rows but those of its file.
Partials and rollup are two folders of one table version (see ``tripline.sinks.versions``):
readers see both before or both after a load.  A load that stops changes nothing and can
be repeated, as can one that ended; the order of different files makes no difference.

The partials hold one row per file and pickup day, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.rollup import PARTIAL_COLUMNS, combine_partials, daily_partials, finish_rollup
from tripline.schemas import PUBLISHED_FILE_RENAMES, ROLLUP_SCHEMA
from tripline.sinks.files import FileStore
from tripline.sinks.versions import commit, latest_version
from tripline.sources.trips import scan_parquet


def load_trip_file(spark: SparkSession, path: str, root: str) -> str:
    """Load one monthly file into the table at ``root``, in place of what a file of its name added before.

    Returns the folder of the table's new version.  Files may be loaded at the same time.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    arrived = daily_partials(scan_parquet(spark, [path], renames=PUBLISHED_FILE_RENAMES)).select(
        F.lit(name).alias("file_name"), "date", *PARTIAL_COLUMNS)

    def build(current: str | None, staged: str) -> bool:
        others = spark.read.parquet(f"{current}/partials").where(F.col("file_name") != name) if current else arrived.limit(0)
        others.unionByName(arrived).repartition("date").write.parquet(f"{staged}/partials")
        partials = spark.read.parquet(f"{staged}/partials")
        finish_rollup(combine_partials(partials)).write.parquet(f"{staged}/daily")
        return True

    return commit(spark, root, build)


def loaded_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup over the latest version of every loaded file."""
    latest = latest_version(FileStore(spark, root), root.rstrip("/"))
    return spark.read.parquet(f"{latest}/daily") if latest else spark.createDataFrame([], ROLLUP_SCHEMA)
