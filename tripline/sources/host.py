"""Sources of monthly trip files for a pipeline run.

A run asks for a manifest of monthly files and then reads the rows of the
files it got.  Two sources answer that:

* ``FileHost`` downloads the files over HTTP (or ``file://``) into a shared
  landing folder and scans them.
* ``CatalogedTrips`` already holds the trip rows of every file in one table
  (with a ``source_file`` column) next to the host's catalog of which files it
  serves; fetching is a join with the catalog and reading is a filter on
  ``source_file``, which Parquet scans push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripline.operators.requests import with_host_status
from tripline.schemas import PUBLISHED_FILE_RENAMES
from tripline.sources.fetch import Opener, fetch_files, url_opener
from tripline.sources.trips import scan_parquet


class CatalogedTrips:
    """Trip rows already gathered per file, plus the host catalog of served files."""

    def __init__(self, catalog: DataFrame, trips: DataFrame, file_col: str = "source_file"):
        self.catalog = catalog
        self.trips = trips
        self.file_col = file_col

    def fetch(self, manifest: DataFrame) -> DataFrame:
        """Manifest rows with ``http_status`` and ``fetched`` as the catalog answers."""
        return with_host_status(manifest, self.catalog).withColumn(
            "path", F.when(F.col("fetched"), F.col("file_name"))
        )

    def read(self, fetched: list[Row]) -> DataFrame:
        names = sorted({r["file_name"] for r in fetched})
        return self.trips.where(F.col(self.file_col).isin(names))


class FileHost:
    """Monthly files downloaded into a shared landing folder."""

    def __init__(self, spark: SparkSession, landing_dir: str, opener: Opener = url_opener,
                 retries: int = 3, delay: float = 2.0, renames: dict[str, str] | None = None):
        self.spark = spark
        self.renames = PUBLISHED_FILE_RENAMES if renames is None else renames
        self.landing_dir = landing_dir
        self.opener = opener
        self.retries = retries
        self.delay = delay

    def fetch(self, manifest: DataFrame) -> DataFrame:
        status = fetch_files(manifest, self.landing_dir, self.opener, self.retries, self.delay)
        return manifest.join(status, "url", "left")

    def read(self, fetched: list[Row]) -> DataFrame:
        return scan_parquet(self.spark, sorted({r["path"] for r in fetched}), renames=self.renames)
