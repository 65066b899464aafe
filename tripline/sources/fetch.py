"""Fetching monthly trip files into a shared landing folder, on the executors.

Each distinct URL is one row; ``mapInPandas`` hands batches of URLs to the
executors, which download them concurrently across tasks.  A file is streamed
to a temporary name in the landing folder and renamed once complete, so no
reader ever sees a partial file under a final name; a task that Spark reruns
simply lands the file again.  Transport errors and server errors (5xx) are
retried with exponential backoff; any non-200 answer is reported in the
result, never raised, with the number of attempts.  The landing folder may be any file system pyarrow can
open (local, HDFS, S3, GCS), and must be shared by all executors.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.workspace import shared_root

# This is the only Python that runs on executors; ship it by value so executors
# need nothing installed beyond pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, http_status int, fetched boolean, path string, bytes bigint, attempts int"

# An opener takes a URL and returns its status and, for 200, an iterable of byte chunks.
Opener = Callable[[str], tuple[int, Iterable[bytes] | None]]

CHUNK_SIZE = 1 << 20


def url_opener(url: str, timeout: float = 60.0) -> tuple[int, Iterable[bytes] | None]:
    """Open an http(s) or file URL with the standard library."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as err:
        return err.code, None
    except urllib.error.URLError as err:
        if url.startswith("file:") and isinstance(err.reason, FileNotFoundError):
            return 404, None
        raise
    status = getattr(response, "status", None) or 200

    promised = response.headers.get("Content-Length")

    def chunks() -> Iterator[bytes]:
        size = 0
        with response:
            while block := response.read(CHUNK_SIZE):
                size += len(block)
                yield block
        # A connection that closes early just ends the data.
        if promised is not None and size != int(promised):
            raise OSError(f"{url}: got {size} of {promised} bytes")

    return status, chunks()


def _land(fs, folder: str, name: str, chunks: Iterable[bytes]) -> tuple[str, int]:
    final = f"{folder}/{name}"
    partial = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    size = 0
    try:
        with fs.open_output_stream(partial) as out:
            for block in chunks:
                out.write(block)
                size += len(block)
        fs.move(partial, final)
    except BaseException:
        try:
            fs.delete_file(partial)
        except Exception:
            pass
        raise
    return final, size


def try_url(url: str, landing_dir: str, opener: Opener, retries: int, delay: float) -> tuple[tuple, Exception | None]:
    """Fetch one URL into ``landing_dir``: a row of ``FETCH_SCHEMA``, and the error that the last attempt ended in.

    The status is the last attempt's, null if no connection came about; a download that
    breaks off keeps its 200 but isn't fetched.
    """
    from pyarrow import fs as pafs

    fs, folder = pafs.FileSystem.from_uri(landing_dir)
    fs.create_dir(folder, recursive=True)
    name = url.rstrip("/").rsplit("/", 1)[-1]
    for attempt in range(1, retries + 2):
        status, error = None, None
        try:
            status, chunks = opener(url)
            if status == 200 and chunks is not None:
                path, size = _land(fs, folder, name, chunks)
                uri = landing_dir.rstrip("/") + "/" + name
                return (url, 200, True, uri if "://" in landing_dir else path, size, attempt), None
            if status < 500:
                break
        except Exception as failure:
            error = failure
        if attempt <= retries:
            time.sleep(delay * (2 ** (attempt - 1)))
    return (url, status, False, None, None, attempt), error


def fetch_one(url: str, landing_dir: str, opener: Opener, retries: int, delay: float) -> tuple:
    """Fetch one URL; returns a row of ``FETCH_SCHEMA``, and raises what ended the last attempt."""
    row, error = try_url(url, landing_dir, opener, retries, delay)
    if error is not None:
        raise error
    return row


def fetch_files(manifest: DataFrame, landing_dir: str, opener: Opener = url_opener,
                retries: int = 3, delay: float = 2.0, tasks: int | None = None,
                report_errors: bool = False) -> DataFrame:
    """Download every distinct ``url`` of ``manifest`` into ``landing_dir``.

    Returns one row per URL: ``url, http_status, fetched, path, bytes, attempts``.  A URL
    that still can't be reached, or whose download still breaks off, after all retries
    ends the job, or with ``report_errors`` is reported as not fetched.  The result is checkpointed, so the downloads run exactly once per call even if
    the result is used several times.
    """
    spark = manifest.sparkSession
    shared_root(spark)
    n = tasks or spark.sparkContext.defaultParallelism
    urls = manifest.select("url").distinct().repartition(n, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [try_url(u, landing_dir, opener, retries, delay)[0] if report_errors else fetch_one(u, landing_dir, opener, retries, delay)
                    for u in batch["url"]]
            yield pd.DataFrame(rows, columns=["url", "http_status", "fetched", "path", "bytes", "attempts"]).astype(
                {"http_status": "Int32", "bytes": "Int64", "attempts": "int32"}
            )

    return urls.mapInPandas(run, FETCH_SCHEMA).checkpoint(eager=True)


def fetched_only(status: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of files that landed; with ``strict`` any missing file is an error."""
    if strict and not status.where(~F.col("fetched")).isEmpty():
        raise ValueError("some monthly files were not fetched")
    return status.where("fetched")
