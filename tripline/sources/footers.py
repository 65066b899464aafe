"""Schemas of many Parquet files, read from their footers by a distributed job.

Only a file's footer is read, by whichever task holds its path, so thousands of files
take no longer on the driver than one.  The files may lie on any file system that
pyarrow can open from the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Runs on executors; ship it by value so they need nothing installed beyond pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_SCHEMA = "path string, columns array<struct<name: string, type: string>>"


def file_columns(path: str) -> list[dict[str, str]]:
    """Name and Spark type of each column of one Parquet file, as Spark reads it."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs
    from pyspark.sql.pandas.types import from_arrow_type

    system, name = fs.FileSystem.from_uri(path)
    if system.get_file_info(name).type == fs.FileType.Directory:  # a folder of parts of one schema
        name = min(f.path for f in system.get_file_info(fs.FileSelector(name)) if not f.base_name.startswith(("_", ".")))
    with system.open_input_file(name) as source:
        file = pq.ParquetFile(source)
        old_times = {file.schema.column(i).path for i in range(len(file.schema)) if file.schema.column(i).physical_type == "INT96"}
        columns = []
        for field in file.schema_arrow:
            kind = field.type.value_type if pa.types.is_dictionary(field.type) else field.type
            spark_type = "timestamp" if field.name in old_times else from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
            columns.append({"name": field.name, "type": spark_type})
        return columns


def read_footers(paths: DataFrame, tasks: int | None = None) -> DataFrame:
    """``path`` and ``columns`` (name and type) of every Parquet file in the column ``path``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"], "columns": [file_columns(p) for p in batch["path"]]})

    n = tasks or paths.sparkSession.sparkContext.defaultParallelism
    return paths.select("path").repartition(n, "path").mapInPandas(read, FOOTER_SCHEMA)
