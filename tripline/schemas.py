"""Schemas and fixed names shared by every operator.

Trip records are read with the column names and types of the current monthly
trip files; older files are widened to this schema on read.  The daily table is
stored in one column order and served in another.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a monthly trip file, in file order, with the types we read them as.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.LongType()),
        T.StructField("do_location_id", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Column names of the public monthly yellow-trip files that differ from ours
# (other names match without regard to case).
PUBLISHED_FILE_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

# The three trip columns the daily rollup reads.
PICKUP_COL = "tpep_pickup_datetime"
COUNT_COL = "passenger_count"
DISTANCE_COL = "trip_distance"

# Daily rollup measures, without the row id.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("passengers", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("max_trip_distance", T.DoubleType()),
    ]
)
MEASURES = ["passengers", "distance", "max_trip_distance"]

# The warehouse table, in stored column order.
STORED_SCHEMA = T.StructType(ROLLUP_SCHEMA.fields + [T.StructField("uuid", T.StringType())])
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]
STORED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)

# The same columns in the order the read endpoint serves them.
SERVED_COLUMNS = ["uuid", "date", "distance", "max_trip_distance", "passengers"]

# Upsert key of the Amazon load: every value column.
ALL_VALUE_KEYS = ["date", "passengers", "distance", "max_trip_distance"]

# Cloud providers, spelled exactly as the run form and the endpoint accept them.
GCP = "Google Cloud Platform"
AWS = "Amazon Web Services"
PROVIDERS = (GCP, AWS)

# Load mode per provider: Google Cloud replaces the table, Amazon upserts into it.
LOAD_MODES = {GCP: "overwrite", AWS: "upsert"}

# Defaults of the run form.
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-05-01"
DEFAULT_PROVIDER = GCP

# Page defaults and limits of the read endpoint.
DEFAULT_PAGE = 1
DEFAULT_SIZE = 50
MAX_SIZE = 100

# Monthly trip file names, and the name the rollup of a range is published under.
TRIP_FILE_PREFIX = "yellow_tripdata_"
TRIP_FILE_SUFFIX = ".parquet"
