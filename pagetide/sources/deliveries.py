"""Read a landing folder of hourly log files as file metadata and log lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.folders import Folder


class Deliveries(NamedTuple):
    """`files` has `file_id`, `file_name` and `arrived_at`; `lines` has `file_id` and `line`."""

    files: DataFrame
    lines: DataFrame


def read_deliveries(spark: SparkSession, path: str) -> Deliveries:
    """Recursively read the metadata and lines of all files under `path`.

    Arrival time is the modification time, so a file resent under the same name is a new delivery.
    """
    # List the folder directly because Spark skips empty files. There is about one entry per hour.
    listing_df = spark.createDataFrame(
        Folder(spark, path).files(), "uri string, millis bigint"
    )
    files_df = listing_df.withColumn("arrived_at", F.timestamp_millis("millis")).select(
        _file_id("uri", "arrived_at"),
        F.substring_index("uri", "/", -1).alias("file_name"),
        "arrived_at",
    )
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        _file_id("_metadata.file_path", "_metadata.file_modification_time"),
        F.col("value").alias("line"),
    )
    return Deliveries(files_df, lines_df)


def _file_id(uri_col: str, arrival_col: str) -> Column:
    path = F.regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
    return F.xxhash64(path, arrival_col).alias("file_id")
