"""Data quality checks for hourly log file deliveries.

`files_df` has one row per delivery: `file_id`, `file_name` and `arrived_at`. `lines_df` has each
raw `line` with its `file_id`. Lines from files not listed in `files_df` are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.hours import file_hour, to_epoch_hour, from_epoch_hour
from pagetide.operators.joins import LookupTable
from pagetide.operators.ranking import top_k_per_group
from pagetide.schema import PAGE_HOUR_KEY
from pagetide.sources.raw_log import validate_lines, parse_lines

MAX_LISTED_FILES = 1000


def parse_log_hours(files_df: DataFrame) -> DataFrame:
    """Parse `log_hour` from each file name, dropping deliveries without a valid timestamp."""
    return files_df.withColumn("log_hour", file_hour(F.col("file_name"))).dropna(
        subset=["log_hour"]
    )


def get_latest_deliveries(dated_files_df: DataFrame, k: int) -> DataFrame:
    """Return each hour's latest `k` deliveries. `place` 1 is current; ties go to the higher ID."""
    return top_k_per_group(
        dated_files_df, ["log_hour"], [F.desc("arrived_at"), F.desc("file_id")], k
    )


def get_lines_for_files(file_lookup: LookupTable, lines_df: DataFrame) -> DataFrame:
    """Join lines to their files in `file_lookup`, which should hold at most a few files per hour.

    The file IDs, or their range if there are too many, are pushed down to the scan as literals
    so that it can skip other files.
    """
    min_id, max_id = file_lookup.rows.agg(F.min("file_id"), F.max("file_id")).first()
    file_filter = F.col("file_id").between(F.lit(min_id), F.lit(max_id))
    if file_lookup.row_count <= MAX_LISTED_FILES:
        file_ids = [row.file_id for row in file_lookup.rows.select("file_id").collect()]
        file_filter = F.col("file_id").isin(file_ids)
    return file_lookup.attach(lines_df.filter(file_filter).select("file_id", "line"))


def audit_log_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each delivery's line count, valid record count, valid hits and share of dropped lines."""
    is_valid = F.col("reason").isNull()
    counts_df = (
        validate_lines(lines_df.select("file_id", "line"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_valid).alias("record_count"),
            F.sum(F.when(is_valid, F.col("page_hits"))).alias("total_hits"),
            (F.count("reason") / F.count("*")).alias("dropped_share"),
        )
    )
    return (
        files_df.select("file_id", "file_name")
        .join(counts_df, "file_id", "left")
        .fillna(0, ["line_count", "record_count", "total_hits"])
    )


def find_missing_log_hours(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the ranges of hours with no lines, between the first and last hours that have any."""
    covered_hours_df = (
        parse_log_hours(files_df)
        .join(lines_df.select("file_id").distinct(), "file_id")
        .select(to_epoch_hour(F.col("log_hour")).alias("hour"))
        .distinct()
    )
    # An unpartitioned window is safe: one row per hour is under 9,000 a year at any log volume.
    next_hour = F.lead("hour").over(Window.orderBy("hour"))
    return (
        covered_hours_df.withColumn("hour_count", next_hour - F.col("hour") - 1)
        .filter(F.col("hour_count") > 0)
        .select(
            from_epoch_hour(F.col("hour") + 1).alias("first_hour"),
            from_epoch_hour(F.col("hour") + F.col("hour_count")).alias("last_hour"),
            "hour_count",
        )
    )


def resent_file_changes(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the pages whose hits differ between the two latest deliveries of an hour.

    `change_kind` is `added`, `removed` or `changed`. Only the compared files are read.
    """
    versions_df = (
        get_latest_deliveries(parse_log_hours(files_df), 2)
        .withColumn("resent", F.count("*").over(Window.partitionBy("log_hour")) > 1)
        .filter("resent")
        .select("file_id", "log_hour", (F.col("place") == 1).alias("is_new"))
    )
    resent_lines_df = get_lines_for_files(
        LookupTable.of(versions_df, ["file_id"]), lines_df
    )
    change_kind = (
        F.when(F.col("old_hits").isNull(), "added")
        .when(F.col("new_hits").isNull(), "removed")
        .when(F.col("old_hits") != F.col("new_hits"), "changed")
    )
    return (
        parse_lines(resent_lines_df, keep=["log_hour", "is_new"])
        .groupBy(*PAGE_HOUR_KEY)
        .agg(
            F.sum(F.when(~F.col("is_new"), F.col("page_hits"))).alias("old_hits"),
            F.sum(F.when(F.col("is_new"), F.col("page_hits"))).alias("new_hits"),
        )
        .withColumn("change_kind", change_kind)
        .dropna(subset=["change_kind"])
    )
