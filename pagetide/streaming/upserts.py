"""Streaming jobs that upsert each batch into a table partitioned by day."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.hours import HOURS_PER_DAY, hour_of_day
from pagetide.functions.titles import is_image
from pagetide.operators.intervals import merge_intervals
from pagetide.plans.corrections import CORRECTION_SCHEMA, get_latest_corrections
from pagetide.plans.trends import add_log_day
from pagetide.schema import PAGE_KEY, PAGE_HOUR_KEY
from pagetide.sources.deltas import DeltaTable
from pagetide.streaming.job import StreamJob


class UpsertJob(StreamJob):
    """Upserts rows with a non-null `log_hour` into their daily partitions, once per batch."""

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        table_path = (self.folder / "table").path
        self.table = DeltaTable(
            spark, table_path, f"{self.schema}, log_day date", self.fold
        )

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge rows that share a key. Both input and output use the table schema."""

    def entries(self, batch_df: DataFrame) -> DataFrame:
        """Convert a batch to the table schema."""
        return batch_df

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return add_log_day(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.entries(batch_df), str(batch_id))


class HourlyStats(UpsertJob):
    """Maintains row, hit, size and image statistics per project and hour."""

    schema = (
        "log_hour timestamp, project_code string, row_count bigint, total_hits bigint, "
        "min_size bigint, max_size bigint, total_size bigint, image_count bigint"
    )

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "log_day",
            "log_hour",
            "project_code",
            F.lit(1).alias("row_count"),
            F.col("page_hits").alias("total_hits"),
            *(
                F.col("page_size").alias(name)
                for name in ("min_size", "max_size", "total_size")
            ),
            is_image(F.col("page_title")).cast("int").alias("image_count"),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        sum_cols = ("row_count", "total_hits", "total_size", "image_count")
        return df.groupBy("log_day", "log_hour", "project_code").agg(
            F.min("min_size").alias("min_size"),
            F.max("max_size").alias("max_size"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "log_hour",
            "project_code",
            "row_count",
            "total_hits",
            "min_size",
            "max_size",
            (F.col("total_size") / F.col("row_count")).alias("avg_size"),
            "image_count",
        )


class PageActivityRuns(UpsertJob):
    """Tracks each page's runs of consecutive hours with traffic. A late row can merge two runs.

    Runs are split at midnight for storage, so a row updates only its own daily partition however
    long the run is. Segments that start or end at midnight are merged again on read.
    """

    schema = (
        "project_code string, page_title string, "
        "first_hour timestamp, last_hour timestamp, total_hits bigint"
    )

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(
                "log_day", *PAGE_KEY, F.col("log_hour").alias("first_hour")
            )
            .agg(F.sum("page_hits").alias("total_hits"))
            .withColumn("last_hour", F.col("first_hour"))
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return merge_intervals(df, ["log_day", *PAGE_KEY], "total_hits")

    def result(self) -> DataFrame:
        segments_df = self.table.read().drop("log_day")
        at_day_start = hour_of_day(F.col("first_hour")) == 0
        at_day_end = hour_of_day(F.col("last_hour")) == HOURS_PER_DAY - 1
        merged_df = merge_intervals(
            segments_df.filter(at_day_start | at_day_end), PAGE_KEY, "total_hits"
        )
        return segments_df.filter(~at_day_start & ~at_day_end).unionByName(merged_df)


class LatestCorrections(UpsertJob):
    """Maintains the latest correction for each page and hour, handling out-of-order arrival.

    Withdrawals are kept as tombstones so that an older correction cannot restore their key.
    """

    schema = CORRECTION_SCHEMA

    def fold(self, df: DataFrame) -> DataFrame:
        return get_latest_corrections(df)

    def result(self) -> DataFrame:
        active_df = self.table.read().filter(~F.col("withdrawn"))
        return active_df.select(
            *PAGE_HOUR_KEY, "correction_id", "page_hits", "page_size"
        )
