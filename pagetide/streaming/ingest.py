"""Append-only streaming jobs for log parsing, deduplication and late-data routing."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.hours import utc_day
from pagetide.functions.numbers import sum_or_zero
from pagetide.operators.joins import LookupTable, null_safe_join
from pagetide.plans.deliveries import parse_log_hours
from pagetide.schema import RECORD_COLUMNS, RECORD_SCHEMA
from pagetide.sources.partitioned import PartitionedTable, get_partition_paths
from pagetide.sources.raw_log import parse_lines
from pagetide.streaming.batch_folders import BatchPartitionedTable
from pagetide.streaming.job import StreamJob

# Measured from the start of a row's log hour: the hour itself, plus one hour for delivery.
LATENESS_THRESHOLD = timedelta(hours=2)


class LogIngest(StreamJob):
    """Parses raw lines (`line_id`, `file_id`, `line`) and appends each record exactly once.

    `log_hour` is parsed from the source file name, or is null if unavailable. `read_files` returns
    the delivered files; it is called per batch to pick up files that arrive after the job starts.
    """

    def __init__(
        self, spark: SparkSession, path: str, read_files: Callable[[], DataFrame]
    ):
        super().__init__(spark, path)
        self._read_files = read_files
        schema = f"line_id bigint, log_hour timestamp, {RECORD_SCHEMA}"
        self._records = BatchPartitionedTable(self.folder / "records", schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        file_hours_df = parse_log_hours(self._read_files()).select(
            "file_id", "log_hour"
        )
        enriched_df = LookupTable.of(file_hours_df, ["file_id"]).attach(
            batch_df, "left"
        )
        self._records.write(
            parse_lines(enriched_df, keep=["line_id", "log_hour"]), batch_id
        )

    def result(self) -> DataFrame:
        return self._records.read()


class DropResentRows(StreamJob):
    """Deduplicates the hourly feed, regardless of how late duplicates arrive.

    The output table doubles as the deduplication state. It is partitioned by day and batch ID, so
    a retried batch overwrites its own partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._records = PartitionedTable(
            spark,
            (self.folder / "records").path,
            f"log_hour timestamp, {RECORD_SCHEMA}, log_day date, batch_id bigint",
            by=["log_day", "batch_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        log_day = utc_day(F.col("log_hour"))
        return stream_df.select("log_hour", *RECORD_COLUMNS, log_day.alias("log_day"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup = LookupTable.of(batch_df.distinct(), batch_df.columns)
        hour = F.col("log_hour")
        # Distinct hours are few enough to collect. As literals, they enable predicate pushdown.
        epoch_seconds = [
            ts
            for (ts,) in lookup.rows.select(F.unix_seconds(hour)).distinct().collect()
        ]
        hours = [
            F.timestamp_seconds(F.lit(ts)) for ts in epoch_seconds if ts is not None
        ]
        existing_df = (
            self._records.read(get_partition_paths(lookup.rows, ["log_day"]))
            .filter(F.col("batch_id") < batch_id)
            .filter(hour.isin(hours) | hour.isNull() & F.lit(None in epoch_seconds))
        )
        # Existing rows are the probe side, so only the batch and its matches are shuffled.
        new_df = null_safe_join(
            lookup.rows, lookup.attach(existing_df), batch_df.columns, "left_anti"
        )
        output_df = new_df.hint("rebalance", "log_day").withColumn(
            "batch_id", F.lit(batch_id)
        )
        self._records.replace(output_df.sortWithinPartitions(*self._records.by, hour))

    def result(self) -> DataFrame:
        return self._records.read().drop(*self._records.by)


class LateRowSplit(StreamJob):
    """Appends on-time rows of the hourly feed to a main table, and late rows to a side table.

    Rows with a null `log_hour` are treated as late.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = LATENESS_THRESHOLD
    ):
        super().__init__(spark, path)
        self._on_time_within = max_delay
        schema = f"{RECORD_SCHEMA}, log_hour timestamp, arrived_at timestamp"
        self.on_time = BatchPartitionedTable(self.folder / "on_time", schema)
        self.late = BatchPartitionedTable(self.folder / "late", schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_us = F.unix_micros("arrived_at") - F.unix_micros("log_hour")
        max_delay_us = self._on_time_within // timedelta(microseconds=1)
        self.on_time.write(batch_df.filter(delay_us <= max_delay_us), batch_id)
        self.late.write(
            batch_df.filter(delay_us.isNull() | (delay_us > max_delay_us)), batch_id
        )

    def result(self) -> DataFrame:
        """Return on-time and late row counts and hit totals per `log_hour`."""
        is_late, hits = F.col("late"), F.col("page_hits")
        # The late table is written last, so its commit marks the whole batch as complete.
        last_batch_id = self.late.last_complete()
        return (
            self.on_time.read(last_batch_id)
            .withColumn("late", F.lit(False))
            .unionByName(self.late.read(last_batch_id).withColumn("late", F.lit(True)))
            .groupBy("log_hour")
            .agg(
                F.count_if(~is_late).alias("on_time_rows"),
                sum_or_zero(F.when(~is_late, hits)).alias("on_time_hits"),
                F.count_if(is_late).alias("late_rows"),
                sum_or_zero(F.when(is_late, hits)).alias("late_hits"),
            )
        )
