"""Incremental load of hourly log files. A redelivered file overwrites its hour's partition."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.hours import hour_of_day, utc_day
from pagetide.operators.joins import LookupTable
from pagetide.plans.deliveries import (
    parse_log_hours,
    get_lines_for_files,
    get_latest_deliveries,
)
from pagetide.schema import RECORD_COLUMNS, RECORD_SCHEMA
from pagetide.session import temporary_settings
from pagetide.sources.folders import Folder
from pagetide.sources.partitioned import PartitionedTable, get_partition_paths
from pagetide.sources.raw_log import parse_lines
from pagetide.sources.tables import read_parquet_or_empty

_SCHEMA = f"log_hour timestamp, {RECORD_SCHEMA}, log_day date, hour int"
_LOADED_SCHEMA = "log_hour timestamp, file_id bigint, arrived_at timestamp"
# Each hour is written to its own files, so coalescing small hours would only serialize the writes.
_DISABLE_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class HourlyLogTable:
    """Log records partitioned by day and hour, with a manifest of loaded deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, by=["log_day", "hour"])
        self._loaded = Folder(spark, path) / "_history" / "loaded_files"

    def load(self, files: DataFrame, lines: DataFrame) -> None:
        """Load each hour's latest delivery in `files` if newer than the stored one, even if empty.

        Other hours are unchanged and their files are not read, so the load is idempotent and
        independent of delivery order. The manifest is updated only after the records are written:
        if the job fails in between, the next run rewrites them.
        """
        loaded_df = read_parquet_or_empty(self._loaded, _LOADED_SCHEMA)
        incoming_df = parse_log_hours(files).select(*loaded_df.columns)
        latest_df = get_latest_deliveries(loaded_df.unionByName(incoming_df), 1).select(
            *loaded_df.columns
        )
        pending_files = LookupTable.of(
            latest_df.join(loaded_df, loaded_df.columns, "left_anti"), ["file_id"]
        )
        if pending_files.row_count == 0:
            return

        records = parse_lines(
            get_lines_for_files(pending_files, lines), keep=["log_hour"]
        )
        # Rebalancing keeps the file count per hour low but splits hours too large for one task.
        rebalanced_df = _with_partition_columns(records).hint(
            "rebalance", *self._table.by
        )
        partitions = get_partition_paths(
            _with_partition_columns(pending_files.rows), self._table.by
        )
        with temporary_settings(lines.sparkSession, _DISABLE_COALESCE_CONF):
            self._table.replace(rebalanced_df, partitions)
        pending_files.rows.write.mode("append").parquet(self._loaded.path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the records with their `log_hour`, optionally limited to the given UTC days."""
        partitions = None if days is None else [f"log_day={day}" for day in set(days)]
        return self._table.read(partitions).select("log_hour", *RECORD_COLUMNS)


def _with_partition_columns(df: DataFrame) -> DataFrame:
    log_hour = F.col("log_hour")
    return df.withColumns({"log_day": utc_day(log_hour), "hour": hour_of_day(log_hour)})
