"""Historical tables: versioned totals, an hourly-to-daily rollup and a monthly archive."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.hours import HOURS_PER_DAY, hour_of_day, from_epoch_hour
from pagetide.plans.corrections import (
    compute_page_hour_totals,
    build_page_total_versions,
)
from pagetide.plans.trends import add_log_day
from pagetide.schema import PAGE_KEY, PAGE_HOUR_KEY
from pagetide.sources.deltas import DeltaTable
from pagetide.sources.folders import Folder
from pagetide.sources.tables import read_parquet_or_empty, create_overwrite_writer

_PAGE_SCHEMA = "project_code string, page_title string"
_TOTALS_SCHEMA = "total_hits bigint, total_size bigint"


class PageTotalHistory:
    """SCD Type 2 history of each page's hourly totals, partitioned by day."""

    _SCHEMA = (
        f"log_hour timestamp, {_PAGE_SCHEMA}, valid_from timestamp, valid_to timestamp, "
        "page_hits bigint, page_size bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def build(self, feed: DataFrame, corrections: DataFrame) -> None:
        """Write all versions, overwriting any existing history."""
        versions_df = add_log_day(build_page_total_versions(feed, corrections)).hint(
            "rebalance", "log_day"
        )
        create_overwrite_writer(versions_df, self._folder.path, "log_day").save()

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self._folder, self._SCHEMA)

    def as_of(self, instant: datetime) -> DataFrame:
        """Return the totals as of `instant`, including changes made at exactly that time."""
        is_expired = F.coalesce(F.col("valid_to") <= instant, F.lit(False))
        snapshot_df = self.read().filter((F.col("valid_from") <= instant) & ~is_expired)
        return snapshot_df.select(*PAGE_HOUR_KEY, "page_hits", "page_size")


class RolledUpTotals:
    """Page totals at hourly grain for the latest `hourly_days` calendar days, daily before that."""

    _SCHEMA = f"period_start timestamp, {_PAGE_SCHEMA}, grain string, {_TOTALS_SCHEMA}, log_day date"

    def __init__(self, spark: SparkSession, path: str, hourly_days: int = 7):
        self.table = DeltaTable(spark, path, self._SCHEMA, _aggregate_period_totals)
        self._hourly_days = hourly_days
        self._cutoffs = self.table.folder / "_cutoffs"

    def add(self, feed: DataFrame, batch: str) -> None:
        """Add a batch and roll up the days that fall outside the hourly retention window.

        Idempotent per `batch` name. Late rows for days that are already rolled up are added
        directly to the daily totals.
        """
        previous_cutoff = max(
            map(date.fromisoformat, self._cutoffs.names()), default=date.min
        )
        hourly_df = add_log_day(feed).select(
            "log_day",
            F.col("log_hour").alias("period_start"),
            *PAGE_KEY,
            F.lit("hour").alias("grain"),
            F.col("page_hits").alias("total_hits"),
            F.col("page_size").alias("total_size"),
        )
        self.table.add(_to_daily_grain_before(hourly_df, previous_cutoff), batch)

        days = self.table.days()
        if days:
            cutoff = days[-1] - timedelta(days=self._hourly_days - 1)
            days_to_roll_up = [day for day in days if previous_cutoff <= day < cutoff]
            self.table.rewrite(
                days_to_roll_up, lambda rows: _to_daily_grain_before(rows, cutoff)
            )
            self._cutoffs.mark(str(cutoff))

    def read(self) -> DataFrame:
        return self.table.read().drop("log_day")


class MonthlyArchive:
    """One nested record per page and month, partitioned by month."""

    _SCHEMA = (
        f"log_month date, {_PAGE_SCHEMA}, {_TOTALS_SCHEMA}, hours array<struct<"
        "day_of_month: int, hour_of_day: int, page_hits: bigint, page_size: bigint>>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def build(self, feed: DataFrame) -> None:
        """Overwrite the archive from the feed. Array sizes are bounded by the hours in a month."""
        hour_struct = F.struct(
            F.dayofmonth("log_day").alias("day_of_month"),
            hour_of_day(F.col("log_hour")).alias("hour_of_day"),
            "page_hits",
            "page_size",
        )
        monthly_df = (
            add_log_day(compute_page_hour_totals(feed))
            .groupBy(F.trunc("log_day", "month").alias("log_month"), *PAGE_KEY)
            .agg(
                F.sum("page_hits").alias("total_hits"),
                F.sum("page_size").alias("total_size"),
                F.sort_array(F.collect_list(hour_struct)).alias("hours"),
            )
        )
        create_overwrite_writer(
            monthly_df.hint("rebalance", "log_month"), self._folder.path, "log_month"
        ).save()

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self._folder, self._SCHEMA)

    def flattened(self) -> DataFrame:
        """Explode the archive back into one row per page and `log_hour`."""
        epoch_day = F.unix_date("log_month") + F.col("day_of_month") - 1
        log_hour = from_epoch_hour(
            epoch_day * HOURS_PER_DAY + F.col("hour_of_day")
        ).alias("log_hour")
        exploded_df = self.read().select("log_month", *PAGE_KEY, F.inline("hours"))
        return exploded_df.select(log_hour, *PAGE_KEY, "page_hits", "page_size")


def _aggregate_period_totals(rows: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("total_hits", "total_size"))
    return rows.groupBy("log_day", "period_start", *PAGE_KEY, "grain").agg(*totals)


def _to_daily_grain_before(rows: DataFrame, cutoff: date) -> DataFrame:
    def replace_before_cutoff(value: Column, name: str) -> Column:
        return F.when(F.col("log_day") < str(cutoff), value).otherwise(F.col(name))

    day_start = from_epoch_hour(F.unix_date("log_day") * HOURS_PER_DAY)
    daily_values = {"period_start": day_start, "grain": F.lit("day")}
    return rows.withColumns(
        {
            name: replace_before_cutoff(value, name)
            for name, value in daily_values.items()
        }
    )
