"""Daily page aggregates, updated incrementally without reprocessing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.estimates import daily_page_sketches, weekly_page_estimates
from pagetide.plans.trends import add_log_day
from pagetide.schema import PAGE_KEY
from pagetide.sources.deltas import DeltaTable
from pagetide.sources.partitioned import PartitionedTable

_TOTALS_SCHEMA = (
    "log_day date, project_code string, page_title string, "
    "row_count bigint, total_hits bigint, total_size bigint"
)
_SKETCH_SCHEMA = "project_code string, log_day date, sketch binary"


class DailyPagesTable:
    """Row count, total hits and total size per page and day, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DeltaTable(spark, path, _TOTALS_SCHEMA, _aggregate_daily_totals)

    def add(self, feed: DataFrame, batch: str) -> None:
        """Add a feed batch to the totals of the affected days. Idempotent per `batch` name."""
        additions = add_log_day(feed).select(
            "log_day",
            *PAGE_KEY,
            F.lit(1).alias("row_count"),
            F.col("page_hits").alias("total_hits"),
            F.col("page_size").alias("total_size"),
        )
        self.table.add(additions, batch)

    def read(self) -> DataFrame:
        return self.table.read()


class DailySketchTable:
    """HLL sketches (at most 16 KB) of distinct pages per project and day, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SKETCH_SCHEMA)

    def add(self, feed: DataFrame) -> None:
        """Merge feed rows into the daily sketches. Previously added rows have no effect."""
        self._table.merge(daily_page_sketches(feed), _merge_sketches)

    def weekly_pages(self) -> DataFrame:
        """Estimate each project's distinct pages per day and over the trailing week."""
        return weekly_page_estimates(self._table.read())


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name) for name in ("row_count", "total_hits", "total_size")
    ]
    return rows.groupBy("log_day", *PAGE_KEY).agg(*totals)


def _merge_sketches(stored: DataFrame, additions: DataFrame) -> DataFrame:
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    return (
        stored.unionByName(additions)
        .groupBy("project_code", "log_day")
        .agg(merged_sketch)
    )
