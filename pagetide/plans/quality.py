"""Data quality profiles for issues in stored records that would distort query results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.hours import SECONDS_PER_HOUR
from pagetide.functions.numbers import doubling_band, sum_or_zero
from pagetide.schema import PAGE_KEY, RECORD_COLUMNS


def table_quality_profile(records: DataFrame) -> DataFrame:
    """Count rows with missing or negative values, duplicate rows and repeated titles per project.

    Aggregates by full record, then by page, then by project, so each step shuffles less data.
    """
    title = F.col("page_title")
    hits = F.col("page_hits")
    size = F.col("page_size")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("copies")))

    metrics = {
        "row_count": F.sum("copies"),
        "missing_titles": count_rows_where(title.isNull() | (title == "")),
        "null_hits": count_rows_where(hits.isNull()),
        "null_sizes": count_rows_where(size.isNull()),
        "negative_rows": count_rows_where((hits < 0) | (size < 0)),
        "surplus_rows": F.sum(F.col("copies") - 1),
    }
    return (
        records.groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(*PAGE_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("project_code")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count_if(title.isNotNull() & (F.col("row_count") > 1)).alias(
                "repeated_titles"
            ),
        )
    )


def arrival_delay_profile(feed: DataFrame) -> DataFrame:
    """Build a histogram of arrival delay after the end of each row's `log_hour`.

    Rows with a null `log_hour` are excluded. `from_minutes` is the lower bound of a power-of-two
    bucket (0, 1, 2, 4 and so on), or -1 for rows that arrived before their hour ended.
    `arrived_share` is the cumulative share of rows that arrived by the end of the bucket.
    """
    delay_seconds = (
        F.unix_seconds("arrived_at") - F.unix_seconds("log_hour") - SECONDS_PER_HOUR
    )
    # There are at most 65 buckets, so these unpartitioned windows are cheap.
    cumulative_window = Window.orderBy("from_minutes")
    total_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count_sum = F.sum("row_count")
    return (
        feed.dropna(subset=["log_hour"])
        .groupBy(doubling_band(F.floor(delay_seconds / 60)).alias("from_minutes"))
        .agg(F.count("*").alias("row_count"), F.sum("page_hits").alias("total_hits"))
        .withColumn(
            "arrived_share",
            row_count_sum.over(cumulative_window) / row_count_sum.over(total_window),
        )
    )
