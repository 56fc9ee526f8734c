"""Sketch-based approximations that avoid the shuffle cost of exact aggregations."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.daily_pages import DailySketchTable
from pagetide.plans import estimates
from pagetide.sources.raw_log import parse_lines
from pagetide.sources.tables import read_table
from pagetide.workspace import new_scratch_path


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles and image titles per project in `page_views`."""
    return estimates.approx_distinct_titles(read_table(spark, data_dir, "page_views"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page size quartiles and tail quantiles in the raw log without sorting it."""
    return estimates.approx_size_quantiles(
        parse_lines(read_table(spark, data_dir, "log_lines"))
    )


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in `page_views` without counting the full vocabulary."""
    return estimates.approx_frequent_terms(read_table(spark, data_dir, "page_views"))


def approx_weekly_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's daily and weekly distinct pages from stored daily sketches."""
    sketch_table = DailySketchTable(spark, new_scratch_path(spark, "daily-sketches"))
    sketch_table.add(read_table(spark, data_dir, "hourly_views"))
    return sketch_table.weekly_pages()
