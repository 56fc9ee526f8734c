"""Approximate aggregations that shuffle only mergeable, bounded-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.titles import is_image
from pagetide.plans.terms import explode_terms
from pagetide.plans.trends import add_log_day
from pagetide.schema import PAGE_KEY

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.05% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# Global sketches are merged in two stages, so the final task receives at most this many.
MERGE_GROUPS = 256
DAYS_PER_WEEK = 7


def approx_distinct_titles(records_df: DataFrame) -> DataFrame:
    """Return each project's exact row count and approximate distinct title and image title counts."""
    title = F.col("page_title")
    image_title = F.when(is_image(title), title)
    return (
        records_df.dropna(subset=list(PAGE_KEY))
        .groupBy("project_code")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(_build_hll_sketch(title)).alias("approx_titles"),
            F.hll_sketch_estimate(_build_hll_sketch(image_title)).alias(
                "approx_image_titles"
            ),
        )
    )


def approx_size_quantiles(
    records_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Approximate each `percentile` with an observed page size. Returns no rows if no size is known."""
    sketches_df = (
        records_df.dropna(subset=["page_size"])
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("record_count"),
            F.kll_sketch_agg_bigint("page_size", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_df = sketches_df.agg(
        F.sum("record_count").alias("record_count"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    sizes = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    quantiles = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), sizes.alias("approx_size")
    )
    return (
        merged_df.filter(F.col("record_count") > 0)
        .select("record_count", F.inline(quantiles))
        .select("percentile", "record_count", "approx_size")
    )


def approx_frequent_terms(records_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every term with at least `min_share` of all occurrences, and none below half of that.

    A frequent-items sketch with m slots has an error of at most 3.5 / m of all occurrences. It is
    sized to keep the error under `min_share` / 8, and the cutoff is set at 0.75 * `min_share`.
    """
    max_items_tracked = F.lit(int(3.5 * 8 / min_share))
    max_items_reported = F.lit(int(2 / min_share))
    sketches_df = (
        explode_terms(records_df)
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("occurrences"),
            F.call_function(
                "approx_top_k_accumulate", F.col("term"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; an ungrouped merge would fail.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("occurrences").alias("total_occurrences"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_reported
    )
    counts_df = merged_df.select(
        F.inline(top_items).alias("term", "approx_count"), "total_occurrences"
    )
    return counts_df.filter(
        F.col("approx_count") >= 0.75 * min_share * F.col("total_occurrences")
    )


def daily_page_sketches(feed_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of distinct titles per project and `log_day`."""
    sketch = _build_hll_sketch(F.col("page_title"))
    return (
        add_log_day(feed_df)
        .groupBy("project_code", "log_day")
        .agg(sketch.alias("sketch"))
    )


def weekly_page_estimates(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct page counts using only the daily sketches."""
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches_df.withColumn("age", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy("project_code", F.date_add("log_day", "age").alias("log_day"))
        .agg(
            F.max(daily_estimate).alias("approx_day_pages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_week_pages"),
        )
        .dropna(subset=["approx_day_pages"])
    )


def _build_hll_sketch(text: Column) -> Column:
    """Build an HLL sketch of `text`, hashing first because the sketch would ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(text.isNotNull(), F.xxhash64(text)), DISTINCT_SKETCH_BITS
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
