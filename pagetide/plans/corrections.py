"""Apply corrections, which restate or withdraw a page's hourly totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_or_zero
from pagetide.operators.ranking import first_per_group
from pagetide.plans.trends import add_log_day
from pagetide.schema import PAGE_HOUR_KEY, RECORD_SCHEMA

CORRECTION_SCHEMA = (
    f"log_hour timestamp, {RECORD_SCHEMA}, "
    "correction_id bigint, issued_at timestamp, withdrawn boolean"
)


def compute_page_hour_totals(feed_df: DataFrame) -> DataFrame:
    """Sum hits and size per page and `log_hour`, the grain at which corrections apply."""
    return (
        feed_df.dropna(subset=["log_hour"])
        .groupBy(*PAGE_HOUR_KEY)
        .agg(
            F.sum("page_hits").alias("page_hits"), F.sum("page_size").alias("page_size")
        )
    )


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest row per page-hour by `issued_at`, breaking ties by highest `correction_id`.

    Rows with a null `issued_at`, such as original totals, are superseded by any issued correction.
    """
    order_by = [F.desc_nulls_last("issued_at"), F.desc_nulls_last("correction_id")]
    return first_per_group(corrections_df, PAGE_HOUR_KEY, order_by)


def build_page_total_versions(
    feed_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of page-hour totals, with one row per period without changes.

    `valid_from` is inclusive; `valid_to` is exclusive, and null for the current version. Feed rows
    accumulate in arrival order until the first correction; after that, the latest correction applies.
    """
    measures = ("page_hits", "page_size")
    correction = F.struct("correction_id", "withdrawn", *measures).alias("correction")
    arrival_events_df = feed_df.select(
        *PAGE_HOUR_KEY, F.col("arrived_at").alias("valid_from"), *measures
    )
    correction_events_df = corrections_df.select(
        *PAGE_HOUR_KEY, F.col("issued_at").alias("valid_from"), correction
    )
    events_df = (
        arrival_events_df.unionByName(correction_events_df, allowMissingColumns=True)
        .dropna(subset=["log_hour"])
        .groupBy(*PAGE_HOUR_KEY, "valid_from")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.max("correction").alias("correction"),
        )
    )

    window = Window.partitionBy(*PAGE_HOUR_KEY).orderBy("valid_from")
    latest_correction = F.col("deciding")
    state = F.col("state")
    running_totals = F.struct(
        *(F.sum(name).over(window).alias(name) for name in measures)
    )
    corrected_totals = F.struct(
        *(latest_correction[name].alias(name) for name in measures)
    )
    return (
        events_df.withColumn(
            "deciding", F.last("correction", ignorenulls=True).over(window)
        )
        .withColumn(
            "state",
            F.when(latest_correction.isNull(), running_totals).when(
                ~latest_correction["withdrawn"], corrected_totals
            ),
        )
        .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(window)))
        .filter("changed")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter(state.isNotNull())
        .select(*PAGE_HOUR_KEY, "valid_from", "valid_to", "state.*")
    )


def compute_correction_impact(
    feed_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Summarize the impact of the latest corrections for each affected day and project.

    Returns counts of restated, inserted and withdrawn page-hours, and the net `hit_change`.
    Withdrawing a page-hour that has no rows is a no-op. Page-hours whose corrected hits are null
    are excluded from `hit_change` and counted in `unknown_hits_count`.
    """
    original_df = compute_page_hour_totals(feed_df).select(
        *PAGE_HOUR_KEY, F.col("page_hits").alias("old_hits")
    )
    is_withdrawn = F.col("withdrawn")
    has_original = F.col("old_hits").isNotNull()
    hit_change = F.when(is_withdrawn, 0).otherwise(F.col("page_hits")) - F.zeroifnull(
        "old_hits"
    )
    return (
        add_log_day(get_latest_corrections(corrections_df))
        .join(original_df, list(PAGE_HOUR_KEY), "left")
        .groupBy("log_day", "project_code")
        .agg(
            F.count_if(has_original & ~is_withdrawn).alias("restated_count"),
            F.count_if(~has_original & ~is_withdrawn).alias("inserted_count"),
            F.count_if(has_original & is_withdrawn).alias("withdrawn_count"),
            F.count_if(hit_change.isNull()).alias("unknown_hits_count"),
            sum_or_zero(hit_change).alias("hit_change"),
        )
    )
