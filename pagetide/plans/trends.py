"""Time series analysis of traffic.

`feed` holds records with a `log_hour` column; rows where it is null are dropped. Days are UTC dates.
Rows are aggregated per hour or day before any window, so the time range bounds each partition's size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.hours import (
    HOURS_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
    utc_day,
)
from pagetide.operators.joins import LookupTable
from pagetide.operators.ranking import top_k_per_group
from pagetide.plans.terms import explode_distinct_terms
from pagetide.schema import PAGE_KEY
from pagetide.workspace import materialize


def add_log_day(feed: DataFrame) -> DataFrame:
    """Drop rows with a null `log_hour` and add its UTC date as `log_day`."""
    return feed.dropna(subset=["log_hour"]).withColumn(
        "log_day", utc_day(F.col("log_hour"))
    )


def hourly_hits(feed: DataFrame, *keys: str) -> DataFrame:
    """Compute `total_hits` by `keys` and `hour` (hours since the Unix epoch)."""
    return (
        feed.dropna(subset=["log_hour"])
        .groupBy(*keys, to_epoch_hour(F.col("log_hour")).alias("hour"))
        .agg(F.sum("page_hits").alias("total_hits"))
    )


def project_hourly_series(feed: DataFrame) -> DataFrame:
    """Return each project's hourly hits from its first hour to its last, filling gaps with 0.

    `hits_24h` is the rolling 24-hour total and `day_change` the change since 24 hours earlier.
    """
    project_window = Window.partitionBy("project_code").orderBy("hour")
    gap_hours = F.coalesce(
        F.lead("hour").over(project_window) - F.col("hour") - 1, F.lit(0)
    )
    series = (
        hourly_hits(feed, "project_code")
        .withColumn("silent_hours", gap_hours)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "silent_hours")))
        .select(
            "project_code",
            (F.col("hour") + F.col("offset")).alias("hour"),
            F.when(F.col("offset") == 0, F.col("total_hits"))
            .otherwise(0)
            .alias("total_hits"),
        )
    )
    hits_24h_ago = F.lag("total_hits", HOURS_PER_DAY).over(project_window)
    return series.select(
        "project_code",
        from_epoch_hour(F.col("hour")).alias("log_hour"),
        "total_hits",
        F.sum("total_hits")
        .over(project_window.rowsBetween(1 - HOURS_PER_DAY, 0))
        .alias("hits_24h"),
        (F.col("total_hits") - hits_24h_ago).alias("day_change"),
    )


def daily_top_pages(feed: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` pages per project and day, with their exact rank on the previous day."""
    daily_totals = materialize(
        add_log_day(feed)
        .groupBy("log_day", *PAGE_KEY)
        .agg(F.sum("page_hits").alias("total_hits"))
    )
    order_by = [F.desc("total_hits"), "page_title"]
    top_pages = materialize(
        top_k_per_group(daily_totals, ["log_day", "project_code"], order_by, k)
    )

    prev_keys = top_pages.select(F.date_sub("log_day", 1).alias("log_day"), *PAGE_KEY)
    prev_ranks = _compute_daily_ranks(
        daily_totals, LookupTable.of(prev_keys, prev_keys.columns).attach(daily_totals)
    ).select(
        F.date_add("log_day", 1).alias("log_day"),
        *PAGE_KEY,
        F.col("place").alias("previous_place")
    )
    return top_pages.join(prev_ranks, prev_keys.columns, "left").select(
        *top_pages.columns, "previous_place"
    )


def _compute_daily_ranks(daily_totals: DataFrame, target_pages: DataFrame) -> DataFrame:
    """Rank a small subset of `daily_totals`, `target_pages`, within each project and day.

    The rank (`place`) is the count of pages ordered at or before the target, which needs no sort.
    """
    group_keys = ["log_day", "project_code"]
    probes = target_pages.groupBy(*group_keys).agg(
        F.collect_list(F.struct("page_title", "total_hits")).alias("probes")
    )
    hits = F.col("total_hits")
    probe_hits = F.col("probe.total_hits")
    wins_tiebreak = F.col("page_title") <= F.col("probe.page_title")
    return (
        LookupTable.of(probes, group_keys)
        .attach(daily_totals)
        .withColumn("probe", F.explode("probes"))
        .filter((hits > probe_hits) | ((hits == probe_hits) & wins_tiebreak))
        .groupBy(*group_keys, "probe.page_title")
        .agg(F.count("*").alias("place"))
    )


def trending_terms(feed: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's `k` terms with the largest day-over-day increase in hits.

    A day is excluded if the previous day has no rows, because there is no baseline to compare with.
    """
    dated_records = add_log_day(feed)
    prev_day_window = (
        Window.partitionBy("term").orderBy(F.unix_date("log_day")).rangeBetween(-1, -1)
    )
    hits_delta = F.col("total_hits") - F.col("previous_hits")
    rising_terms = (
        explode_distinct_terms(dated_records)
        .groupBy("log_day", "term")
        .agg(F.sum("page_hits").alias("total_hits"))
        .withColumn(
            "previous_hits", F.zeroifnull(F.sum("total_hits").over(prev_day_window))
        )
        .filter(hits_delta > 0)
    )
    comparable_days = dated_records.select(
        F.date_add("log_day", 1).alias("log_day")
    ).distinct()
    top_terms = top_k_per_group(
        rising_terms, ["log_day"], [hits_delta.desc(), "term"], k
    )
    return top_terms.join(comparable_days, "log_day")


def page_spikes(feed: DataFrame, min_hits: int = 20, factor: int = 10) -> DataFrame:
    """Find hours in which a page's hits exceed `factor` times its mean over the prior 24 hours.

    A spike needs at least `min_hits`. The feed's first 24 hours lack a full history and are skipped.
    """
    lookback_window = (
        Window.partitionBy(*PAGE_KEY).orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    )
    first_hour = feed.agg(to_epoch_hour(F.min("log_hour"))).scalar()
    hits, prior_hits = (
        F.col(name).cast("decimal(20,0)") for name in ("total_hits", "prior_hits")
    )
    return (
        hourly_hits(feed, *PAGE_KEY)
        .withColumn(
            "prior_hits", F.zeroifnull(F.sum("total_hits").over(lookback_window))
        )
        .filter(F.col("total_hits") >= min_hits)
        .filter(hits * HOURS_PER_DAY > prior_hits * factor)
        .filter(F.col("hour") >= first_hour + HOURS_PER_DAY)
        .select(
            *PAGE_KEY,
            from_epoch_hour(F.col("hour")).alias("log_hour"),
            "total_hits",
            "prior_hits"
        )
    )


def daily_page_turnover(feed: DataFrame) -> DataFrame:
    """Count pages per day and project: new, retained from the day before, or returning after a gap."""
    last_seen = F.lag("log_day").over(Window.partitionBy(*PAGE_KEY).orderBy("log_day"))
    days_since_last_seen = F.col("days_away")
    return (
        add_log_day(feed)
        .select("log_day", *PAGE_KEY)
        .distinct()
        .withColumn("days_away", F.datediff("log_day", last_seen))
        .groupBy("log_day", "project_code")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(days_since_last_seen.isNull()).alias("new_pages"),
            F.count_if(days_since_last_seen == 1).alias("kept_pages"),
            F.count_if(days_since_last_seen > 1).alias("returned_pages"),
        )
    )
