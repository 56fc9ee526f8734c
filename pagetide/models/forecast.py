"""A day-ahead forecast of each project's hourly hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.hours import HOURS_PER_DAY, from_epoch_hour
from pagetide.plans.trends import hourly_hits
from pagetide.workspace import materialize

# Age at which a day has half of yesterday's weight. Weights keep decaying but never reach zero.
HALF_LIFE_DAYS = 14
# Each hour is forecast from the same hour on earlier days (counted twice) and the adjacent hours.
SAMPLED_OFFSETS = [-1, 0, 0, 1]


def forecast_project_hits(
    feed: DataFrame, half_weight_days: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast the feed's last day from earlier days, returning `predicted_hits` and `actual_hits`.

    The forecast is the recency-weighted median of all the project's earlier hits around the same
    time of day, with missing hours filled with 0. The median captures daily seasonality while being
    robust to spikes and missing log files. Every project with earlier rows gets all 24 hours.
    """
    hourly_df = materialize(hourly_hits(feed, "project_code"))
    first_hour, last_hour = hourly_df.agg(F.min("hour"), F.max("hour")).first()
    forecast_start = (last_hour or 0) // HOURS_PER_DAY * HOURS_PER_DAY

    hour = F.col("hour")
    first_midnight = F.min(hour - F.pmod(hour, F.lit(HOURS_PER_DAY)))
    calendar_df = (
        hourly_df.filter(hour < forecast_start)
        .groupBy("project_code")
        .agg(F.greatest(first_midnight, F.lit(first_hour or 0)).alias("since"))
        .withColumn(
            "hour",
            F.explode(F.sequence("since", F.lit(forecast_start + HOURS_PER_DAY - 1))),
        )
    )
    series_df = calendar_df.join(hourly_df, ["project_code", "hour"], "left").fillna(
        0, ["total_hits"]
    )

    is_history = hour < forecast_start
    offsets = F.when(is_history, F.lit(SAMPLED_OFFSETS)).otherwise(F.lit([0]))
    target_hour = forecast_start + F.pmod(hour + F.col("offset"), F.lit(HOURS_PER_DAY))
    age_days = F.greatest(
        F.floor((forecast_start - 1 - hour) / HOURS_PER_DAY), F.lit(0)
    )
    weight = F.ceil(1000 * half_weight_days / (half_weight_days + age_days))
    median_hits = F.percentile(F.when(is_history, F.col("total_hits")), 0.5, weight)
    return (
        series_df.withColumn("offset", F.explode(offsets))
        .groupBy("project_code", from_epoch_hour(target_hour).alias("log_hour"))
        .agg(
            F.sum(F.when(~is_history, F.col("total_hits"))).alias("actual_hits"),
            F.greatest(median_hits, F.lit(0.0)).alias("predicted_hits"),
        )
    )
