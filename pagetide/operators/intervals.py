"""Operators for intervals of consecutive hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.hours import to_epoch_hour


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, summing `value_col`.

    An interval spans `first_hour` to `last_hour`, inclusive. All of a key's intervals go to one
    task, so pre-aggregate by hour to bound their number by the length of the time range.
    """
    window = Window.partitionBy(*keys).orderBy("first_hour", "last_hour")
    max_previous_end = F.max("last_hour").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = (
        to_epoch_hour(F.col("first_hour")) > to_epoch_hour(max_previous_end) + 1
    )
    return (
        intervals_df.withColumn("_after_gap", is_after_gap)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum(value_col).alias(value_col),
        )
        .drop("_run")
    )
