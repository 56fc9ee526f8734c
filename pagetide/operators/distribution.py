"""Exact ranks and percentiles within groups that are too large to sort in one task.

Equal values are pre-aggregated before the shuffle, and nearby values are grouped into buckets.
Running totals are computed within each bucket and across bucket totals, never over a whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import ceil_percent, sum_or_zero
from pagetide.operators.joins import LookupTable, null_safe_join

# A bucket spans about 3% of its values' magnitude, and at most 2^20 distinct values.
BUCKETS_PER_LOG_UNIT = 32
MAX_BUCKET_WIDTH_BITS = 20


def compute_cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return cumulative counts and sums for each group and distinct integer in `value_col`.

    `step_rows` is the number of rows with the value. `rows_before` and `sum_before` are the count
    and sum of preceding values; `group_rows` and `group_sum` are the group totals. Nulls sort last.
    """
    sort_order = F.desc_nulls_last if descending else F.asc_nulls_last
    bucket_keys = [*keys, "_band"]
    value_counts_df = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("step_rows"))
        .withColumns(
            {
                "_sum": F.col(value_col) * F.col("step_rows"),
                "_band": _value_bucket(F.col(value_col)),
            }
        )
    )
    buckets_df = (
        value_counts_df.groupBy(*bucket_keys)
        .agg(F.sum("step_rows").alias("_rows"), sum_or_zero("_sum").alias("_sum"))
        .select(
            *bucket_keys,
            _sum_preceding("_rows", keys, sort_order("_band")).alias("_rows_offset"),
            _sum_preceding("_sum", keys, sort_order("_band")).alias("_sum_offset"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
            F.sum("_sum").over(Window.partitionBy(*keys)).alias("group_sum"),
        )
    )
    rows_before = F.col("_rows_offset") + _sum_preceding(
        "step_rows", bucket_keys, sort_order(value_col)
    )
    sum_before = F.col("_sum_offset") + _sum_preceding(
        "_sum", bucket_keys, sort_order(value_col)
    )
    return null_safe_join(value_counts_df, buckets_df, bucket_keys).select(
        *keys,
        value_col,
        "step_rows",
        rows_before.alias("rows_before"),
        sum_before.alias("sum_before"),
        "group_rows",
        "group_sum",
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a greater `value_col`.

    Ranks are computed per distinct value and joined back, which avoids sorting the input rows.
    """
    ranks_df = compute_cumulative_distribution(
        df, keys, value_col, descending=True
    ).select(*keys, value_col, (F.col("rows_before") + 1).alias(rank_col))
    return LookupTable.of(ranks_df, [*keys, value_col]).attach(df)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `row_count` of non-null values and one column per named percentile.

    Uses the nearest-rank method: percentile p (1 to 100) of n sorted values is at position
    ceil(p * n / 100). The first pass counts rows per bucket. The second keeps only the few
    buckets that contain a target position, so most values are never shuffled.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = df.dropna(subset=[value_col]).select(
        *keys, value_col, _value_bucket(F.col(value_col)).alias("_band")
    )
    # For each percentile, whether its position falls within the `count` rows after offset `_before`.
    contains_percentile = {
        name: (ceil_percent(F.col("row_count"), p) - F.col("_before")).between(
            1, F.col("count")
        )
        for name, p in percentiles.items()
    }
    target_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .withColumn("_before", _sum_preceding("count", keys, F.asc("_band")))
        .withColumn("row_count", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(F.array_contains(F.array(*contains_percentile.values()), True))
        .drop("count")
    )
    return (
        LookupTable.of(target_buckets_df, bucket_keys)
        .attach(bucketed_df)
        .groupBy(*target_buckets_df.columns, value_col)
        .count()
        .withColumn(
            "_before",
            F.col("_before") + _sum_preceding("count", bucket_keys, F.asc(value_col)),
        )
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.min(F.when(condition, F.col(value_col))).alias(name)
                for name, condition in contains_percentile.items()
            )
        )
    )


def _value_bucket(value: Column) -> Column:
    """Return a bucket ID that is monotonically non-decreasing in `value`."""
    signed_log = F.signum(value) * F.log1p(F.abs(value.cast("double")))
    return F.floor(signed_log * BUCKETS_PER_LOG_UNIT) + F.shiftright(
        value, MAX_BUCKET_WIDTH_BITS
    )


def _sum_preceding(value_col: str, keys: Sequence[str], order_by: Column) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value_col).over(preceding_window))
