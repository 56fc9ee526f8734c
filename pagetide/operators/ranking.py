"""Top-k and ranking operators, global and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable

Ordering = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top `k` rows. Each task keeps a heap of size `k`, which avoids a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_with_rank(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return `top_k` with a leading 1-based `place` column. Only `k` rows reach the global window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return top_k(df, order_by, k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return each group's top `k` rows: the keys, a 1-based `place`, then the other columns.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups add no
    shuffle cost. This applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("place"), *non_key_cols).filter(
        F.col("place") <= k
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group, preserving the input schema."""
    return top_k_per_group(df, keys, order_by, 1).select(*df.columns)


def max_per_group_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows with their group's maximum `value_col`. All-null groups keep every row.

    The number of ties is unbounded, so this uses a join and filter instead of a window rank.
    """
    max_lookup = LookupTable.of(
        df.groupBy(*keys).agg(F.max(value_col).alias("_peak")), keys
    )
    return (
        max_lookup.attach(df)
        .filter(F.col(value_col).eqNullSafe(F.col("_peak")))
        .drop("_peak")
    )


def argmax_label(label: Column, value: Column) -> Column:
    """Aggregate to the `label` with the largest integer `value`, breaking ties by smallest label.

    Null values and null labels rank last.
    """
    # Bitwise NOT reverses integer order and, unlike negation, cannot overflow.
    sort_key = F.struct(
        value.isNull(), F.bitwise_not(value), label.isNull(), label.alias("label")
    )
    return F.min(sort_key)["label"]
