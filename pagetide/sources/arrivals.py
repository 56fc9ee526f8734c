"""Split a stored feed into arrival-ordered batches for backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` equal-width ranges of `arrival_col`, earliest first.

    `arrival_col` must be a non-null timestamp or integer column. The split is deterministic and
    every row falls in exactly one batch. Each batch is a range filter, so it avoids a full scan
    when the table is stored in arrival order.
    """
    column = F.col(arrival_col)
    start, end = df.agg(
        F.min(column).cast("bigint"), F.max(column).cast("bigint")
    ).first()
    if start is None:
        return []

    cutoffs = sorted(
        {start + (end - start) * i // num_batches for i in range(1, num_batches)}
        - {end}
    )
    batches, remaining_df = [], df
    for cutoff in cutoffs:
        upper_bound = F.lit(cutoff).cast(df.schema[arrival_col].dataType)
        batches.append(remaining_df.filter(column <= upper_bound))
        remaining_df = df.filter(column > upper_bound)
    return [*batches, remaining_df]
