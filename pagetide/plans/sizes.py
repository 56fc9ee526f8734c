"""Page size distribution: histogram, percentiles and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import doubling_band, sum_or_zero, integer_divide
from pagetide.functions.titles import is_image
from pagetide.operators.distribution import exact_percentiles
from pagetide.operators.joins import LookupTable


def size_histogram(records: DataFrame) -> DataFrame:
    """Aggregate rows and hits per power-of-two size bucket, for images and for other pages."""
    return (
        records.dropna(subset=["page_size"])
        .groupBy(
            is_image(F.col("page_title")).alias("is_image"),
            doubling_band(F.col("page_size")).alias("band_start"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("page_hits").alias("total_hits"),
        )
    )


def size_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact size percentiles per project (`p50_size` and so on), without interpolation."""
    percentile_cols = {f"p{percentile}_size": percentile for percentile in percentiles}
    valid_records = records.dropna(subset=["project_code"])
    return exact_percentiles(
        valid_records, ["project_code"], "page_size", percentile_cols
    )


def size_outliers(records: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return the records whose `size_per_hit` exceeds their project's `upper_fence`.

    The fence is `iqr_multiplier` interquartile ranges above the third quartile (Tukey's rule).
    """
    hits = F.col("page_hits")
    size = F.col("page_size")
    is_valid = F.col("project_code").isNotNull() & (hits > 0) & (size >= 0)
    with_ratio = records.filter(is_valid).withColumn(
        "size_per_hit", integer_divide(size, hits)
    )

    quartiles = exact_percentiles(
        with_ratio, ["project_code"], "size_per_hit", {"q1": 25, "q3": 75}
    )
    # A fence that overflows 64 bits becomes null, which correctly yields no outliers.
    fence = F.try_add(
        "q3", F.try_multiply(F.col("q3") - F.col("q1"), F.lit(iqr_multiplier))
    )
    fences = quartiles.select("project_code", fence.alias("upper_fence"))
    return (
        LookupTable.of(fences, ["project_code"])
        .attach(with_ratio)
        .filter(F.col("size_per_hit") > F.col("upper_fence"))
    )
