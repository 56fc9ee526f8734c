"""Shard a table by Hilbert curve order over multiple columns.

The curve preserves locality in every dimension, so each shard covers a narrow range of each
column, and a filter on any of them skips most files. Everything runs in the JVM.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import named, exclude_columns, with_running_total, save

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key_col: str = "doc_id",
    bits: int = 7,
) -> DataFrame:
    """Add `curve_index`, `shard` (0-based) and `slot` (0-based row number within the shard).

    Each dimension, of any orderable type, is quantised into `2 ** bits` bins by exact rank. Shards
    are contiguous ranges of the curve whose row counts differ by at most one. Ties are broken by
    `key_col`, so even a heavily skewed cell is split evenly across shards.

    Nulls sort first, and duplicate rows each get their own slot. If there are fewer rows than
    shards, some shards are empty. Output columns overwrite input columns of the same name, and all
    others pass through uninspected, regardless of size. Empty input returns no rows.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("Needs at least one shard, and a curve index of 1 to 63 bits")
    passthrough_cols = [
        named(name) for name in exclude_columns(df.columns, _OUTPUT_COLUMNS)
    ]
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    quantisers = _build_quantisers(df, dimensions, 1 << bits)
    points = df.select(
        F.struct(*passthrough_cols).alias("row"),
        named(key_col).alias("key"),
        *(quantiser.alias(axis) for quantiser, axis in zip(quantisers, axes)),
    )
    ranked_df = with_running_total(
        with_curve_index(points, axes, bits), ["curve_index", "key"]
    )

    shard = F.expr(f"(before * {num_shards}) DIV total")
    shard_start = F.expr(f"(shard * total + {num_shards - 1}) DIV {num_shards}")
    return ranked_df.withColumn("shard", shard.cast("int")).select(
        "row.*", "curve_index", "shard", (F.col("before") - shard_start).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, to a new directory."""
    sorted_df = sharded_df.repartitionByRange("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each dimension's min (`low`) and max (`high`) per shard, for data skipping."""
    range_cols = (
        F.struct(
            F.min(named(name)).alias("low"), F.max(named(name)).alias("high")
        ).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(*range_cols)


def with_curve_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinates below `2 ** bits` with their Hilbert index (Skilling, 2004).

    Each step is a separate projection, which avoids deeply nested expression trees.
    """
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for name in axes:
            axis = F.col(name)
            should_reflect = axis.bitwiseAND(1 << level) != 0
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_bits_mask)
            updates = {
                name: axis.bitwiseXOR(F.when(should_reflect, 0).otherwise(swap_mask))
            }
            updates[axes[0]] = first_axis.bitwiseXOR(
                F.when(should_reflect, low_bits_mask).otherwise(swap_mask)
            )
            points = points.withColumns(updates)

    interleaved_bits = [
        (level, name) for level in range(bits) for name in reversed(axes)
    ]
    gray_code = reduce(
        Column.bitwiseOR,
        (
            F.shiftleft(F.getbit(name, F.lit(level)).cast("bigint"), position)
            for position, (level, name) in enumerate(interleaved_bits)
        ),
    )
    points = points.withColumn("curve_index", gray_code).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        decoded = F.col("curve_index").bitwiseXOR(F.shiftright("curve_index", shift))
        points = points.withColumn("curve_index", decoded)
    return points


def _build_quantisers(
    df: DataFrame, dimensions: Sequence[str], num_bins: int
) -> list[Column]:
    """Build one expression per dimension that maps a value to the quantile bin of its mid-rank.

    All dimensions are counted in one pass. Only each bin's lower bound is collected to the driver.
    """
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    value_counts = (
        df.select(
            *(
                named(name).alias(value_col)
                for name, value_col in zip(dimensions, value_cols)
            )
        )
        .groupingSets([[value_col] for value_col in value_cols], *value_cols)
        .agg(F.grouping_id().alias("dimension"), F.count("*").alias("rows"))
    )
    row_count_sql = f"(total DIV {len(value_cols)})"
    bin_index = F.expr(
        f"((before % {row_count_sql} + rows DIV 2) * {num_bins}) DIV {row_count_sql}"
    )
    lower_bounds = (
        with_running_total(save(value_counts), ["dimension", *value_cols], "rows")
        .groupBy(bin_index.alias("cell"))
        .agg(*(F.min(value_col).alias(value_col) for value_col in value_cols))
        .collect()
    )

    def build_binary_search(
        column: Column, bin_edges: list[tuple[int, object]]
    ) -> Column:
        if len(bin_edges) == 1:
            return F.lit(bin_edges[0][0]).cast("bigint")
        mid = len(bin_edges) // 2
        upper_branch = F.when(
            column >= bin_edges[mid][1], build_binary_search(column, bin_edges[mid:])
        )
        return upper_branch.otherwise(build_binary_search(column, bin_edges[:mid]))

    def get_bin_edges(value_col: str) -> list[tuple[int, object]]:
        return sorted(
            (row["cell"], row[value_col])
            for row in lower_bounds
            if row[value_col] is not None
        )

    return [
        build_binary_search(named(name), [(0, None), *get_bin_edges(value_col)])
        for name, value_col in zip(dimensions, value_cols)
    ]
