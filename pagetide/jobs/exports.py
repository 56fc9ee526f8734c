"""Export records and results with a specific sort order or partition layout."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import integer_divide
from pagetide.operators.joins import LookupTable
from pagetide.plans.headline import top_title_per_project
from pagetide.schema import RECORD_COLUMNS, RECORD_SCHEMA
from pagetide.session import get_shuffle_partitions
from pagetide.sources.tables import create_overwrite_writer
from pagetide.sources.text import read_lines, write_lines

PROJECT_SHARDS = 64
# Spark pads part-file numbers to five digits; beyond that, file names no longer sort correctly.
MAX_ORDERED_FILES = 100_000
ROWS_PER_SOURCE_BLOCK = 1000


def format_top_title_lines(records: DataFrame) -> DataFrame:
    """Format each project's code, top title and hits as a tab-separated `line`, sorted by code."""
    top_titles_df = top_title_per_project(records)
    return top_titles_df.select(F.concat_ws("\t", *top_titles_df.columns).alias("line"))


def export_top_title_lines(records: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the text from `format_top_title_lines` and read the lines back."""
    write_lines(format_top_title_lines(records), path)
    return read_lines(records.sparkSession, path)


def export_sorted(records: DataFrame, path: str) -> DataFrame:
    """Write globally sorted records and read them back with their row number in `place`.

    Rows are sorted by project, hits descending, title and size, with nulls last. Reading the files
    in name order preserves this order. `place` is a row's position in its file plus the row count
    of all preceding files, which avoids a second sort and a single-task bottleneck.
    """
    spark = records.sparkSession
    sort_keys = [
        F.asc_nulls_last("project_code"),
        F.desc_nulls_last("page_hits"),
        F.asc_nulls_last("page_title"),
        F.asc_nulls_last("page_size"),
    ]
    # Salt the range key with the source block so duplicate rows can be split across partitions.
    sorted_df = (
        records.select(*RECORD_COLUMNS, _source_block_id(records).alias("origin"))
        .repartitionByRange(
            min(get_shuffle_partitions(spark), MAX_ORDERED_FILES), *sort_keys, "origin"
        )
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    create_overwrite_writer(sorted_df, path).option("maxRecordsPerFile", 0).save()

    exported_df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    indexed_df = exported_df.select("*", "_metadata.file_name", "_metadata.row_index")
    # This unpartitioned window has one row per file, so at most MAX_ORDERED_FILES rows.
    file_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("file_name")
        .count()
        .select("file_name", file_offset.alias("offset"))
    )
    row_number = F.col("offset") + F.col("row_index") + 1
    joined_df = LookupTable.of(offsets_df, ["file_name"]).attach(indexed_df)
    return joined_df.select(row_number.alias("place"), *RECORD_COLUMNS)


def _source_block_id(records: DataFrame) -> Column:
    """Return an approximate source block id for each row that is stable across task retries."""
    try:
        row_index = records.metadataColumn("_metadata")["row_index"]
        records.select(row_index)
    except AnalysisException:
        # The row index is only available for DataFrames read directly from Parquet.
        row_index = F.lit(0)
    return F.spark_partition_id() + integer_divide(row_index, ROWS_PER_SOURCE_BLOCK)


def write_by_project(
    records: DataFrame, table: str, path: str, num_shards: int = PROJECT_SHARDS
) -> DataFrame:
    """Create or replace the named table with `records` stored at `path`, and return its rows.

    Rows are hash-partitioned by project into shards and sorted within files, so a filter on one
    project prunes to one partition. Unlike buckets, these files are splittable, so a skewed project
    is read by many tasks. Partitioning directly by project would turn the empty code into null.
    """
    spark = records.sparkSession
    backing_table = f"{table}_shards"
    shard_expr = f"pmod(hash(project_code), {num_shards:d})"
    # Rebalancing writes one file per small shard and splits large shards across tasks.
    rebalanced_df = records.withColumn("shard", F.expr(shard_expr)).hint(
        "rebalance", "shard"
    )
    sorted_df = rebalanced_df.sortWithinPartitions("shard", "project_code")
    create_overwrite_writer(sorted_df, path, "shard").saveAsTable(backing_table)
    # The predicate is always true. It lets the optimizer infer the shard from a project filter.
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} AS "
        f"SELECT * EXCEPT (shard) FROM {backing_table} WHERE shard = {shard_expr}"
    )
    return spark.table(table)
