"""Read and write headerless UTF-8 text files as DataFrames with a single `line` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.tables import create_overwrite_writer
from pagetide.workspace import new_scratch_path

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# The low bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob, decompressing `.gz` and `.bz2` files.

    Gzip files are not splittable, so each is read by one task. If that would leave most cores idle,
    the lines are repartitioned, since downstream processing costs far more than decompression.
    """
    lines_df = spark.read.text(path).toDF("line")
    num_cores = spark.sparkContext.defaultParallelism
    has_low_parallelism = lines_df.rdd.getNumPartitions() * 2 < num_cores
    if has_low_parallelism and any(
        name.endswith(".gz") for name in lines_df.inputFiles()
    ):
        return lines_df.repartition(num_cores)
    return lines_df


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `line` column in order, one file per partition, overwriting previous output."""
    # Readers strip a file's leading BOM, so prepend an extra one if the first line starts with one.
    line = F.col("line")
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    prefix = F.when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    escaped_df = lines_df.select(F.concat(prefix, line))
    create_overwrite_writer(escaped_df, path).format("text").option(
        "maxRecordsPerFile", 0
    ).save()


def restore_text_files(archive_df: DataFrame) -> str:
    """Write an archived table of lines to text files in a new scratch folder; return its path."""
    output_path = new_scratch_path(archive_df.sparkSession, "text")
    write_lines(archive_df, output_path)
    return output_path
