"""Helpers for reading and overwriting Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pagetide.sources.folders import Folder

# Prefixes of the entries Spark creates in an output folder, including those of incomplete writes.
_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or folder in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def read_parquet_or_empty(
    folder: Folder, schema: str, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read a Parquet folder with `schema`, or return an empty DataFrame if it has no data yet.

    If `partitions` is given, only those relative paths are listed and read.
    """
    candidates = (
        [folder] if partitions is None else [folder / name for name in partitions]
    )
    paths = [candidate.path for candidate in candidates if candidate.exists()]
    if not paths:
        return create_empty_df(folder.spark, schema)
    struct_type = StructType.fromDDL(schema)
    reader = folder.spark.read.schema(struct_type).option("basePath", folder.path)
    return reader.parquet(*paths).select(*struct_type.names)


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Create a writer whose `save()` overwrites previous output at `path`, as Parquet by default.

    Raises `FileExistsError` if `path` contains anything other than the output of such a write, so
    that a mistyped path cannot cause data loss.
    """
    allowed_prefixes = (
        (*_OUTPUT_PREFIXES, f"{partition_by}=") if partition_by else _OUTPUT_PREFIXES
    )
    for name in Folder(df.sparkSession, path).names():
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name}")

    writer = df.write.format("parquet").mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    return writer


def validate_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise `ValueError` if the output would overwrite the job's input or become part of it.

    `input_path` may be a glob.
    """
    source = Folder(spark, input_path)
    target = Folder(spark, output_path)
    if target.holds(source) or source.holds(target) or source.may_match(target):
        raise ValueError(f"The output {output_path} overlaps the input {input_path}")
