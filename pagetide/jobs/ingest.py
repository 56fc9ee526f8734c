"""Single-pass ingestion of raw log lines into tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagetide.functions.numbers import exact_mean, sum_or_zero
from pagetide.functions.projects import ENGLISH
from pagetide.functions.titles import is_image
from pagetide.schema import RECORD_COLUMNS
from pagetide.sources.folders import Folder
from pagetide.sources.raw_log import validate_lines, parse_lines
from pagetide.sources.tables import read_parquet_or_empty, create_overwrite_writer


class ValidationResult(NamedTuple):
    """The accepted and rejected output tables, which together cover every input line."""

    accepted: DataFrame
    rejected: DataFrame


def load_with_metrics(lines: DataFrame, table_path: str) -> DataFrame:
    """Parse and write `lines`, and return one row of metrics collected during the write.

    The metrics are observed in the write stage, where Spark counts each task once even if it is
    retried.
    """
    is_image_title = is_image(F.col("page_title"))
    metrics = [
        F.count("*").alias("record_count"),
        F.coalesce(F.min("page_size"), F.lit(0)).alias("min_size"),
        F.coalesce(F.max("page_size"), F.lit(0)).alias("max_size"),
        sum_or_zero("page_size").alias("total_size"),
        F.coalesce(exact_mean("page_size"), F.lit(0.0)).alias("avg_size"),
        F.count_if(is_image_title).alias("image_title_count"),
        F.count_if(is_image_title & (F.col("project_code") != ENGLISH)).alias(
            "non_english_image_count"
        ),
    ]
    records = parse_lines(lines)
    observation = Observation()
    create_overwrite_writer(records.observe(observation, *metrics), table_path).save()

    metric_values = observation.get
    columns = [
        F.lit(metric_values[field.name]).cast(field.dataType).alias(field.name)
        for field in records.agg(*metrics).schema
    ]
    return lines.sparkSession.range(1, numPartitions=1).select(*columns)


def load_with_quarantine(lines: DataFrame, path: str) -> ValidationResult:
    """Write valid records to `path/verdict=accepted` and invalid lines to `path/verdict=rejected`.

    Rejected rows keep the raw line and add a `reason`; other input columns, such as ids, pass
    through to both tables. A single write produces both, so each line ends up in exactly one.
    """
    validated_df = validate_lines(lines)
    is_valid = F.col("reason").isNull()
    classified_df = validated_df.withColumns(
        {
            "verdict": F.when(is_valid, "accepted").otherwise("rejected"),
            "line": F.when(~is_valid, F.col("line")),
            **{name: F.when(is_valid, F.col(name)) for name in RECORD_COLUMNS},
        }
    )
    create_overwrite_writer(classified_df, path, partition_by="verdict").save()

    def read_partition(verdict: str, *columns: str) -> DataFrame:
        folder = Folder(lines.sparkSession, path) / f"verdict={verdict}"
        return read_parquet_or_empty(
            folder, validated_df.select(*columns).schema.toNullable().toDDL()
        )

    passthrough_columns = [name for name in lines.columns if name != "line"]
    return ValidationResult(
        accepted=read_partition("accepted", *passthrough_columns, *RECORD_COLUMNS),
        rejected=read_partition("rejected", *lines.columns, "reason"),
    )
