"""Main batch job: build and save the report of the five headline results from raw log files."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans.report import build_full_report
from pagetide.sources.raw_log import read_log
from pagetide.sources.tables import create_overwrite_writer, validate_no_path_overlap


def run_report(
    spark: SparkSession, input_path: str, report_path: str = ""
) -> DataFrame:
    """Compute the five headline results for the log at `input_path` and return the report.

    The report is written as Parquet to `report_path`, overwriting any existing output. If
    `report_path` is empty, nothing is written.
    """
    if not report_path:
        return build_full_report(read_log(spark, input_path))

    validate_no_path_overlap(spark, input_path, report_path)
    report_df = build_full_report(read_log(spark, input_path))
    create_overwrite_writer(report_df.hint("rebalance"), report_path).save()
    return spark.read.schema(report_df.schema).parquet(report_path)
