"""Parser for the raw log format: whitespace-delimited project, title, hits and size.

Fields after the fourth are ignored. A line is malformed unless it has four fields and both
measures are integers, so parsed records never contain nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.fields import log_fields, to_measure
from pagetide.schema import RECORD_COLUMNS
from pagetide.sources.text import read_lines


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the four record columns parsed from `line`, null if unparsable, and a failure `reason`.

    `reason` is null for a valid line. Otherwise it is the first failed check, in the order
    `blank`, `too_few_fields`, `bad_hits`, `bad_size`.
    """
    fields = F.col("_fields")
    record = F.struct(
        F.get(fields, 0).alias("project_code"),
        F.get(fields, 1).alias("page_title"),
        to_measure(F.get(fields, 2)).alias("page_hits"),
        to_measure(F.get(fields, 3)).alias("page_size"),
        F.size(fields).alias("_field_count"),
    )
    reason = (
        F.when(F.col("project_code").isNull(), "blank")
        .when(F.col("_field_count") < len(RECORD_COLUMNS), "too_few_fields")
        .when(F.col("page_hits").isNull(), "bad_hits")
        .when(F.col("page_size").isNull(), "bad_size")
    )
    # Use a generator to block predicate pushdown. With a plain projection, each pushed-down filter
    # would re-evaluate the split expression.
    return (
        lines_df.withColumn("_fields", log_fields(F.col("line")))
        .select(*lines_df.columns, F.inline(F.array(record)))
        .select(*lines_df.columns, *RECORD_COLUMNS, reason.alias("reason"))
    )


def parse_lines(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and parsed record of each valid line, dropping malformed lines."""
    return (
        validate_lines(lines_df)
        .filter(F.col("reason").isNull())
        .select(*keep, *RECORD_COLUMNS)
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the raw log files at `path`."""
    return parse_lines(read_lines(spark, path))
