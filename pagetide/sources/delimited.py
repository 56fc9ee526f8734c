"""Parser for the export format: four unquoted fields delimited by single spaces, empty if null.

Lines are split directly because the CSV reader treats quotes and control characters as special,
whereas this format treats them as data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.fields import (
    DECIMAL_PATTERN,
    split_delimited_fields,
    to_measure,
)
from pagetide.schema import RECORD_COLUMNS
from pagetide.sources.text import read_lines

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each non-blank `line` into four string columns, null where empty or missing."""
    columns = [
        F.nullif(F.get("fields", position), F.lit("")).alias(name)
        for position, name in enumerate(RECORD_COLUMNS)
    ]
    return (
        lines_df.filter(F.trim("line") != "")
        .select(split_delimited_fields(F.col("line")).alias("fields"))
        .select(*columns)
    )


def parse_delimited(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into a typed row. An invalid measure nulls only that column."""
    measures = {name: to_measure(F.col(name)) for name in ("page_hits", "page_size")}
    return split_fields(lines_df).withColumns(measures)


def read_delimited(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read the export files at `path`, using either the record schema or inferred types.

    Type inference requires an extra pass over the files, but no values are lost to failed casts.
    """
    lines_df = read_lines(spark, path)
    if not infer_types:
        return parse_delimited(lines_df)
    types = infer_column_types(lines_df).collect()
    return split_fields(lines_df).withColumns(
        {name: F.col(name).cast(dtype) for name, dtype, _ in types}
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return, for each column, the narrowest type that fits all its values and its null count."""
    profiles = [
        F.struct(
            F.max(_narrowest_type_index(F.col(name))).alias("widest"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        ).alias(name)
        for name in RECORD_COLUMNS
    ]
    inferred_type = F.get(F.lit(list(INFERRED_TYPES)), F.col("profile.widest"))
    return (
        split_fields(lines_df)
        .agg(*profiles)
        .unpivot([], list(RECORD_COLUMNS), "column_name", "profile")
        .select(
            "column_name",
            F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
            "profile.null_count",
        )
    )


def _narrowest_type_index(field: Column) -> Column:
    """Return the `INFERRED_TYPES` index of the narrowest type that fits a value; null if null."""
    int_value = to_measure(field)
    return (
        F.when(~field.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("string"))
        .when(int_value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(int_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(field.isNotNull(), INFERRED_TYPES.index("double"))
    )
