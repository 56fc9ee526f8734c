"""Page title analysis across encodings and projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_or_zero
from pagetide.functions.projects import ENGLISH
from pagetide.functions.titles import (
    extract_file_extension,
    percent_decoded,
    title_terms,
)
from pagetide.operators.ranking import argmax_label
from pagetide.plans.headline import filter_image_records
from pagetide.plans.popularity import page_totals
from pagetide.schema import PAGE_KEY


def distinct_titles(records: DataFrame) -> DataFrame:
    """Return the distinct non-null `page_title` values."""
    return records.select("page_title").dropna().distinct()


def titles_with_terms(records: DataFrame) -> DataFrame:
    """Return each distinct title with its `terms` array, which may be empty."""
    return distinct_titles(records).withColumn(
        "terms", title_terms(F.col("page_title"))
    )


def filter_non_english_records(
    records: DataFrame, english_code: str = ENGLISH
) -> DataFrame:
    """Return the records whose project code is neither null nor `english_code`."""
    return records.filter(F.col("project_code") != english_code)


def non_english_images(records: DataFrame, english_code: str = ENGLISH) -> DataFrame:
    """Return the image records outside the English project, with their file `extension`."""
    images = filter_image_records(filter_non_english_records(records, english_code))
    return images.withColumn("extension", extract_file_extension(F.col("page_title")))


def decoded_title_totals(records: DataFrame) -> DataFrame:
    """Sum hits per project and percent-decoded title, and count each title's raw variants.

    Records are aggregated per page first, so each variant is decoded once per project.
    """
    return (
        page_totals(records)
        .groupBy(
            "project_code", percent_decoded(F.col("page_title")).alias("decoded_title")
        )
        .agg(
            F.count("*").alias("spelling_count"),
            F.sum("total_hits").alias("total_hits"),
        )
    )


def titles_missing_from_english(
    records: DataFrame, min_projects: int = 2, english_code: str = ENGLISH
) -> DataFrame:
    """Return titles requested in at least `min_projects` projects but never in the English one.

    `top_project` is the project in which the title has the most hits.
    """
    return (
        records.dropna(subset=list(PAGE_KEY))
        .groupBy(*PAGE_KEY)
        .agg(sum_or_zero("page_hits").alias("hits"))
        .groupBy("page_title")
        .agg(
            F.count("*").alias("project_count"),
            F.sum("hits").alias("total_hits"),
            argmax_label(F.col("project_code"), F.col("hits")).alias("top_project"),
            F.bool_or(F.col("project_code") == english_code).alias("in_english"),
        )
        .filter(~F.col("in_english") & (F.col("project_count") >= min_projects))
        .drop("in_english")
    )
