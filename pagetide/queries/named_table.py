"""Spark SQL queries, storage and export for `page_views` as a named table."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import exports
from pagetide.plans import headline_sql, quality
from pagetide.plans.report import combine_report_sections
from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table
from pagetide.workspace import new_scratch_path

VIEW_NAME = "pagetide_records"
BY_PROJECT_TABLE_NAME = "pagetide_records_by_project"
PREVIEW_ROWS = 5


def _register_view(spark: SparkSession, data_dir: str) -> str:
    read_table(spark, data_dir, "page_views").createOrReplaceTempView(VIEW_NAME)
    return VIEW_NAME


def _run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    return headline_sql.run_statement(spark, statement, _register_view(spark, data_dir))


def named_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all records from the temp view using Spark SQL."""
    return _run_sql(spark, data_dir, headline_sql.ALL_RECORDS)


NAMED_TABLE_ROWS_SQL = "SELECT * FROM page_views"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows as a preview of the table."""
    return named_table_rows(spark, data_dir).limit(PREVIEW_ROWS)


def sql_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five headline queries on the table using Spark SQL, keeping rows with nulls."""
    return combine_report_sections(
        headline_sql.run_report_queries(spark, _register_view(spark, data_dir))
    )


SQL_TABLE_REPORT_SQL = sql.report("page_views")


def sql_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select image records using a case-insensitive pattern match in Spark SQL."""
    return _run_sql(spark, data_dir, headline_sql.IMAGE_RECORDS)


SQL_IMAGE_ROWS_SQL = f"SELECT * FROM page_views WHERE {sql.IS_IMAGE}"


def sql_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title terms using Spark SQL."""
    return _run_sql(spark, data_dir, headline_sql.TOP_TERMS_QUERY)


SQL_TOP_TERMS_SQL = sql.top_terms("page_views")


def sql_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row with the most hits per project using Spark SQL."""
    return _run_sql(spark, data_dir, headline_sql.TOP_TITLE_PER_PROJECT)


SQL_TOP_TITLES_SQL = sql.top_titles("page_views")


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, negative values and duplicates per project, as these can distort results."""
    return quality.table_quality_profile(read_table(spark, data_dir, "page_views"))


TABLE_QUALITY_PROFILE_SQL = """
SELECT project_code, count(*) AS row_count,
       count(*) FILTER (coalesce(page_title, '') = '') AS missing_titles,
       count(*) FILTER (page_hits IS NULL) AS null_hits,
       count(*) FILTER (page_size IS NULL) AS null_sizes,
       count(*) FILTER (page_hits < 0 OR page_size < 0) AS negative_rows,
       count(*) FILTER (copy > 1) AS surplus_rows,
       count(DISTINCT page_title) FILTER (title_rows > 1) AS repeated_titles
FROM (
    SELECT *, count(*) OVER (PARTITION BY project_code, page_title) AS title_rows,
           row_number() OVER (PARTITION BY project_code, page_title, page_hits, page_size) AS copy
    FROM page_views
)
GROUP BY project_code
"""


def write_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records in a layout optimized for single-project reads, then read them all back."""
    records = read_table(spark, data_dir, "page_views")
    return exports.write_by_project(
        records, BY_PROJECT_TABLE_NAME, new_scratch_path(spark, "by-project")
    )


WRITE_BY_PROJECT_SQL = "SELECT * FROM page_views"


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records sorted by project and descending hits, with 1-based row numbers."""
    records = read_table(spark, data_dir, "page_views")
    return exports.export_sorted(records, new_scratch_path(spark, "sorted"))


SORTED_EXPORT_SQL = """
SELECT row_number() OVER (
           ORDER BY project_code NULLS LAST, page_hits DESC NULLS LAST,
                    page_title NULLS LAST, page_size NULLS LAST
       ) AS place, *
FROM page_views
"""
