"""Queries that run directly on the space-delimited export in `delimited_lines`."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.titles import terms_without_capitals
from pagetide.plans import headline
from pagetide.plans.report import build_totals_report
from pagetide.queries import common_sql as sql
from pagetide.sources.delimited import infer_column_types, read_delimited
from pagetide.sources.tables import read_table
from pagetide.sources.text import restore_text_files


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's text files into four typed columns, keeping incomplete rows."""
    return read_delimited(
        spark, restore_text_files(read_table(spark, data_dir, "delimited_lines"))
    )


SCAN_DELIMITED_SQL = f"WITH {sql.EXPORTED_CTE} SELECT * FROM exported"


def infer_delimited_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column of the export from all of its values."""
    return infer_column_types(read_table(spark, data_dir, "delimited_lines"))


INFER_DELIMITED_TYPES_SQL = f"""
WITH {sql.EXPORTED_CTE},
names AS (SELECT unnest(['project_code', 'page_title', 'page_hits', 'page_size']) AS column_name),
cells AS (
    SELECT *, true AS present, {sql.parse_bigint("cell")} AS number
    FROM export_fields UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(number AS INTEGER)) THEN 'int'
           WHEN count(number) THEN 'bigint'
           WHEN count(*) FILTER (
               regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           ) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(present) - count(cell) AS null_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""


def delimited_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size stats, image counts and top projects for the export, keeping incomplete rows."""
    return build_totals_report(scan_delimited(spark, data_dir))


DELIMITED_REPORT_SQL = f"""
WITH {sql.EXPORTED_CTE}
SELECT * EXCLUDE (detail) FROM ({sql.report("exported")})
WHERE query IN ('page_size_stats', 'image_counts', 'top_projects')
"""


def top_terms_strip_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms with uppercase letters stripped, to match results built that way."""
    return headline.top_terms(
        scan_delimited(spark, data_dir), terms_of=terms_without_capitals
    )


TOP_TERMS_STRIP_FIRST_SQL = f"""
WITH {sql.EXPORTED_CTE} {sql.top_terms("exported", sql.extract_terms("page_title"))}
"""


def top_titles_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with the most hits per project, including ties."""
    return headline.top_titles_with_ties(scan_delimited(spark, data_dir))


TOP_TITLES_WITH_TIES_SQL = f"""
WITH {sql.EXPORTED_CTE}
SELECT * FROM exported
QUALIFY page_hits IS NOT DISTINCT FROM max(page_hits) OVER (PARTITION BY project_code)
"""
