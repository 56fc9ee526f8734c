"""Spark SQL versions of the five headline report queries over a table or view of records.

Each statement takes the table or view name as the `:records` parameter.
"""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.projects import ENGLISH
from pagetide.functions.titles import IMAGE_EXTENSIONS
from pagetide.plans.headline import TOP_PROJECTS, TOP_TERMS

# Anchor with `\z`: `$` also matches before a trailing newline, which a stored title can contain.
_IS_IMAGE = rf"page_title RLIKE r'(?i)[.]({'|'.join(IMAGE_EXTENSIONS)})\z'"

PAGE_SIZE_STATS = """
SELECT coalesce(min(page_size), 0) AS min_size,
       coalesce(max(page_size), 0) AS max_size,
       coalesce(try_divide(try_sum(page_size), count(page_size)), avg(page_size), 0) AS avg_size
FROM IDENTIFIER(:records)
"""

IMAGE_COUNTS = f"""
SELECT count(*) AS image_title_count,
       count_if(project_code <> '{ENGLISH}') AS non_english_image_count
FROM IDENTIFIER(:records)
WHERE {_IS_IMAGE}
"""

TOP_TERMS_QUERY = rf"""
WITH cleaned AS (
    SELECT regexp_replace(lower(page_title), r'\W+', '') AS title FROM IDENTIFIER(:records)
)
SELECT term, count(*) AS count
FROM cleaned LATERAL VIEW explode(array_remove(split(title, '_'), '')) AS term
GROUP BY term
ORDER BY count DESC, term
LIMIT {TOP_TERMS}
"""

TOP_PROJECTS_QUERY = f"""
SELECT project_code, sum(page_hits) AS total_hits
FROM IDENTIFIER(:records)
GROUP BY project_code
ORDER BY total_hits DESC NULLS LAST, project_code NULLS LAST
LIMIT {TOP_PROJECTS}
"""

TOP_TITLE_PER_PROJECT = """
SELECT project_code, page_title, page_hits
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY project_code ORDER BY page_hits DESC NULLS LAST, page_title NULLS LAST
    ) AS place
    FROM IDENTIFIER(:records)
)
WHERE place = 1
ORDER BY project_code NULLS LAST
"""

ALL_RECORDS = (
    "SELECT project_code, page_title, page_hits, page_size FROM IDENTIFIER(:records)"
)
IMAGE_RECORDS = f"{ALL_RECORDS} WHERE {_IS_IMAGE}"

REPORT_QUERIES = {
    "page_size_stats": PAGE_SIZE_STATS,
    "image_counts": IMAGE_COUNTS,
    "top_terms": TOP_TERMS_QUERY,
    "top_projects": TOP_PROJECTS_QUERY,
    "top_title_per_project": TOP_TITLE_PER_PROJECT,
}


def run_statement(spark: SparkSession, statement: str, table_name: str) -> DataFrame:
    """Run one of this module's statements against `table_name`."""
    return spark.sql(statement, args={"records": table_name})


def run_report_queries(spark: SparkSession, table_name: str) -> dict[str, DataFrame]:
    """Run the five report queries against `table_name` and return the results by query name."""
    return {
        name: run_statement(spark, statement, table_name)
        for name, statement in REPORT_QUERIES.items()
    }
