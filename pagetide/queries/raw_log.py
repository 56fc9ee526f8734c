"""Headline queries and the combined report over the raw log in `log_lines`."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import exports
from pagetide.jobs.report import run_report
from pagetide.plans import headline
from pagetide.plans.markdown import HEADINGS, render_markdown
from pagetide.plans.report import build_cached_report, build_full_report
from pagetide.queries import common_sql as sql
from pagetide.sources.raw_log import parse_lines, read_log
from pagetide.sources.tables import read_table
from pagetide.sources.text import read_lines, restore_text_files
from pagetide.workspace import new_scratch_path


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "log_lines"))


def _restore_log_files(spark: SparkSession, data_dir: str) -> str:
    return restore_text_files(read_table(spark, data_dir, "log_lines"))


def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: read the log files and write all five query results as one report."""
    return run_report(
        spark, _restore_log_files(spark, data_dir), new_scratch_path(spark, "report")
    )


def cached_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log report by caching the parsed records and running each query separately."""
    return build_cached_report(_records(spark, data_dir))


LOG_REPORT_SQL = CACHED_LOG_REPORT_SQL = (
    f"WITH {sql.RECORDS_CTE} {sql.report('records')}"
)


def readable_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the log report as Markdown lines in display order."""
    return render_markdown(build_full_report(_records(spark, data_dir)))


READABLE_LOG_REPORT_SQL = f"""
WITH report AS ({LOG_REPORT_SQL})
SELECT DISTINCT '## ' || (MAP {HEADINGS})[query] AS line FROM report
UNION ALL
SELECT concat('- ', array_to_string([
           concat_ws(if(contains(name, '`'), ' ', ''), repeat('`', len(split(name, '`'))),
                     name, repeat('`', len(split(name, '`'))))
           FOR name IN [item, detail] IF name IS NOT NULL
       ], ' '), ': ', long_value, printf('%.2f', double_value))
FROM report
"""


def page_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean page size."""
    return headline.page_size_stats(_records(spark, data_dir))


PAGE_SIZE_STATS_SQL = f"WITH {sql.RECORDS_CTE} {sql.size_stats('records')}"


def image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count image records, in total and outside the English project."""
    return headline.image_counts(_records(spark, data_dir))


IMAGE_COUNTS_SQL = f"WITH {sql.RECORDS_CTE} {sql.image_counts('records')}"


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title terms."""
    return headline.top_terms(_records(spark, data_dir))


TOP_TERMS_SQL = f"WITH {sql.RECORDS_CTE} {sql.top_terms('records')}"


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five projects with the most hits."""
    return headline.top_projects(_records(spark, data_dir))


TOP_PROJECTS_SQL = f"WITH {sql.RECORDS_CTE} {sql.top_projects('records')}"


def top_title_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the most hits per project, sorted by project."""
    return headline.top_title_per_project(_records(spark, data_dir))


TOP_TITLE_PER_PROJECT_SQL = f"WITH {sql.RECORDS_CTE} {sql.top_titles('records')}"


def top_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each project's top title as a tab-separated line."""
    return exports.format_top_title_lines(_records(spark, data_dir))


def export_top_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each project's top title to text files sorted by project, then read them back."""
    output_dir = new_scratch_path(spark, "top-titles")
    return exports.export_top_title_lines(_records(spark, data_dir), output_dir)


TOP_TITLE_LINES_SQL = EXPORT_TOP_TITLE_LINES_SQL = f"""
SELECT concat_ws(chr(9), project_code, page_title, page_hits) AS line
FROM ({TOP_TITLE_PER_PROJECT_SQL})
"""


def raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the log files without parsing them."""
    return read_lines(spark, _restore_log_files(spark, data_dir))


RAW_LOG_LINES_SQL = "SELECT line FROM log_lines"


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files into typed records, dropping malformed lines."""
    return read_log(spark, _restore_log_files(spark, data_dir))


PARSE_LOG_LINES_SQL = f"""
WITH {sql.RECORDS_CTE} SELECT project_code, page_title, page_hits, page_size FROM records
"""
