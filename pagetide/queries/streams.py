"""Streaming queries, each backfilled from a stored table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table
from pagetide.streaming.ingest import DropResentRows, LateRowSplit, LogIngest
from pagetide.streaming.leaderboards import (
    SlidingTopProjects,
    TopTerms,
    TopTitlePerProject,
)
from pagetide.streaming.upserts import HourlyStats, LatestCorrections, PageActivityRuns
from pagetide.workspace import new_scratch_path


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming log lines and append each record once, with its source file's log hour."""
    scratch_path = new_scratch_path(spark, "log-ingest")
    job = LogIngest(
        spark, scratch_path, lambda: read_table(spark, data_dir, "log_files")
    )
    return job.backfill(read_table(spark, data_dir, "log_lines"), "line_id")


STREAM_LOG_INGEST_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.DATED_FILES_CTE}
SELECT line_id, log_hour, project_code, page_title, page_hits, page_size
FROM records LEFT JOIN dated_files USING (file_id)
"""


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly feed so that resent records are emitted only once."""
    job = DropResentRows(spark, new_scratch_path(spark, "distinct-rows"))
    return job.backfill(read_table(spark, data_dir, "hourly_views"), "arrived_at")


STREAM_DROP_RESENT_ROWS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT DISTINCT log_hour, project_code, page_title, page_hits, page_size FROM whole_feed
"""


def stream_late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late and undated rows to a side table, and report late traffic per hour."""
    job = LateRowSplit(spark, new_scratch_path(spark, "late-split"))
    return job.backfill(read_table(spark, data_dir, "hourly_views"), "arrived_at")


STREAM_LATE_ROW_SPLIT_SQL = f"""
WITH {sql.FEED_CTE}
SELECT log_hour,
       count(*) FILTER (on_time) AS on_time_rows,
       coalesce(sum(page_hits) FILTER (on_time), 0)::BIGINT AS on_time_hits,
       count(*) FILTER (on_time IS NOT TRUE) AS late_rows,
       coalesce(sum(page_hits) FILTER (on_time IS NOT TRUE), 0)::BIGINT AS late_hits
FROM (
    SELECT *, timezone('UTC', arrived_at) <= log_hour + INTERVAL 2 HOUR AS on_time FROM whole_feed
)
GROUP BY log_hour
"""


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain size, image and hit metrics per project and hour, including late rows."""
    job = HourlyStats(spark, new_scratch_path(spark, "hourly-stats"))
    return job.backfill(read_table(spark, data_dir, "hourly_views"), "arrived_at")


STREAM_HOURLY_STATS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT log_hour, project_code, count(*) AS row_count, sum(page_hits)::BIGINT AS total_hits,
       min(page_size) AS min_size, max(page_size) AS max_size, avg(page_size) AS avg_size,
       count(*) FILTER ({sql.IS_IMAGE}) AS image_count
FROM feed GROUP BY log_hour, project_code
"""


def stream_page_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each page's runs of consecutive active hours, merging runs as gaps are filled."""
    job = PageActivityRuns(spark, new_scratch_path(spark, "activity-runs"))
    return job.backfill(read_table(spark, data_dir, "hourly_views"), "arrived_at")


STREAM_PAGE_ACTIVITY_RUNS_SQL = f"""
WITH {sql.FEED_CTE},
labelled AS (
    SELECT *, epoch(log_hour) / 3600 - dense_rank() OVER by_hour AS run
    FROM feed WINDOW by_hour AS (PARTITION BY project_code, page_title ORDER BY log_hour)
)
SELECT project_code, page_title, min(log_hour) AS first_hour, max(log_hour) AS last_hour,
       sum(page_hits)::BIGINT AS total_hits
FROM labelled GROUP BY project_code, page_title, run
"""


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order corrections and return the latest per key, unless it is withdrawn."""
    job = LatestCorrections(spark, new_scratch_path(spark, "latest-corrections"))
    return job.backfill(
        read_table(spark, data_dir, "view_corrections"), "correction_id"
    )


STREAM_LATEST_CORRECTIONS_SQL = f"""
WITH {sql.LATEST_CORRECTIONS_CTE}
SELECT log_hour, project_code, page_title, correction_id, page_hits, page_size
FROM deciding WHERE NOT withdrawn
"""


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 10 most frequent title terms as raw log lines arrive."""
    job = TopTerms(spark, new_scratch_path(spark, "top-terms"))
    return job.backfill(read_table(spark, data_dir, "log_lines"), "line_id")


STREAM_TOP_TERMS_SQL = f"WITH {sql.RECORDS_CTE} {sql.top_terms('records')}"


def stream_sliding_top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 5 projects by hits for each 24-hour sliding window."""
    job = SlidingTopProjects(spark, new_scratch_path(spark, "sliding-projects"))
    return job.backfill(read_table(spark, data_dir, "hourly_views"), "arrived_at")


STREAM_SLIDING_TOP_PROJECTS_SQL = f"""
WITH {sql.FEED_CTE},
periods AS (
    SELECT time_bucket(INTERVAL 6 HOUR, log_hour) - to_hours(unnest([0, 6, 12, 18]))
               AS period_start,
           project_code, page_hits
    FROM feed
)
SELECT period_start,
       row_number() OVER (
           PARTITION BY period_start ORDER BY sum(page_hits) DESC, project_code
       )::INTEGER AS place,
       project_code, sum(page_hits)::BIGINT AS total_hits
FROM periods GROUP BY period_start, project_code QUALIFY place <= 5
"""


def stream_top_title_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the single row with the most hits for each project."""
    job = TopTitlePerProject(spark, new_scratch_path(spark, "record-holders"))
    return job.backfill(read_table(spark, data_dir, "hourly_views"), "arrived_at")


STREAM_TOP_TITLE_PER_PROJECT_SQL = f"""
WITH {sql.FEED_CTE}
SELECT project_code, page_title, page_hits, log_hour FROM whole_feed
QUALIFY row_number() OVER (
    PARTITION BY project_code ORDER BY page_hits DESC, page_title, log_hour NULLS LAST
) = 1
"""
