"""Ingestion, data quality checks and maintenance for stored tables."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import ingest
from pagetide.jobs.daily_pages import DailyPagesTable
from pagetide.jobs.hourly_logs import HourlyLogTable
from pagetide.jobs.hourly_totals import HourlyTotalsTable
from pagetide.plans import corrections, deliveries, quality
from pagetide.queries import common_sql as sql
from pagetide.sources.arrivals import split_into_batches
from pagetide.sources.tables import read_table
from pagetide.workspace import new_scratch_path


def _read_files_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "log_files"), read_table(
        spark, data_dir, "log_lines"
    )


def load_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into a table, collecting size and image metrics in the same pass."""
    lines = read_table(spark, data_dir, "log_lines")
    return ingest.load_with_metrics(lines, new_scratch_path(spark, "records"))


LOAD_WITH_METRICS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT count(*) AS record_count,
       coalesce(min(page_size), 0) AS min_size, coalesce(max(page_size), 0) AS max_size,
       coalesce(sum(page_size), 0)::BIGINT AS total_size, coalesce(avg(page_size), 0) AS avg_size,
       count(*) FILTER ({sql.IS_IMAGE}) AS image_title_count,
       count(*) FILTER ({sql.IS_IMAGE} AND project_code <> 'en') AS non_english_image_count
FROM records
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log and return the quarantined lines with their rejection reasons."""
    lines = read_table(spark, data_dir, "log_lines")
    return ingest.load_with_quarantine(
        lines, new_scratch_path(spark, "validated")
    ).rejected


QUARANTINE_BAD_LINES_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT line_id, file_id, line,
       CASE WHEN field_count = 0 THEN 'blank' WHEN field_count < 4 THEN 'too_few_fields'
            WHEN page_hits IS NULL THEN 'bad_hits' ELSE 'bad_size' END AS reason
FROM inspected WHERE page_hits IS NULL OR page_size IS NULL
"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and dropped lines per log file to detect empty, truncated or corrupt files."""
    return deliveries.audit_log_files(*_read_files_and_lines(spark, data_dir))


LOG_FILE_AUDIT_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT f.file_id, file_name, count(l.line_id) AS line_count, count(r.line_id) AS record_count,
       coalesce(sum(page_hits), 0)::BIGINT AS total_hits,
       (line_count - record_count) / nullif(line_count, 0) AS dropped_share
FROM log_files f
LEFT JOIN log_lines l ON l.file_id = f.file_id
LEFT JOIN records r ON r.line_id = l.line_id
GROUP BY f.file_id, file_name
"""


def missing_log_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours for which no log lines were delivered."""
    return deliveries.find_missing_log_hours(*_read_files_and_lines(spark, data_dir))


MISSING_LOG_HOURS_SQL = f"""
WITH {sql.DATED_FILES_CTE},
covered AS (
    SELECT DISTINCT log_hour FROM dated_files WHERE file_id IN (SELECT file_id FROM log_lines)
)
SELECT log_hour + INTERVAL 1 HOUR AS first_hour, next_hour - INTERVAL 1 HOUR AS last_hour,
       date_diff('hour', log_hour, next_hour) - 1 AS hour_count
FROM (SELECT log_hour, lead(log_hour) OVER (ORDER BY log_hour) AS next_hour FROM covered)
WHERE hour_count > 0
"""


def load_hourly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly log files into one table, keeping only the latest file for each hour."""
    table = HourlyLogTable(spark, new_scratch_path(spark, "hourly-logs"))
    table.load(*_read_files_and_lines(spark, data_dir))
    return table.read()


LOAD_HOURLY_LOGS_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.DATED_FILES_CTE},
newest AS (
    SELECT * FROM dated_files
    QUALIFY row_number() OVER (PARTITION BY log_hour ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT log_hour, project_code, page_title, page_hits, page_size
FROM records JOIN newest USING (file_id)
"""


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages added, removed or changed by a resent hourly file."""
    return deliveries.resent_file_changes(*_read_files_and_lines(spark, data_dir))


RESENT_FILE_CHANGES_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.DATED_FILES_CTE},
versions AS (
    SELECT file_id, log_hour,
           row_number() OVER (PARTITION BY log_hour ORDER BY arrived_at DESC, file_id DESC) AS age
    FROM dated_files QUALIFY count(*) OVER (PARTITION BY log_hour) > 1
)
SELECT log_hour, project_code, page_title,
       (sum(page_hits) FILTER (age = 2))::BIGINT AS old_hits,
       (sum(page_hits) FILTER (age = 1))::BIGINT AS new_hits,
       CASE WHEN old_hits IS NULL THEN 'added' WHEN new_hits IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM records JOIN versions USING (file_id)
GROUP BY log_hour, project_code, page_title
HAVING old_hits IS DISTINCT FROM new_hits
"""


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly page totals, then upsert restated totals and delete withdrawn ones."""
    table = HourlyTotalsTable(spark, new_scratch_path(spark, "hourly-totals"))
    table.store(read_table(spark, data_dir, "hourly_views"), "history")
    table.correct(read_table(spark, data_dir, "view_corrections"))
    return table.read()


MERGE_CORRECTIONS_SQL = f"""
WITH {sql.FEED_CTE}, {sql.LATEST_CORRECTIONS_CTE}
SELECT log_hour, project_code, page_title,
       sum(page_hits)::BIGINT AS page_hits, sum(page_size)::BIGINT AS page_size, false AS corrected
FROM feed ANTI JOIN deciding USING (log_hour, project_code, page_title)
GROUP BY log_hour, project_code, page_title
UNION ALL
SELECT log_hour, project_code, page_title, page_hits, page_size, true
FROM deciding WHERE NOT withdrawn
"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how corrections change each project's daily hits, to identify what to republish."""
    hourly_views = read_table(spark, data_dir, "hourly_views")
    return corrections.compute_correction_impact(
        hourly_views, read_table(spark, data_dir, "view_corrections")
    )


CORRECTION_IMPACT_SQL = f"""
WITH {sql.FEED_CTE}, {sql.LATEST_CORRECTIONS_CTE},
compared AS (
    SELECT *, (SELECT sum(f.page_hits) FROM feed f
               WHERE f.log_hour = d.log_hour AND f.project_code = d.project_code
                 AND f.page_title = d.page_title) AS old_hits
    FROM deciding d
)
SELECT log_hour::DATE AS log_day, project_code,
       count(*) FILTER (old_hits IS NOT NULL AND NOT withdrawn) AS restated_count,
       count(*) FILTER (old_hits IS NULL AND NOT withdrawn) AS inserted_count,
       count(*) FILTER (old_hits IS NOT NULL AND withdrawn) AS withdrawn_count,
       count(*) FILTER (page_hits IS NULL AND NOT withdrawn) AS unknown_hits_count,
       coalesce(sum(if(withdrawn, 0, page_hits) - coalesce(old_hits, 0)), 0)::BIGINT AS hit_change
FROM compared GROUP BY 1, 2
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row arrival delays to help decide how long to wait before publishing an hour."""
    return quality.arrival_delay_profile(read_table(spark, data_dir, "hourly_views"))


ARRIVAL_DELAY_PROFILE_SQL = """
WITH delays AS (
    SELECT page_hits, floor((epoch(arrived_at) - epoch(log_hour)) / 60)::BIGINT - 60 AS delay
    FROM hourly_views WHERE log_hour IS NOT NULL
)
SELECT if(delay > 0, 1::BIGINT << (length(bin(delay)) - 1), sign(delay)) AS from_minutes,
       count(*) AS row_count, sum(page_hits)::BIGINT AS total_hits,
       sum(count(*)) OVER (ORDER BY min(delay)) / sum(count(*)) OVER () AS arrived_share
FROM delays GROUP BY 1
"""


def incremental_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily page totals incrementally, merging late-arriving rows into existing days."""
    table = DailyPagesTable(spark, new_scratch_path(spark, "daily-pages"))
    hourly_views = read_table(spark, data_dir, "hourly_views")
    for batch_index, batch in enumerate(split_into_batches(hourly_views, "arrived_at")):
        table.add(batch, f"backfill-{batch_index}")
    return table.read()


INCREMENTAL_DAILY_PAGES_SQL = f"""
WITH {sql.FEED_CTE}
SELECT log_day, project_code, page_title, count(*) AS row_count,
       sum(page_hits)::BIGINT AS total_hits, sum(page_size)::BIGINT AS total_size
FROM feed GROUP BY ALL
"""
