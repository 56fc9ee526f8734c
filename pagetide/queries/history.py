"""Versioning, retention and archiving of hourly page totals."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.history import MonthlyArchive, PageTotalHistory, RolledUpTotals
from pagetide.queries import common_sql as sql
from pagetide.sources.arrivals import split_into_batches
from pagetide.sources.tables import read_table
from pagetide.workspace import new_scratch_path


def page_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of hourly page totals to reproduce past published metrics."""
    history = PageTotalHistory(spark, new_scratch_path(spark, "total-history"))
    hourly_views = read_table(spark, data_dir, "hourly_views")
    history.build(hourly_views, read_table(spark, data_dir, "view_corrections"))
    return history.read()


PAGE_TOTAL_HISTORY_SQL = """
WITH instants AS (
    SELECT log_hour, project_code, page_title, arrived_at AS instant
    FROM hourly_views WHERE log_hour IS NOT NULL
    UNION
    SELECT log_hour, project_code, page_title, issued_at FROM view_corrections
),
sums AS (
    SELECT instants.*, [sum(page_hits)::BIGINT, sum(page_size)::BIGINT] AS summed
    FROM instants JOIN hourly_views USING (log_hour, project_code, page_title)
    WHERE arrived_at <= instant GROUP BY ALL
),
decisions AS (
    SELECT instants.*, withdrawn, [page_hits, page_size] AS restated
    FROM instants JOIN view_corrections USING (log_hour, project_code, page_title)
    WHERE issued_at <= instant
    QUALIFY row_number() OVER (
        PARTITION BY log_hour, project_code, page_title, instant
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
states AS (
    SELECT *, CASE WHEN withdrawn IS NULL THEN summed WHEN NOT withdrawn THEN restated END AS state
    FROM instants NATURAL LEFT JOIN sums NATURAL LEFT JOIN decisions
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY log_hour, project_code, page_title ORDER BY instant)
)
SELECT timezone('UTC', log_hour) AS log_hour, project_code, page_title,
       timezone('UTC', instant) AS valid_from,
       lead(timezone('UTC', instant)) OVER (
           PARTITION BY log_hour, project_code, page_title ORDER BY instant
       ) AS valid_to,
       state[1] AS page_hits, state[2] AS page_size
FROM changes QUALIFY state IS NOT NULL
"""


def roll_up_old_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load page totals in batches, at hourly grain for the latest week and daily before that."""
    table = RolledUpTotals(spark, new_scratch_path(spark, "rolled-up"))
    hourly_views = read_table(spark, data_dir, "hourly_views")
    for batch_index, batch in enumerate(split_into_batches(hourly_views, "arrived_at")):
        table.add(batch, f"backfill-{batch_index}")
    return table.read()


ROLL_UP_OLD_HOURS_SQL = f"""
WITH {sql.FEED_CTE},
aged AS (SELECT *, log_day < (SELECT max(log_day) FROM feed) - 6 AS is_old FROM feed)
SELECT if(is_old, log_day::TIMESTAMP, log_hour) AS period_start, project_code, page_title,
       if(is_old, 'day', 'hour') AS grain,
       sum(page_hits)::BIGINT AS total_hits, sum(page_size)::BIGINT AS total_size
FROM aged GROUP BY ALL
"""


def monthly_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive hourly totals losslessly as one nested record per page and month."""
    archive = MonthlyArchive(spark, new_scratch_path(spark, "monthly-archive"))
    archive.build(read_table(spark, data_dir, "hourly_views"))
    return archive.read()


MONTHLY_PAGE_ARCHIVE_SQL = f"""
WITH {sql.FEED_CTE},
totals AS (
    SELECT date_trunc('month', log_day)::DATE AS log_month, project_code, page_title,
           day(log_hour)::INTEGER AS day_of_month, hour(log_hour)::INTEGER AS hour_of_day,
           sum(page_hits)::BIGINT AS page_hits, sum(page_size)::BIGINT AS page_size
    FROM feed GROUP BY ALL
)
SELECT log_month, project_code, page_title,
       sum(page_hits)::BIGINT AS total_hits, sum(page_size)::BIGINT AS total_size,
       list_sort(list(struct_pack(day_of_month, hour_of_day, page_hits, page_size))) AS hours
FROM totals GROUP BY log_month, project_code, page_title
"""
