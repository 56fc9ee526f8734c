"""Traffic trend queries over the `hourly_views` feed."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import report, trends
from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size stats, image counts and the top term, project and title for each hour."""
    return report.hourly_report(read_table(spark, data_dir, "hourly_views"))


HOURLY_REPORT_SQL = f"""
WITH {sql.FEED_CTE},
figures AS (
    SELECT log_hour, min(page_size) AS min_size, max(page_size) AS max_size,
           avg(page_size) AS avg_size, count(*) FILTER ({sql.IS_IMAGE}) AS image_title_count,
           count(*) FILTER ({sql.IS_IMAGE} AND project_code <> 'en') AS non_english_image_count
    FROM feed GROUP BY log_hour
),
leading_terms AS (
    SELECT log_hour, top_term FROM (SELECT log_hour, unnest({sql.TERMS_EXPR}) AS top_term FROM feed)
    GROUP BY log_hour, top_term
    QUALIFY row_number() OVER (PARTITION BY log_hour ORDER BY count(*) DESC, top_term) = 1
),
leading_projects AS (
    SELECT log_hour, project_code AS top_project,
           first(page_title ORDER BY page_hits DESC, page_title) AS top_title
    FROM feed GROUP BY log_hour, project_code
    QUALIFY row_number() OVER (PARTITION BY log_hour ORDER BY sum(page_hits) DESC, project_code) = 1
)
SELECT *
FROM figures LEFT JOIN leading_terms USING (log_hour) JOIN leading_projects USING (log_hour)
"""


def project_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly hits per project, with rolling 24h total and day-over-day change."""
    return trends.project_hourly_series(read_table(spark, data_dir, "hourly_views"))


PROJECT_HOURLY_SERIES_SQL = f"""
WITH {sql.FEED_CTE},
calendar AS (
    SELECT project_code,
           unnest(generate_series(min(log_hour), max(log_hour), INTERVAL 1 HOUR)) AS log_hour
    FROM feed GROUP BY project_code
),
series AS (
    SELECT project_code, log_hour, coalesce(sum(page_hits), 0)::BIGINT AS total_hits
    FROM calendar LEFT JOIN feed USING (project_code, log_hour) GROUP BY ALL
)
SELECT *, (sum(total_hits) OVER (by_hour ROWS 23 PRECEDING))::BIGINT AS hits_24h,
       total_hits - lag(total_hits, 24) OVER by_hour AS day_change
FROM series WINDOW by_hour AS (PARTITION BY project_code ORDER BY log_hour)
"""


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages per project and day, with each page's previous-day rank."""
    return trends.daily_top_pages(read_table(spark, data_dir, "hourly_views"))


DAILY_TOP_PAGES_SQL = f"""
WITH {sql.FEED_CTE},
placed AS (
    SELECT log_day, project_code, page_title, sum(page_hits)::BIGINT AS total_hits,
           row_number() OVER (
               PARTITION BY log_day, project_code ORDER BY sum(page_hits) DESC, page_title
           ) AS place
    FROM feed GROUP BY log_day, project_code, page_title
),
day_before AS (
    SELECT log_day + 1 AS log_day, project_code, page_title, place AS previous_place FROM placed
)
SELECT log_day, project_code, place::INTEGER AS place, page_title, total_hits, previous_place
FROM placed LEFT JOIN day_before USING (log_day, project_code, page_title)
WHERE place <= 10
"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms with the largest day-over-day increase in hits for each day."""
    return trends.trending_terms(read_table(spark, data_dir, "hourly_views"))


TRENDING_TERMS_SQL = f"""
WITH {sql.FEED_CTE},
daily AS (
    SELECT log_day, term, sum(page_hits)::BIGINT AS total_hits
    FROM (SELECT log_day, page_hits, unnest(list_distinct({sql.TERMS_EXPR})) AS term FROM feed)
    GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(eve.total_hits, 0) AS previous_hits
    FROM daily today
    LEFT JOIN daily eve ON eve.term = today.term AND eve.log_day = today.log_day - 1
    WHERE today.log_day - 1 IN (SELECT log_day FROM feed)
)
SELECT log_day,
       row_number() OVER (PARTITION BY log_day ORDER BY previous_hits - total_hits, term)::INTEGER
           AS place,
       term, total_hits, previous_hits
FROM compared WHERE total_hits > previous_hits QUALIFY place <= 20
"""


def page_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a page's hits spiked far above its trailing 24-hour average."""
    return trends.page_spikes(read_table(spark, data_dir, "hourly_views"))


PAGE_SPIKES_SQL = f"""
WITH {sql.FEED_CTE},
hourly AS (
    SELECT project_code, page_title, log_hour, sum(page_hits)::BIGINT AS total_hits
    FROM feed GROUP BY ALL
)
SELECT *, coalesce(sum(total_hits) OVER (
              PARTITION BY project_code, page_title ORDER BY log_hour
              RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
          ), 0)::BIGINT AS prior_hits
FROM hourly
QUALIFY total_hits >= 20 AND 24 * total_hits > 10 * prior_hits
    AND log_hour >= (SELECT min(log_hour) FROM feed) + INTERVAL 24 HOUR
"""


def daily_page_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and returning pages per project and day."""
    return trends.daily_page_turnover(read_table(spark, data_dir, "hourly_views"))


DAILY_PAGE_TURNOVER_SQL = f"""
WITH {sql.FEED_CTE},
page_days AS (
    SELECT project_code, list(DISTINCT log_day) AS days FROM feed GROUP BY project_code, page_title
)
SELECT log_day, project_code, count(*) AS page_count,
       count(*) FILTER (log_day = list_min(days)) AS new_pages,
       count(*) FILTER (list_contains(days, log_day - 1)) AS kept_pages,
       page_count - new_pages - kept_pages AS returned_pages
FROM (SELECT *, unnest(days) AS log_day FROM page_days)
GROUP BY log_day, project_code
"""
