"""Distribution of `page_views` traffic across each project's pages."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import popularity
from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table

_NUMBERED_PAGES_CTE = """
numbered AS (
    SELECT project_code, sum(page_hits) AS hits,
           row_number() OVER (PARTITION BY project_code ORDER BY sum(page_hits) DESC) AS number
    FROM page_views WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits > 0
    GROUP BY project_code, page_title
)
"""


def top_pages_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's ten most viewed pages after summing hits by title."""
    return popularity.top_pages_per_project(read_table(spark, data_dir, "page_views"))


TOP_PAGES_PER_PROJECT_SQL = f"""
WITH {sql.PAGES_CTE}
SELECT project_code,
       row_number() OVER (PARTITION BY project_code ORDER BY total_hits DESC, page_title)::INTEGER
           AS place,
       page_title, total_hits
FROM pages QUALIFY place <= 10
"""


def rank_pages_in_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows by hits within each project; ties share a rank."""
    return popularity.rank_pages_in_project(read_table(spark, data_dir, "page_views"))


RANK_PAGES_IN_PROJECT_SQL = """
SELECT *, rank() OVER (PARTITION BY project_code ORDER BY page_hits DESC NULLS LAST) AS hit_rank
FROM page_views
"""


def hit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each project's traffic is in its top pages, for cache sizing."""
    return popularity.hit_concentration(read_table(spark, data_dir, "page_views"))


HIT_CONCENTRATION_SQL = f"""
WITH {_NUMBERED_PAGES_CTE},
running AS (
    SELECT *, sum(hits) OVER (PARTITION BY project_code ORDER BY number) AS hits_so_far,
           count(*) OVER (PARTITION BY project_code) AS page_count,
           sum(hits) OVER (PARTITION BY project_code) AS all_hits
    FROM numbered
)
SELECT project_code, page_count, all_hits::BIGINT AS total_hits,
       min(number) FILTER (100 * hits_so_far >= 50 * all_hits) AS pages_for_50,
       min(number) FILTER (100 * hits_so_far >= 90 * all_hits) AS pages_for_90,
       sum(hits * (page_count + 1 - 2 * number)) / (page_count * all_hits) AS gini
FROM running GROUP BY project_code, page_count, all_hits
"""


def popularity_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law per project to measure how steeply hits decline with page rank."""
    return popularity.popularity_curve_fit(read_table(spark, data_dir, "page_views"))


POPULARITY_CURVE_FIT_SQL = f"""
WITH {_NUMBERED_PAGES_CTE}
SELECT project_code, count(*) AS page_count,
       -regr_slope(ln(hits), ln(number)) AS exponent,
       exp(regr_intercept(ln(hits), ln(number))) AS fitted_top_hits,
       regr_r2(ln(hits), ln(number)) AS r_squared
FROM numbered GROUP BY project_code HAVING min(hits) < max(hits)
"""
