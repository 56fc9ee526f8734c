"""Traffic in `page_views` by project, language and site type."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import projects
from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's size, image and hit metrics and its share of total traffic."""
    return projects.project_summary(read_table(spark, data_dir, "page_views"))


PROJECT_SUMMARY_SQL = f"""
SELECT project_code, count(*) AS row_count, count(DISTINCT page_title) AS title_count,
       coalesce(sum(page_hits), 0)::BIGINT AS total_hits,
       total_hits / (SELECT nullif(sum(page_hits), 0) FROM page_views) AS hit_share,
       min(page_size) AS min_size, max(page_size) AS max_size, avg(page_size) AS avg_size,
       count(*) FILTER ({sql.IS_IMAGE}) AS image_count
FROM page_views GROUP BY project_code
"""


def language_site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by language and site type, with subtotals and a grand total."""
    return projects.language_site_totals(read_table(spark, data_dir, "page_views"))


LANGUAGE_SITE_TOTALS_SQL = """
SELECT CASE grouping(language, site)
           WHEN 0 THEN 'language_site' WHEN 1 THEN 'language' WHEN 2 THEN 'site' ELSE 'all'
       END AS total_level,
       language, site, count(*) AS row_count,
       coalesce(sum(page_hits), 0)::BIGINT AS total_hits,
       coalesce(sum(page_size), 0)::BIGINT AS total_size
FROM (
    SELECT *, split_part(project_code, '.', 1) AS language,
           regexp_extract(project_code, '(?s)[.](.*)', 1) AS site
    FROM page_views WHERE project_code IS NOT NULL
)
GROUP BY CUBE (language, site) HAVING count(*) > 0
"""


def image_formats_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's image records by format and compute their share of its total size."""
    return projects.image_formats_by_project(read_table(spark, data_dir, "page_views"))


IMAGE_FORMATS_BY_PROJECT_SQL = f"""
SELECT project_code,
       count(*) FILTER (kind = 'jpg') AS jpg_count,
       count(*) FILTER (kind = 'png') AS png_count,
       count(*) FILTER (kind = 'gif') AS gif_count,
       coalesce(sum(page_hits) FILTER (kind IS NOT NULL), 0)::BIGINT AS image_hits,
       coalesce(sum(page_size) FILTER (kind IS NOT NULL), 0)::BIGINT AS image_size,
       image_size / nullif(sum(page_size), 0) AS size_share
FROM (SELECT *, if({sql.IS_IMAGE}, lower(right(page_title, 3)), NULL) AS kind FROM page_views)
WHERE project_code IS NOT NULL
GROUP BY project_code HAVING count(kind) > 0
"""


def mobile_desktop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare desktop and mobile hits for each language and page."""
    return projects.mobile_desktop_pages(read_table(spark, data_dir, "page_views"))


MOBILE_DESKTOP_PAGES_SQL = f"""
WITH {sql.PAGES_CTE}
SELECT split_part(project_code, '.', 1) AS language, page_title,
       coalesce(sum(total_hits) FILTER (project_code NOT LIKE '%.m'), 0)::BIGINT AS desktop_hits,
       coalesce(sum(total_hits) FILTER (project_code LIKE '%.m'), 0)::BIGINT AS mobile_hits,
       mobile_hits / nullif(desktop_hits + mobile_hits, 0) AS mobile_share
FROM pages WHERE regexp_full_match(project_code, '[^.]+([.]m)?')
GROUP BY 1, 2
"""


def namespace_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each project's traffic by title namespace, such as files and talk pages."""
    return projects.namespace_traffic(read_table(spark, data_dir, "page_views"))


NAMESPACE_TRAFFIC_SQL = """
SELECT project_code, regexp_extract(page_title, '^([^:]*):[^_]', 1) AS namespace,
       count(*) AS row_count, sum(page_hits)::BIGINT AS total_hits,
       total_hits / nullif(sum(total_hits) OVER (PARTITION BY project_code), 0) AS hit_share
FROM page_views
WHERE project_code IS NOT NULL AND page_title IS NOT NULL AND page_hits IS NOT NULL
GROUP BY 1, 2
"""


def project_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared title count and Jaccard similarity for each overlapping project pair."""
    return projects.project_title_overlap(read_table(spark, data_dir, "page_views"))


PROJECT_TITLE_OVERLAP_SQL = """
WITH requested AS (
    SELECT project_code, page_title, count(*) OVER (PARTITION BY project_code) AS titles
    FROM page_views WHERE project_code IS NOT NULL AND page_title IS NOT NULL
    GROUP BY project_code, page_title
)
SELECT a.project_code AS project_a, b.project_code AS project_b, count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS jaccard
FROM requested a JOIN requested b ON a.page_title = b.page_title AND a.project_code < b.project_code
GROUP BY a.project_code, b.project_code, a.titles, b.titles
"""
