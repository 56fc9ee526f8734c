"""Distribution of page sizes in `page_views`."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import sizes
from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page size histogram with power-of-two buckets, split by image and non-image."""
    return sizes.size_histogram(read_table(spark, data_dir, "page_views"))


SIZE_HISTOGRAM_SQL = f"""
SELECT {sql.IS_IMAGE} AS is_image,
       CASE WHEN page_size > 0 THEN 1::BIGINT << (length(bin(page_size)) - 1)
            ELSE sign(page_size) END AS band_start,
       count(*) AS row_count, coalesce(sum(page_hits), 0)::BIGINT AS total_hits
FROM page_views WHERE page_size IS NOT NULL GROUP BY 1, 2
"""


def size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 page sizes per project, which are robust to outliers."""
    return sizes.size_percentiles(read_table(spark, data_dir, "page_views"))


SIZE_PERCENTILES_SQL = """
SELECT project_code, n AS row_count,
       sorted[(50 * n + 99) // 100] AS p50_size,
       sorted[(90 * n + 99) // 100] AS p90_size,
       sorted[(99 * n + 99) // 100] AS p99_size
FROM (
    SELECT project_code, count(*) AS n, list(page_size ORDER BY page_size) AS sorted
    FROM page_views WHERE project_code IS NOT NULL AND page_size IS NOT NULL GROUP BY project_code
)
"""


def size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose size per hit exceeds their project's upper fence (Q3 + 3 * IQR)."""
    return sizes.size_outliers(read_table(spark, data_dir, "page_views"))


SIZE_OUTLIERS_SQL = """
WITH rated AS (
    SELECT *, page_size // page_hits AS size_per_hit
    FROM page_views WHERE project_code IS NOT NULL AND page_hits > 0 AND page_size >= 0
),
quartiles AS (
    SELECT project_code, list(size_per_hit::HUGEINT ORDER BY size_per_hit) AS sorted,
           sorted[(count(*) + 3) // 4] AS q1, sorted[(3 * count(*) + 3) // 4] AS q3
    FROM rated GROUP BY project_code
)
SELECT rated.*, (q3 + 3 * (q3 - q1))::BIGINT AS upper_fence
FROM rated JOIN quartiles USING (project_code)
WHERE size_per_hit > q3 + 3 * (q3 - q1)
"""
