"""Title queries over `page_views`: images, spelling variants, missing titles and search."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.search import TitleIndex
from pagetide.plans import redirects, titles
from pagetide.queries import common_sql as sql
from pagetide.sources.tables import read_table
from pagetide.workspace import new_scratch_path

SAVED_SEARCHES = ["List_of", "history_OF", "the_(film)", "2018"]


def non_english_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image rows from non-English projects, with their file extension."""
    return titles.non_english_images(read_table(spark, data_dir, "page_views"))


NON_ENGLISH_IMAGES_SQL = f"""
SELECT *, lower(right(page_title, 3)) AS extension
FROM page_views WHERE {sql.IS_IMAGE} AND project_code <> 'en'
"""


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct title with its list of terms."""
    return titles.titles_with_terms(read_table(spark, data_dir, "page_views"))


TITLE_TERMS_SQL = f"WITH {sql.TITLES_CTE} SELECT * FROM titles"


def decoded_title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hits per project and URL-decoded title, combining percent-encoded variants."""
    return titles.decoded_title_totals(read_table(spark, data_dir, "page_views"))


DECODED_TITLE_TOTALS_SQL = f"""
WITH {sql.PAGES_CTE}
SELECT project_code,
       CASE WHEN regexp_full_match(page_title, '([^%]|%[0-9A-Fa-f][0-9A-Fa-f])*')
            THEN coalesce(try(url_decode(page_title)), page_title)
            ELSE page_title END AS decoded_title,
       count(*) AS spelling_count, sum(total_hits)::BIGINT AS total_hits
FROM pages GROUP BY 1, 2
"""


def titles_missing_from_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles requested in multiple projects but never in the English project."""
    return titles.titles_missing_from_english(read_table(spark, data_dir, "page_views"))


TITLES_MISSING_FROM_ENGLISH_SQL = """
SELECT page_title, count(*) AS project_count, sum(hits)::BIGINT AS total_hits,
       first(project_code ORDER BY hits DESC, project_code) AS top_project
FROM (
    SELECT project_code, page_title, coalesce(sum(page_hits), 0) AS hits
    FROM page_views WHERE project_code IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
)
GROUP BY page_title HAVING count(*) >= 2 AND NOT bool_or(project_code = 'en')
"""


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index titles by term and return the 20 most viewed matches for each saved search."""
    index = TitleIndex(spark, new_scratch_path(spark, "title-index"))
    index.build(read_table(spark, data_dir, "page_views"))
    return index.search(SAVED_SEARCHES)


TITLE_SEARCH_SQL = f"""
WITH {sql.PAGES_CTE},
searches AS (
    SELECT search_text, {sql.extract_terms("lower(search_text)")} AS wanted
    FROM (SELECT unnest({SAVED_SEARCHES}) AS search_text)
)
SELECT search_text,
       row_number() OVER (
           PARTITION BY search_text ORDER BY total_hits DESC, project_code, page_title
       )::INTEGER AS place,
       project_code, page_title, total_hits
FROM (SELECT *, {sql.TERMS_EXPR} AS terms FROM pages) JOIN searches ON list_has_all(terms, wanted)
QUALIFY place <= 20
"""


def suggest_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redirect candidates: titles at edit distance 1 from a title with more hits."""
    return redirects.suggest_redirects(read_table(spark, data_dir, "page_views"))


SUGGEST_REDIRECTS_SQL = f"""
WITH {sql.PAGES_CTE},
openings AS (
    SELECT project_code, page_title, total_hits,
           hash(left(page_title, place)) AS head, hash(page_title[place + skipped + 1:]) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(page_title))) AS place FROM pages),
         (VALUES (0), (1)) AS kinds(skipped)
    WHERE place + skipped <= length(page_title)
)
SELECT project_code, own.page_title, own.total_hits,
       other.page_title AS target_title, other.total_hits AS target_hits
FROM openings own JOIN openings other USING (project_code, head, tail)
WHERE other.total_hits > own.total_hits
QUALIFY row_number() OVER (
    PARTITION BY project_code, own.page_title ORDER BY other.total_hits DESC, other.page_title
) = 1
"""
