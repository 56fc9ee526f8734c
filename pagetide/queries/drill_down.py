"""Intermediate steps of the headline queries, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import exact_mean
from pagetide.functions.titles import (
    is_image,
    strip_non_term_characters,
    split_title_words,
)
from pagetide.operators.ranking import argmax_label, top_k
from pagetide.plans import headline, terms, titles
from pagetide.queries import common_sql as sql
from pagetide.schema import PAGE_KEY
from pagetide.sources.raw_log import validate_lines, parse_lines
from pagetide.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def _read_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.distinct_titles(_records(spark, data_dir))


# Log parsing


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hits and size from each raw line, returning null for non-integer fields."""
    lines = read_table(spark, data_dir, "log_lines")
    return validate_lines(lines).select("line_id", "page_hits", "page_size")


LINE_MEASURES_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT line_id, page_hits, page_size FROM inspected"
)


def well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed raw lines into records, keeping the source line and file IDs."""
    return parse_lines(
        read_table(spark, data_dir, "log_lines"), keep=["line_id", "file_id"]
    )


WELL_FORMED_LINES_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT * EXCLUDE (line, field_count) FROM records"
)


# Sizes


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in `page_views`."""
    return _records(spark, data_dir).agg(F.count("*").alias("row_count"))


RECORD_COUNT_SQL = "SELECT count(*) AS row_count FROM page_views"


def size_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max page size, plus the sum and count used for the mean."""
    return _records(spark, data_dir).agg(
        F.min("page_size").alias("min_size"),
        F.max("page_size").alias("max_size"),
        F.sum("page_size").alias("total_size"),
        F.count("page_size").alias("size_count"),
    )


SIZE_TOTALS_SQL = """
SELECT min(page_size) AS min_size, max(page_size) AS max_size,
       sum(page_size)::BIGINT AS total_size, count(page_size) AS size_count
FROM page_views
"""


def size_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max page size in `page_views`."""
    return size_totals(spark, data_dir).select("min_size", "max_size")


SIZE_RANGE_SQL = f"SELECT min_size, max_size FROM ({SIZE_TOTALS_SQL})"


def mean_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean page size in `page_views`."""
    return _records(spark, data_dir).agg(exact_mean("page_size").alias("avg_size"))


MEAN_SIZE_SQL = "SELECT avg(page_size) AS avg_size FROM page_views"


def project_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and mean page size per project, defaulting to 0 if all sizes are null."""
    return headline.page_size_stats(_records(spark, data_dir), by=["project_code"])


PROJECT_SIZE_STATS_SQL = """
SELECT project_code, coalesce(min(page_size), 0) AS min_size,
       coalesce(max(page_size), 0) AS max_size, coalesce(avg(page_size), 0) AS avg_size
FROM page_views GROUP BY project_code
"""


def request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its `requests` count and average size per request."""
    return (
        _records(spark, data_dir)
        .withColumnRenamed("page_hits", "requests")
        .withColumn("size_per_request", F.try_divide("page_size", "requests"))
        .drop("page_size")
    )


REQUEST_SIZES_SQL = """
SELECT project_code, page_title, page_hits AS requests,
       page_size / nullif(page_hits, 0) AS size_per_request
FROM page_views
"""


# Images


def image_title_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct title has an image file extension."""
    return _read_distinct_titles(spark, data_dir).withColumn(
        "is_image", is_image(F.col("page_title"))
    )


IMAGE_TITLE_FLAGS_SQL = f"""
WITH {sql.TITLES_CTE} SELECT page_title, {sql.IS_IMAGE} AS is_image FROM titles
"""


def image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose title has an image file extension."""
    return headline.filter_image_records(_records(spark, data_dir))


IMAGE_ROWS_SQL = f"SELECT * FROM page_views WHERE {sql.IS_IMAGE}"


def non_english_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from projects other than `en`."""
    return titles.filter_non_english_records(_records(spark, data_dir))


NON_ENGLISH_ROWS_SQL = "SELECT * FROM page_views WHERE project_code <> 'en'"


def stored_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count image records in `page_views`, in total and outside the English project."""
    return headline.image_counts(_records(spark, data_dir))


STORED_IMAGE_COUNTS_SQL = sql.image_counts("page_views")


# Title tokenization


def lower_case_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each distinct title using full Unicode case mapping."""
    return _read_distinct_titles(spark, data_dir).withColumn(
        "lower_title", F.lower("page_title")
    )


def cleaned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each distinct title and strip non-term characters."""
    cleaned_title = strip_non_term_characters(F.lower("page_title"))
    return _read_distinct_titles(spark, data_dir).withColumn(
        "cleaned_title", cleaned_title
    )


CLEANED_TITLES_SQL = f"""
WITH {sql.TITLES_CTE}
SELECT page_title, regexp_replace(lower(page_title), '[^a-z0-9_]', '', 'g') AS cleaned_title
FROM titles
"""


def split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct title on underscores without normalizing the words."""
    return _read_distinct_titles(spark, data_dir).withColumn(
        "words", split_title_words(F.col("page_title"))
    )


SPLIT_TITLES_SQL = f"""
WITH {sql.TITLES_CTE} SELECT page_title, string_split(page_title, '_') AS words FROM titles
"""


def word_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw word and map it to its normalized term, dropping empty terms."""
    return (
        _records(spark, data_dir)
        .select(F.explode(split_title_words(F.col("page_title"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("term", strip_non_term_characters(F.lower("word")))
        .filter(F.col("term") != "")
    )


WORD_TERMS_SQL = """
SELECT word, count(*) AS occurrences, regexp_replace(lower(word), '[^a-z0-9]', '', 'g') AS term
FROM (SELECT unnest(string_split(page_title, '_')) AS word FROM page_views)
GROUP BY word HAVING term <> ''
"""


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode titles into one row per term occurrence, keeping the project and hits."""
    occurrences = terms.explode_terms(_records(spark, data_dir))
    return occurrences.select("project_code", "page_hits", "term")


TERM_OCCURRENCES_SQL = f"""
SELECT project_code, page_hits, unnest({sql.TERMS_EXPR}) AS term FROM page_views
"""


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each term, as used to rank the top terms."""
    return headline.term_frequencies(_records(spark, data_dir))


TERM_FREQUENCIES_SQL = f"""
SELECT term, count(*) AS "count" FROM ({TERM_OCCURRENCES_SQL}) GROUP BY term
"""


# Hits


def record_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's project, with title and hits as a `page` struct and flat columns."""
    page = F.struct("page_title", "page_hits").alias("page")
    return _records(spark, data_dir).select("project_code", page).select("*", "page.*")


RECORD_HITS_SQL = """
SELECT project_code, struct_pack(page_title, page_hits) AS page, page_title, page_hits
FROM page_views
"""


def project_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hits per project, as used to rank the top projects."""
    return headline.project_hits(_records(spark, data_dir))


PROJECT_HITS_SQL = """
SELECT project_code, sum(page_hits)::BIGINT AS total_hits FROM page_views GROUP BY project_code
"""


def most_requested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten individual records by hits across all projects."""
    sort_order = [F.desc_nulls_last("page_hits"), *map(F.asc_nulls_last, PAGE_KEY)]
    return top_k(
        _records(spark, data_dir).select(*PAGE_KEY, "page_hits"), sort_order, 10
    )


MOST_REQUESTED_RECORDS_SQL = """
SELECT project_code, page_title, page_hits FROM page_views
ORDER BY page_hits DESC NULLS LAST, project_code NULLS LAST, page_title NULLS LAST LIMIT 10
"""


def project_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's maximum hits and the corresponding title; nulls rank last."""
    title = F.col("page_title")
    hits = F.col("page_hits")
    return (
        _records(spark, data_dir)
        .groupBy("project_code")
        .agg(
            argmax_label(title, hits).alias("page_title"),
            F.max(hits).alias("page_hits"),
        )
    )


PROJECT_PEAKS_SQL = sql.top_titles("page_views")


def stored_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `page_views` record with the most hits per project, sorted by project."""
    return headline.top_title_per_project(_records(spark, data_dir))


STORED_TOP_TITLES_SQL = sql.top_titles("page_views")


def top_ranked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's top title candidates: all records tied for the most hits."""
    return headline.top_titles_with_ties(_records(spark, data_dir))


TOP_RANKED_ROWS_SQL = """
SELECT * FROM page_views
QUALIFY rank() OVER (PARTITION BY project_code ORDER BY page_hits DESC NULLS LAST) = 1
"""
