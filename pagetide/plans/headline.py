"""The five headline report queries over page-view records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import exact_mean
from pagetide.functions.projects import ENGLISH
from pagetide.functions.titles import IMAGE_EXTENSIONS, is_image, title_terms
from pagetide.operators.ranking import first_per_group, max_per_group_with_ties, top_k

TOP_TERMS = 10
TOP_PROJECTS = 5

TermExtractor = Callable[[Column], Column]


def page_size_stats(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the min, max and mean page size, unweighted by hits. All are 0 if no size is known."""
    return records.groupBy(*by).agg(
        F.zeroifnull(F.min("page_size")).alias("min_size"),
        F.zeroifnull(F.max("page_size")).alias("max_size"),
        F.zeroifnull(exact_mean("page_size")).alias("avg_size"),
    )


def filter_image_records(
    records: DataFrame, extensions: Sequence[str] = IMAGE_EXTENSIONS
) -> DataFrame:
    """Return the records whose title has an image file extension."""
    return records.filter(is_image(F.col("page_title"), extensions))


def image_counts(
    records: DataFrame,
    extensions: Sequence[str] = IMAGE_EXTENSIONS,
    english: str = ENGLISH,
) -> DataFrame:
    """Count image records (not distinct titles), in total and outside the English project."""
    return filter_image_records(records, extensions).agg(
        F.count("*").alias("image_title_count"),
        F.count_if(F.col("project_code") != english).alias("non_english_image_count"),
    )


def term_frequencies(
    records: DataFrame, terms_of: TermExtractor = title_terms
) -> DataFrame:
    """Count the occurrences of each title term, unweighted by hits."""
    term = F.explode(terms_of(F.col("page_title")))
    return records.select(term.alias("term")).groupBy("term").count()


def get_top_terms(frequencies: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the top `k` terms from a DataFrame of `term` and `count`."""
    return top_k(frequencies, [F.desc("count"), "term"], k)


def top_terms(
    records: DataFrame, k: int = TOP_TERMS, terms_of: TermExtractor = title_terms
) -> DataFrame:
    """Return the `k` most frequent title terms."""
    return get_top_terms(term_frequencies(records, terms_of), k)


def project_hits(records: DataFrame) -> DataFrame:
    """Sum hits per project. The total is null if all of a project's hits are null."""
    return records.groupBy("project_code").agg(F.sum("page_hits").alias("total_hits"))


def get_top_projects(project_totals: DataFrame, k: int = TOP_PROJECTS) -> DataFrame:
    """The `k` leading rows of a table of `project_code` and `total_hits`."""
    return top_k(
        project_totals,
        [F.desc_nulls_last("total_hits"), F.asc_nulls_last("project_code")],
        k,
    )


def top_projects(records: DataFrame, k: int = TOP_PROJECTS) -> DataFrame:
    """Return the `k` projects with the most hits."""
    return get_top_projects(project_hits(records), k)


def top_title_per_project(records: DataFrame) -> DataFrame:
    """Return the single record with the most hits in each project, sorted by project code.

    Records with the same title are not aggregated.
    """
    order_by = [F.desc_nulls_last("page_hits"), F.asc_nulls_last("page_title")]
    candidates_df = records.select("project_code", "page_title", "page_hits")
    top_titles_df = first_per_group(candidates_df, ["project_code"], order_by)
    return top_titles_df.orderBy(F.asc_nulls_last("project_code"))


def top_titles_with_ties(records: DataFrame) -> DataFrame:
    """Return the records with the most hits in each project, including ties."""
    return max_per_group_with_ties(records, ["project_code"], "page_hits")
