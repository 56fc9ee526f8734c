"""Reports that combine the results of the five headline queries.

A report is a long-format table. `query` is the query name, `item` the metric, term or project, and
`detail` a project's top title. The value is in `long_value`, or `double_value` for the mean.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_or_zero
from pagetide.functions.projects import ENGLISH
from pagetide.functions.titles import is_image
from pagetide.operators.caching import cached
from pagetide.operators.ranking import first_per_group, argmax_label
from pagetide.plans import headline
from pagetide.plans.terms import explode_terms
from pagetide.schema import PAGE_KEY
from pagetide.workspace import materialize

# Source columns of item, detail and long_value for the queries that return multiple rows.
_LIST_LAYOUTS = {
    "top_terms": ("term", None, "count"),
    "top_projects": ("project_code", None, "total_hits"),
    "top_title_per_project": ("project_code", "page_title", "page_hits"),
}


def build_full_report(records: DataFrame) -> DataFrame:
    """Build the report for all five queries in a single scan of the records, without caching them.

    Records are hash-aggregated per page first. Each page's title is then tokenized once, however
    many records it has, and only selecting each project's top title requires a sort.
    """
    page_stats = materialize(
        records.groupBy(*PAGE_KEY).agg(
            F.count("*").alias("records"),
            F.max("page_hits").alias("page_hits"),
            *_base_aggregates(),
        )
    )
    project_stats = materialize(
        page_stats.groupBy("project_code").agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_hits", "total_size", "size_count")
            ),
            F.min("min_size").alias("min_size"),
            F.max("max_size").alias("max_size"),
            F.sum(F.when(is_image(F.col("page_title")), F.col("records"))).alias(
                "image_count"
            ),
            F.max("page_hits").alias("page_hits"),
            _top_title(),
        )
    )
    term_counts = (
        explode_terms(page_stats).groupBy("term").agg(F.sum("records").alias("count"))
    )
    return combine_report_sections(
        {
            **_build_project_results(project_stats),
            "top_terms": headline.get_top_terms(term_counts),
            "top_title_per_project": project_stats.withColumnRenamed(
                "top_title", "page_title"
            ),
        }
    )


def build_totals_report(records: DataFrame) -> DataFrame:
    """Build only the size, image and top-project sections, which need no terms and no `detail`."""
    project_stats = materialize(
        records.groupBy("project_code").agg(*_project_aggregates())
    )
    return combine_report_sections(_build_project_results(project_stats)).drop("detail")


def build_cached_report(records: DataFrame) -> DataFrame:
    """Build the same report as `build_full_report` by running each query on cached records."""
    with cached(records):
        results = {
            "page_size_stats": headline.page_size_stats(records),
            "image_counts": headline.image_counts(records),
            "top_terms": headline.top_terms(records),
            "top_projects": headline.top_projects(records),
            "top_title_per_project": headline.top_title_per_project(records),
        }
        return materialize(combine_report_sections(results))


def hourly_report(feed: DataFrame) -> DataFrame:
    """Compute size and image metrics and the top term, project and title per `log_hour`.

    `top_title` comes from the top project's single row with the most hits. The feed needs no
    parsing, so a second scan for the terms is cheaper than aggregating both in one pass.
    """
    dated_records = feed.dropna(subset=["log_hour"])
    top_project = argmax_label(
        F.struct("project_code", "top_title"), F.col("total_hits")
    )
    hourly_stats = (
        dated_records.groupBy("log_hour", "project_code")
        .agg(*_project_aggregates(), _top_title())
        .groupBy("log_hour")
        .agg(*_size_aggregates(), *_image_aggregates(), top_project.alias("leader"))
    )
    top_terms = first_per_group(
        explode_terms(dated_records)
        .groupBy("log_hour", F.col("term").alias("top_term"))
        .count(),
        ["log_hour"],
        [F.desc("count"), "top_term"],
    )
    joined = hourly_stats.join(top_terms.drop("count"), "log_hour", "left")
    return joined.withColumns(
        {
            "top_project": F.col("leader.project_code"),
            "top_title": F.col("leader.top_title"),
        }
    ).drop("leader")


def combine_report_sections(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union results, keyed by query name, into the report's long format."""
    sections = [
        _build_section(query_name, result).select(F.lit(query_name).alias("query"), "*")
        for query_name, result in results.items()
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_section(query_name: str, result: DataFrame) -> DataFrame:
    if query_name in _LIST_LAYOUTS:
        item, detail, value = _LIST_LAYOUTS[query_name]
        return result.select(*_report_columns(F.col(item), detail, long_value=value))

    metric_rows = [
        (
            _report_columns(F.lit(name), double_value=name)
            if dtype == "double"
            else _report_columns(F.lit(name), long_value=name)
        )
        for name, dtype in result.dtypes
    ]
    return result.select(
        F.inline(F.array(*(F.struct(*columns) for columns in metric_rows)))
    )


def _report_columns(
    item: Column,
    detail: str | None = None,
    long_value: str | None = None,
    double_value: str | None = None,
) -> list[Column]:
    def column_or_null(name: str | None, dtype: str) -> Column:
        return (F.col(name) if name else F.lit(None)).cast(dtype)

    return [
        item.alias("item"),
        column_or_null(detail, "string").alias("detail"),
        column_or_null(long_value, "bigint").alias("long_value"),
        column_or_null(double_value, "double").alias("double_value"),
    ]


def _project_aggregates() -> list[Column]:
    return [
        *_base_aggregates(),
        F.count_if(is_image(F.col("page_title"))).alias("image_count"),
    ]


def _base_aggregates() -> list[Column]:
    return [
        F.sum("page_hits").alias("total_hits"),
        F.min("page_size").alias("min_size"),
        F.max("page_size").alias("max_size"),
        F.sum(F.col("page_size").cast("decimal(20,0)")).alias("total_size"),
        F.count("page_size").alias("size_count"),
    ]


def _top_title() -> Column:
    return argmax_label(F.col("page_title"), F.col("page_hits")).alias("top_title")


def _build_project_results(project_stats: DataFrame) -> dict[str, DataFrame]:
    return {
        "page_size_stats": project_stats.agg(*_size_aggregates()),
        "image_counts": project_stats.agg(*_image_aggregates()),
        "top_projects": headline.get_top_projects(project_stats),
    }


def _size_aggregates() -> list[Column]:
    mean = F.try_divide(F.sum("total_size").cast("double"), F.sum("size_count"))
    return [
        F.zeroifnull(F.min("min_size")).alias("min_size"),
        F.zeroifnull(F.max("max_size")).alias("max_size"),
        F.zeroifnull(mean).alias("avg_size"),
    ]


def _image_aggregates() -> list[Column]:
    non_english_count = F.when(F.col("project_code") != ENGLISH, F.col("image_count"))
    return [
        sum_or_zero("image_count").alias("image_title_count"),
        sum_or_zero(non_english_count).alias("non_english_image_count"),
    ]
