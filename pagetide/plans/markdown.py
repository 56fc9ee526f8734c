"""Render a report as Markdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADINGS = {
    "page_size_stats": "Page sizes",
    "image_counts": "Images",
    "top_terms": "Most frequent terms",
    "top_projects": "Busiest projects",
    "top_title_per_project": "Top title of each project",
}
RANKED_SECTIONS = ("top_terms", "top_projects")


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort a report by section, then by descending value in ranked sections, then by item."""
    return report_df.orderBy(_section_number(), *_section_sort_keys())


def render_markdown(report_df: DataFrame) -> DataFrame:
    """Render a report as one Markdown `line` per heading and metric, in display order."""
    formatted_value = F.coalesce(
        F.col("long_value").cast("string"), F.format_string("%.2f", "double_value")
    )
    label = F.concat_ws(" ", _format_inline_code("item"), _format_inline_code("detail"))
    metrics_df = report_df.withColumns(
        {
            "line": F.format_string("- %s: %s", label, formatted_value),
            "is_figure": F.lit(True),
        }
    )
    heading = F.element_at(
        F.lit([f"## {text}" for text in HEADINGS.values()]), _section_number()
    )
    headings_df = report_df.select(
        "query", heading.alias("line"), F.lit(False).alias("is_figure")
    )
    return (
        metrics_df.unionByName(headings_df.distinct(), allowMissingColumns=True)
        .orderBy(_section_number(), "is_figure", *_section_sort_keys())
        .select("line")
    )


def _section_number() -> Column:
    return F.array_position(F.lit(list(HEADINGS)), F.col("query")).cast("int")


def _section_sort_keys() -> list[Column]:
    return [
        F.when(F.col("query").isin(*RANKED_SECTIONS), F.col("long_value")).desc(),
        F.col("item"),
    ]


def _format_inline_code(col_name: str) -> Column:
    """Wrap a value in more backticks than it contains, since page titles are untrusted input."""
    backtick_count = F.regexp_count(col_name, F.lit("`"))
    delimiter = F.repeat(F.lit("`"), backtick_count + 1)
    padding = F.when(backtick_count > 0, " ").otherwise("")
    return F.concat(delimiter, padding, col_name, padding, delimiter)
