"""Test the five headline queries against hand-computed results for a small log."""

import pytest

from pagetide.functions.titles import terms_without_capitals
from pagetide.plans import headline, headline_sql, markdown, report
from pagetide.sources.raw_log import parse_lines
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df

# Synthetic log data.
SAMPLE_LOG = """\
en Main_Street 100 300
en Main_Page 100 5000
en File:Cat.JPG 7 2000
en List_of_lists_of_lists 5 400
en.m Main_Page 60 3000000000
en.m File:Dog.png 3 700
EN Logo.gif 1 0
de Caf%C3%A9_(Berlin) 20 900
de Bild.jpeg 2 100
de Bild.jpg_alt 2 100
fr Café 24 50
fr __ 0 10
es NASA 9 40
es Madrid 6 200
es Madrid 6 200
ja 東京 21 1000
"""
EXPECTED_RESULTS = {
    "page_size_stats": [(0, 3_000_000_000, 187_500_687.5)],
    "image_counts": [(3, 2)],
    "top_terms": [("main", 3), ("lists", 2), ("madrid", 2), ("of", 2), ("page", 2)]
    + [(term, 1) for term in ("alt", "berlin", "bildjpeg", "bildjpg", "caf")],
    "top_projects": [("en", 212), ("en.m", 63), ("de", 24), ("fr", 24), ("es", 21)],
    "top_title_per_project": [
        ("EN", "Logo.gif", 1),
        ("de", "Caf%C3%A9_(Berlin)", 20),
        ("en", "Main_Page", 100),
        ("en.m", "Main_Page", 60),
        ("es", "NASA", 9),
        ("fr", "Café", 24),
        ("ja", "東京", 21),
    ],
}


@pytest.fixture
def records(spark):
    lines_df = make_df(
        spark, [(line,) for line in SAMPLE_LOG.splitlines()], "line string"
    )
    return parse_lines(lines_df.repartition(5))


@pytest.mark.parametrize("question", EXPECTED_RESULTS)
def test_query_returns_expected_rows_in_order(records, question):
    assert (
        collect_rows(getattr(headline, question)(records)) == EXPECTED_RESULTS[question]
    )


def test_sql_queries_return_expected_rows(spark, records):
    records.createOrReplaceTempView("`small log`")
    for query_name, result_df in headline_sql.run_report_queries(
        spark, "`small log`"
    ).items():
        assert_same_rows(result_df, EXPECTED_RESULTS[query_name])


def test_top_terms_with_tokenizer_that_strips_capitals(records):
    top_terms_df = headline.top_terms(records, k=4, terms_of=terms_without_capitals)
    assert collect_rows(top_terms_df) == [
        ("ain", 3),
        ("adrid", 2),
        ("age", 2),
        ("lists", 2),
    ]


def test_top_titles_with_ties_returns_all_tied_rows(records):
    tied_df = headline.top_titles_with_ties(records).filter("project_code = 'en'")
    assert_same_rows(
        tied_df, [("en", "Main_Page", 100, 5000), ("en", "Main_Street", 100, 300)]
    )


def test_image_extensions_and_english_code_are_configurable(records):
    assert collect_rows(
        headline.image_counts(records, ["jpeg", "png"], english="de")
    ) == [(2, 1)]


def test_full_and_cached_reports_match_and_leave_input_uncached(records):
    assert_same_rows(
        report.build_full_report(records), report.build_cached_report(records)
    )
    assert not records.is_cached


def test_single_pass_report_handles_nulls_like_individual_queries(spark, awkward_dir):
    page_views_df = spark.read.parquet(f"{awkward_dir}/page_views.parquet")
    extra_rows = [
        ("a", None, 9, 1),
        ("a", "Oak", 9, 1),
        ("b", "Oak", None, 1),
        ("b", "Elm", None, 1),
    ]
    records = page_views_df.unionByName(make_df(spark, extra_rows, "page_views"))
    assert_same_rows(
        report.build_full_report(records), report.build_cached_report(records)
    )


def test_markdown_has_one_section_per_query_with_rankings_in_order(records):
    subset_df = records.filter("project_code IN ('en.m', 'EN')")
    lines = [
        line
        for (line,) in collect_rows(
            markdown.render_markdown(report.build_full_report(subset_df))
        )
    ]
    assert lines == [
        "## Page sizes",
        "- `avg_size`: 1000000233.33",
        "- `max_size`: 3000000000",
        "- `min_size`: 0",
        "## Images",
        "- `image_title_count`: 2",
        "- `non_english_image_count`: 2",
        "## Most frequent terms",
        *(f"- `{term}`: 1" for term in ("filedogpng", "logogif", "main", "page")),
        "## Busiest projects",
        "- `en.m`: 63",
        "- `EN`: 1",
        "## Top title of each project",
        "- `EN` `Logo.gif`: 1",
        "- `en.m` `Main_Page`: 60",
    ]


def test_markdown_preserves_backticks_in_titles(spark):
    backtick_df = make_df(
        spark, [("a", "`Oak`", 1, 1), ("b", "%60Oak%60", 1, 1)], "page_views"
    )
    lines = [
        line
        for (line,) in collect_rows(
            markdown.render_markdown(report.build_full_report(backtick_df))
        )
    ]
    assert lines[-2:] == ["- `a` ``` `Oak` ```: 1", "- `b` `%60Oak%60`: 1"]
