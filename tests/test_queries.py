"""Compare each query's result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagetide.queries.catalog import all_queries
from pagetide.sources.tables import read_table
from tests.comparison import assert_matches_sql, collect_rows

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
QUERIES_WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]
QUERIES_WITH_LOOKUPS = [
    "top_titles_with_ties",
    "rank_pages_in_project",
    "size_outliers",
    "namespace_traffic",
    "project_title_overlap",
    "daily_top_pages",
    "resent_file_changes",
    "load_hourly_logs",
    "sorted_export",
    "suggest_redirects",
    "stream_drop_resent_rows",
]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare each selected query with its reference SQL on one dataset; return futures by name.

    Queries this small leave most cores idle, so they run concurrently, each in its own session.
    """
    input_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name].run(spark.newSession(), input_dir),
            QUERIES[name].sql,
            input_dir,
        )

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    # PySpark initializes streaming callbacks lazily and without a lock, so run streams serially.
    with ThreadPoolExecutor(1) as stream_pool, ThreadPoolExecutor(4) as batch_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare_with_sql, name
            )
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_without_broadcasts(
    spark, awkward_dir, nothing_fits_a_broadcast, name
):
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir), QUERIES[name].sql, awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert collect_rows(QUERIES[name].run(spark, empty_dir)) == []


def test_preview_returns_five_source_rows(spark, awkward_dir):
    source_rows = collect_rows(read_table(spark, awkward_dir, "page_views"))
    preview_rows = collect_rows(QUERIES["preview_rows"].run(spark, awkward_dir))
    assert len(preview_rows) == 5
    assert all(
        preview_rows.count(row) <= source_rows.count(row) for row in preview_rows
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_lower_case_titles_matches_python_lower(spark, request, tables):
    rows = collect_rows(
        QUERIES["lower_case_titles"].run(spark, request.getfixturevalue(tables))
    )
    assert rows and all(lower_title == title.lower() for title, lower_title in rows)
