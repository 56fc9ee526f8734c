"""Test sketches against exact counts, on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetide.jobs.daily_pages import DailySketchTable
from pagetide.plans import estimates, headline
from pagetide.plans.trends import add_log_day
from pagetide.sources.tables import read_table
from tests.comparison import collect_rows
from tests.samples import make_df


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.fixture(params=["stored", "generated"])
def records(request, spark, data_dir):
    if request.param == "stored":
        return read_table(spark, data_dir, "page_views")
    row_id = F.col("id")
    common_term = F.floor(1000 * F.rand(seed=1) ** 3)
    extension = F.when(row_id % 4 == 0, ".PNG").otherwise("")
    return spark.range(300_000, numPartitions=12).select(
        (row_id % 3).cast("string").alias("project_code"),
        F.format_string("c%d_rare%d%s", common_term, row_id, extension).alias(
            "page_title"
        ),
        (2**60 + F.pmod(F.xxhash64(row_id), row_id + 1)).alias("page_size"),
    )


def test_distinct_titles_are_within_five_percent(records):
    titles_by_project = defaultdict(list)
    for code, title in collect_rows(
        records.select("project_code", "page_title").dropna()
    ):
        titles_by_project[code].append(title)

    def expected_counts(titles):
        images = {
            title
            for title in titles
            if title.lower().endswith((".jpg", ".png", ".gif"))
        }
        return [
            len(titles),
            approx_estimate(len(set(titles))),
            approx_estimate(len(images)),
        ]

    estimated = {
        code: counts
        for code, *counts in collect_rows(estimates.approx_distinct_titles(records))
    }
    assert estimated == {
        code: expected_counts(titles) for code, titles in titles_by_project.items()
    }


def test_distinct_titles_counts_empty_string(spark):
    records = make_df(spark, [("en", "", 1, 1), ("en", None, 1, 1)], "page_views")
    assert collect_rows(estimates.approx_distinct_titles(records)) == [("en", 1, 1, 0)]


def test_quantiles_are_observed_sizes_within_rank_tolerance(records):
    sizes = sorted(
        size for (size,) in collect_rows(records.select("page_size").dropna())
    )
    quantiles = collect_rows(estimates.approx_size_quantiles(records))
    assert [row[:2] for row in quantiles] == [
        (p, len(sizes)) for p in (25, 50, 75, 90, 99)
    ]
    for percentile, n, size in quantiles:
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        tolerance = 0.002 * n + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_frequent_terms_include_all_heavy_hitters_and_exclude_rare_terms(records):
    exact = dict(collect_rows(headline.term_frequencies(records)))
    total = sum(exact.values())
    estimated = collect_rows(estimates.approx_frequent_terms(records))
    heavy_hitters = {term for term, count in exact.items() if count >= 0.002 * total}
    assert heavy_hitters and heavy_hitters <= {term for term, _, _ in estimated}
    for term, count, occurrences in estimated:
        assert occurrences == total
        assert exact[term] >= 0.001 * total
        assert abs(count - exact[term]) <= 0.001 * total


def test_weekly_pages_merges_sketches_from_overlapping_batches(
    spark, data_dir, tmp_path
):
    feed_df = read_table(spark, data_dir, "hourly_views")
    for batch_df in (
        feed_df.filter("page_size < 20000"),
        feed_df.filter("page_size > 10000"),
    ):
        DailySketchTable(spark, str(tmp_path)).add(batch_df)

    daily_titles = defaultdict(lambda: defaultdict(set))
    for code, day, title in collect_rows(
        add_log_day(feed_df).select("project_code", "log_day", "page_title")
    ):
        daily_titles[code][day].add(title)

    def expected_counts(code, day):
        week_titles = (
            titles
            for other, titles in daily_titles[code].items()
            if 0 <= (day - other).days < 7
        )
        return [
            approx_estimate(len(daily_titles[code][day])),
            approx_estimate(len(set().union(*week_titles))),
        ]

    estimated = collect_rows(DailySketchTable(spark, str(tmp_path)).weekly_pages())
    assert {(code, day): counts for code, day, *counts in estimated} == {
        (code, day): expected_counts(code, day)
        for code in daily_titles
        for day in daily_titles[code]
    }
