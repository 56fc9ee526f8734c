"""Regression tests for the physical plan properties that let queries scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetide.jobs.exports import write_by_project
from pagetide.plans.report import build_full_report
from pagetide.queries import drill_down, popularity, raw_log, titles
from pagetide.queries.catalog import all_queries
from pagetide.session import temporary_settings
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, list_data_files, get_query_plan


@pytest.mark.parametrize(
    "name", ["page_size_stats", "image_counts", "top_terms", "top_projects"]
)
def test_summary_query_parses_once_and_shuffles_only_partial_aggregates(
    spark, data_dir, name
):
    plan = get_query_plan(all_queries()[name].run(spark, data_dir))
    assert plan.count("regexp_extract_all") == plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_", plan)
    assert "ReadSchema: struct<line:string>" in plan
    assert "Sort " not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query", [raw_log.top_title_per_project, popularity.top_pages_per_project]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir, query):
    plan = get_query_plan(query(spark, data_dir))
    assert re.search(
        r"hashpartitioning\(project_code.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_report_scans_input_once(spark, awkward_dir):
    views_df = read_table(spark, awkward_dir, "page_views")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_full_report(views_df.mapInArrow(count_rows, views_df.schema)).collect()
    assert rows_read.value == views_df.count()


def test_report_counts_terms_with_hash_aggregate_and_no_sort(spark, awkward_dir):
    plan = get_query_plan(
        build_full_report(read_table(spark, awkward_dir, "page_views"))
    )
    partial_agg_pattern = r"HashAggregate\(keys=\[term.*partial_"
    assert re.search(
        partial_agg_pattern + r".*\n(.*Project.*\n)?.*Generate explode", plan
    )


@pytest.mark.parametrize(
    "name", ["rank_pages_in_project", "top_titles_with_ties", "size_outliers"]
)
def test_aggregates_are_joined_to_rows_without_shuffle_or_window(spark, data_dir, name):
    plan = get_query_plan(all_queries()[name].run(spark, data_dir))
    assert " Exchange " not in plan and "Window" not in plan


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "ReadSchema: struct<page_size:bigint>" in get_query_plan(
        drill_down.size_range(spark, data_dir)
    )
    images_plan = get_query_plan(
        titles.non_english_images(spark, data_dir), "formatted"
    )
    assert "Not(EqualTo(project_code,en))" in images_plan


def test_project_filter_reads_only_matching_shard(spark, data_dir, tmp_path):
    stored_df = write_by_project(
        read_table(spark, data_dir, "page_views"), "pruned", str(tmp_path)
    )
    files = list_data_files(tmp_path)
    other_files = [
        f for f in files if "de" not in pq.read_table(f)["project_code"].to_pylist()
    ]
    assert len(other_files) > 0.9 * len(files)
    for file in other_files:
        # Corrupt the file so that the read fails unless it is pruned.
        file.write_bytes(b"not Parquet")
    expected_df = read_table(spark, data_dir, "page_views").filter(
        "project_code = 'de'"
    )
    assert_same_rows(stored_df.filter("project_code = 'de'"), expected_df)


def test_group_by_scan_spreads_skewed_project_across_tasks(spark, tmp_path):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'en', string(id % 50)) AS project_code",
        "md5(string(id)) AS page_title",
    )
    size_configs = ("adaptive.advisoryPartitionSizeInBytes", "files.maxPartitionBytes")
    with temporary_settings(
        spark, {f"spark.sql.{name}": "500k" for name in size_configs}
    ):
        stored_df = write_by_project(skewed_df, "spread", str(tmp_path))
        by_project = stored_df.withColumn("task", F.spark_partition_id()).groupBy(
            "project_code"
        )
        assert dict(by_project.agg(F.count_distinct("task")).collect())["en"] >= 4
        assert "Bucketed: true" not in get_query_plan(
            stored_df.groupBy("project_code").count()
        )


def test_search_pushes_down_page_id_filter(spark, data_dir):
    assert "PushedFilters: [In(page_id" in get_query_plan(
        titles.title_search(spark, data_dir)
    )
