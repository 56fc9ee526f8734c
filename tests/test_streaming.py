"""Tests for streaming jobs, covering out-of-order input and recovery from mid-batch failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagetide.queries import streams
from pagetide.sources.folders import Folder
from pagetide.sources.tables import read_table
from pagetide.streaming.ingest import DropResentRows, LateRowSplit, LogIngest
from pagetide.streaming.leaderboards import (
    SlidingTopProjects,
    TopTerms,
    TopTitlePerProject,
)
from pagetide.streaming.upserts import HourlyStats, LatestCorrections, PageActivityRuns
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import SCHEMAS, file_name, make_df, hour

JOBS = {
    LogIngest: ("log_lines", streams.STREAM_LOG_INGEST_SQL),
    DropResentRows: ("hourly_views", streams.STREAM_DROP_RESENT_ROWS_SQL),
    LateRowSplit: ("hourly_views", streams.STREAM_LATE_ROW_SPLIT_SQL),
    HourlyStats: ("hourly_views", streams.STREAM_HOURLY_STATS_SQL),
    PageActivityRuns: ("hourly_views", streams.STREAM_PAGE_ACTIVITY_RUNS_SQL),
    LatestCorrections: ("view_corrections", streams.STREAM_LATEST_CORRECTIONS_SQL),
    TopTerms: ("log_lines", streams.STREAM_TOP_TERMS_SQL),
    SlidingTopProjects: ("hourly_views", streams.STREAM_SLIDING_TOP_PROJECTS_SQL),
    TopTitlePerProject: ("hourly_views", streams.STREAM_TOP_TITLE_PER_PROJECT_SQL),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a job to completion and returns its result."""

    def run_job(job, df):
        landing_dir = str(tmp_path / "landing")
        df.write.mode("append").parquet(landing_dir)
        job.start(
            spark.readStream.schema(df.schema).parquet(landing_dir)
        ).awaitTermination()
        return job.result()

    return run_job


@pytest.mark.parametrize("kind", JOBS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, deliver, kind
):
    table_name, expected_sql = JOBS[kind]
    extra_args = (
        [lambda: read_table(spark, awkward_dir, "log_files")]
        if kind is LogIngest
        else []
    )
    table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    odd_rows_df, even_rows_df = (
        spark.createDataFrame(table.take(list(range(start, len(table), 2))))
        for start in (1, 0)
    )
    job = kind(spark, str(tmp_path / "job"), *extra_args)
    deliver(job, odd_rows_df)

    def write_then_fail(batch_df, batch_id):
        kind.write_batch(job, batch_df, batch_id)
        raise ConnectionError("stopped")

    monkeypatch.setattr(job, "write_batch", write_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(job, even_rows_df)

    restarted_job = kind(spark, str(tmp_path / "job"), *extra_args)
    assert_matches_sql(
        deliver(restarted_job, even_rows_df.limit(0)), expected_sql, awkward_dir
    )


def test_late_rows_merge_activity_runs_within_and_across_days(spark, tmp_path, deliver):
    def make_views_df(*hours):
        return make_df(
            spark,
            [("en", "Oak", 1, 1, hour(n), hour(99)) for n in hours],
            "hourly_views",
        )

    job = PageActivityRuns(spark, str(tmp_path / "job"))
    assert deliver(job, make_views_df(20, 22, 24, 25)).count() == 3
    assert_same_rows(
        deliver(job, make_views_df(21, 23, 25)), [("en", "Oak", hour(20), hour(25), 7)]
    )


def test_term_counts_outside_top_ten_accumulate_across_batches(
    spark, tmp_path, deliver
):
    def make_log_lines_df(*titles):
        return make_df(
            spark, [(0, 0, f"en {title} 1 1") for title in titles], "log_lines"
        )

    job = TopTerms(spark, str(tmp_path / "job"))
    initial_df = deliver(job, make_log_lines_df("_".join("abcdefghij" * 3), "z_z"))
    assert_same_rows(initial_df, [(term, 3) for term in "abcdefghij"])
    assert_same_rows(
        deliver(job, make_log_lines_df("z_z")),
        [("z", 4), *((t, 3) for t in "abcdefghi")],
    )


def test_ingest_picks_up_log_files_added_between_batches(spark, tmp_path, deliver):
    log_files = [(1, file_name(1), hour(2))]
    job = LogIngest(
        spark, str(tmp_path / "job"), lambda: make_df(spark, log_files, "log_files")
    )
    deliver(job, make_df(spark, [(1, 1, "en Oak 1 1")], "log_lines"))
    log_files.append((2, file_name(2), hour(3)))
    result_df = deliver(
        job, make_df(spark, [(2, 2, "en Oak 1 1"), (3, 9, "en Oak 1 1")], "log_lines")
    )
    assert_same_rows(
        result_df.select("line_id", "log_hour"), [(1, hour(1)), (2, hour(2)), (3, None)]
    )


def test_allowed_lateness_boundary_is_inclusive(spark, tmp_path, deliver):
    rows = [
        ("en", "Oak", hits, 1, hour(0), hour(arrival))
        for hits, arrival in [(1, 2), (10, 2.0000001)]
    ]
    job = LateRowSplit(spark, str(tmp_path / "job"))
    assert collect_rows(deliver(job, make_df(spark, rows, "hourly_views"))) == [
        (hour(0), 1, 1, 1, 10)
    ]
    assert collect_rows(job.late.read()) == rows[1:]


def test_batch_is_excluded_from_result_until_late_rows_are_written(
    spark, tmp_path, monkeypatch, deliver
):
    def fail_write(df, batch_id):
        raise ConnectionError("stopped")

    job = LateRowSplit(spark, str(tmp_path / "job"))
    monkeypatch.setattr(job.late, "write", fail_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(
            job, make_df(spark, [("en", "Oak", 1, 1, hour(0), hour(1))], "hourly_views")
        )
    assert job.on_time.read().count() == 1 and collect_rows(job.result()) == []


def test_reranks_only_affected_windows_and_top_project_can_drop_out(
    spark, tmp_path, deliver
):
    def make_views_df(*views):
        rows = [
            (project, "Oak", hits, 1, hour(n), hour(999)) for project, hits, n in views
        ]
        return make_df(spark, rows, "hourly_views")

    job = SlidingTopProjects(spark, str(tmp_path / "job"))
    deliver(
        job,
        make_views_df(*((project, 5, n) for project in "abcdef" for n in (0, 24, 480))),
    )
    rankings_df = deliver(job, make_views_df(("a", -1, 24)))
    reranked_df = (
        job.lists.read().filter("batch_id = 1 AND place = 1").select("period_start")
    )
    assert_same_rows(reranked_df, [(hour(n),) for n in (6, 12, 18, 24)])
    assert [
        row[2] for row in sorted(collect_rows(rankings_df)) if row[0] == hour(24)
    ] == list("bcdef")


def test_backfill_resumes_after_failure_while_staging_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    views_df = read_table(spark, awkward_dir, "hourly_views")
    original_mark = Folder.mark

    def fail_on_second_batch_marker(folder, name):
        if folder.path.endswith("/backfill/_complete") and name == "1":
            raise ConnectionError("stopped")
        original_mark(folder, name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "mark", fail_on_second_batch_marker)
        HourlyStats(spark, str(tmp_path)).backfill(views_df, "arrived_at")
    for _ in range(2):
        result_df = HourlyStats(spark, str(tmp_path)).backfill(views_df, "arrived_at")
        assert_matches_sql(result_df, streams.STREAM_HOURLY_STATS_SQL, awkward_dir)
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_running_job_publishes_result_after_each_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = TopTitlePerProject(spark, str(tmp_path / "job"))
    stream_df = spark.readStream.schema(SCHEMAS["hourly_views"]).parquet(
        str(landing_dir)
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        for title, hits in [("Oak", 1), ("Elm", 2)]:
            batch_df = make_df(
                spark, [("en", title, hits, 1, None, hour(1))], "hourly_views"
            )
            batch_df.write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
            assert collect_rows(job.result()) == [("en", title, hits, None)]
    finally:
        query.stop()
