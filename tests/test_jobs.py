"""Tests for the persisted output of batch jobs, including idempotency on reruns."""

from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from pagetide.jobs import exports, ingest
from pagetide.jobs.daily_pages import DailyPagesTable
from pagetide.jobs.hourly_logs import HourlyLogTable
from pagetide.jobs.hourly_totals import HourlyTotalsTable
from pagetide.jobs.report import run_report
from pagetide.jobs.search import TitleIndex
from pagetide.session import temporary_settings
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.raw_log import parse_lines
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, list_data_files, collect_rows
from tests.samples import file_name, make_df, hour, write_tables


@pytest.fixture
def many_files(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_report_overwrites_previous_output_and_skips_write_without_path(
    spark, tmp_path
):
    log_path = tmp_path / "log.out"
    report_path = tmp_path / "report"
    log_path.write_text("de Elm 1 2\n")
    assert run_report(spark, str(log_path), "").count() == 8
    assert list(tmp_path.iterdir()) == [log_path]

    run_report(spark, str(log_path), str(report_path))
    log_path.write_text("en Oak 3 4\nbroken\n")
    run_report(spark, str(log_path), str(report_path))
    saved_df = spark.read.parquet(str(report_path)).filter(
        "query = 'top_title_per_project'"
    )
    assert collect_rows(saved_df) == [("top_title_per_project", "en", "Oak", 3, None)]


def test_load_metrics_match_stored_records(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "log_lines")
    for _ in range(2):
        metrics = ingest.load_with_metrics(lines_df, str(tmp_path)).first()
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(stored_df, parse_lines(lines_df))
    assert metrics.record_count == stored_df.count()


def test_metrics_do_not_double_count_retried_tasks(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    lines_df = spark.range(50_000, numPartitions=2).selectExpr(
        "'de Oak.png 1 2' AS line"
    )
    flaky_df = lines_df.mapInArrow(fail_at_end_of_first_attempt, lines_df.schema)
    metrics_df = ingest.load_with_metrics(flaky_df, str(tmp_path))
    assert collect_rows(metrics_df) == [(50_000, 2, 2, 100_000, 2.0, 50_000, 50_000)]


def test_quarantine_accepts_or_rejects_each_line_exactly_once(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "log_lines")
    accepted_df, rejected_df = ingest.load_with_quarantine(lines_df, str(tmp_path))
    assert_same_rows(accepted_df, parse_lines(lines_df, keep=["line_id", "file_id"]))
    line_ids_df = accepted_df.select("line_id").union(rejected_df.select("line_id"))
    assert_same_rows(line_ids_df, lines_df.select("line_id"))

    valid_df = make_df(spark, [(1, 1, "en Oak 1 2")], "log_lines")
    assert (
        collect_rows(ingest.load_with_quarantine(valid_df, str(tmp_path)).rejected)
        == []
    )


class TestHourlyLogs:
    FIRST = [
        (1, file_name(0), hour(1)),
        (2, file_name(1), hour(2)),
        (3, file_name(2), hour(3)),
    ]
    RESENT = [(4, file_name(1), hour(2))]
    RESENT_EMPTY = [(0, file_name(2), hour(9))]
    FINAL = [(hour(0), "en", "File_1", 1, 1), (hour(1), "en", "File_4", 1, 1)]

    def load(self, spark, path, files):
        lines_df = make_df(
            spark, [(n, n, f"en File_{n} 1 1") for n in (1, 2, 3, 4)], "log_lines"
        )
        table = HourlyLogTable(spark, str(path))
        table.load(make_df(spark, files, "log_files"), lines_df)
        return table.read()

    @pytest.mark.parametrize(
        "waves", list(permutations([FIRST, RESENT + RESENT_EMPTY]))
    )
    def test_result_is_independent_of_load_order(self, spark, tmp_path, waves):
        for files in waves:
            stored_df = self.load(spark, tmp_path, files)
        assert_same_rows(stored_df, self.FINAL)

    def test_rewrites_only_resent_hour_partition(self, spark, tmp_path):
        day_dir = tmp_path / f"log_day={hour(0).date()}"
        self.load(spark, tmp_path, self.FIRST)
        before = set(list_data_files(day_dir))
        self.load(spark, tmp_path, self.FIRST)
        assert set(list_data_files(day_dir)) == before
        self.load(spark, tmp_path, self.FIRST + self.RESENT)
        assert {
            file.parent.name for file in before ^ set(list_data_files(day_dir))
        } == {"hour=1"}

    def test_loads_all_files_when_listing_limit_is_exceeded(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("pagetide.plans.deliveries.MAX_LISTED_FILES", 1)
        all_files = self.FIRST + self.RESENT + self.RESENT_EMPTY
        assert_same_rows(self.load(spark, tmp_path, all_files), self.FINAL)

    def test_reads_only_requested_days(self, spark, tmp_path):
        self.load(spark, tmp_path, [*self.FIRST, (4, file_name(24), hour(25))])
        next_day_df = HourlyLogTable(spark, str(tmp_path)).read([hour(24).date()])
        assert collect_rows(next_day_df) == [(hour(24), "en", "File_4", 1, 1)]

    def test_rerun_recovers_from_interrupted_load(self, spark, tmp_path, monkeypatch):
        all_files = self.FIRST + self.RESENT + self.RESENT_EMPTY
        replace = PartitionedTable.replace

        def truncate_partitions_and_fail(table, rows, partitions):
            replace(table, rows.limit(0), partitions)
            raise ConnectionError("stopped")

        self.load(spark, tmp_path, self.FIRST)
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(PartitionedTable, "replace", truncate_partitions_and_fail)
            self.load(spark, tmp_path, all_files)
        assert_same_rows(self.load(spark, tmp_path, all_files), self.FINAL)


def test_corrections_are_idempotent_and_order_independent(spark, tmp_path):
    feed = [
        ("en", title, 1, 10, hour(0), hour(1)) for title in ("Kept", "Kept", "Restated")
    ]
    feed += [
        ("en", "Withdrawn", 1, 10, hour(24), hour(25)),
        ("en", "Undated", 1, 1, None, hour(1)),
    ]
    newer = [
        (1, hour(31), hour(0), "en", "Restated", 7, None, False),
        (2, hour(31), hour(24), "en", "Withdrawn", None, None, True),
        (3, hour(31), hour(48), "en", "Inserted", 3, 30, False),
    ]
    older = [(9 - i, hour(30), *row[2:5], 99, 99, False) for i, row in enumerate(newer)]

    table = HourlyTotalsTable(spark, str(tmp_path))
    table.store(make_df(spark, feed, "hourly_views"), "first")
    for corrections in (newer, older, newer):
        table.correct(make_df(spark, corrections, "view_corrections"))
        assert_same_rows(
            table.read(),
            [
                (hour(0), "en", "Kept", 2, 20, False),
                (hour(0), "en", "Restated", 7, None, True),
                (hour(48), "en", "Inserted", 3, 30, True),
            ],
        )


def test_store_overwrites_days_only_with_replace_days(spark, tmp_path):
    def make_views_df(*hours):
        return make_df(
            spark,
            [("en", "Oak", 1, 1, hour(n), hour(50)) for n in hours],
            "hourly_views",
        )

    table = HourlyTotalsTable(spark, str(tmp_path))
    table.store(make_views_df(0, 24), "first")
    table.store(make_views_df(1, 25), "late")
    table.store(make_views_df(2), "reload", replace_days=True)
    assert sorted(row[0] for row in collect_rows(table.read())) == [
        hour(2),
        hour(24),
        hour(25),
    ]


def test_late_batch_is_merged_into_its_day_partition_exactly_once(spark, tmp_path):
    def make_views_df(*hours):
        rows = [("en", "Oak", 2, 10, hour(n), hour(50)) for n in hours]
        return make_df(spark, rows, "hourly_views")

    def list_second_day_files():
        partition = f"day={hour(24).date()}"
        return [
            file for file in list_data_files(tmp_path) if file.parent.name == partition
        ]

    table = DailyPagesTable(spark, str(tmp_path))
    table.add(make_views_df(0, 24), "on time")
    files_before = list_second_day_files()
    for _ in range(2):
        table.add(make_views_df(23), "late")
    assert_same_rows(
        table.read(),
        [
            (hour(0).date(), "en", "Oak", 2, 4, 20),
            (hour(24).date(), "en", "Oak", 1, 2, 10),
        ],
    )
    assert files_before and list_second_day_files() == files_before


def test_exported_lines_are_sorted_by_project_across_files(spark, tmp_path, many_files):
    codes = [
        "en\x01",
        "en",
        "en.m",
        "EN",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        *"abcxyz",
    ]
    for hits in (1, 2):
        views_df = make_df(
            spark, [(code, '"Oak"', hits, 0) for code in codes], "page_views"
        )
        exports.export_top_title_lines(views_df, str(tmp_path))
    assert len(list_data_files(tmp_path)) > 1
    output = "".join(
        file.read_text(encoding="utf-8") for file in list_data_files(tmp_path)
    )
    assert output == "".join(f'{code}\t"Oak"\t2\n' for code in sorted(codes))


@pytest.mark.parametrize("source", ["many partitions", "one file"])
def test_export_is_globally_sorted_and_spreads_duplicates_across_files(
    spark, tmp_path, source
):
    rows = [("en", "Front_Page", 1, 1)] * 12_000 + [
        (code, "Oak", 1, 1) for code in "abxyz"
    ] * 1200
    if source == "one file":
        views_df = read_table(
            spark, write_tables(tmp_path, {"page_views": rows}), "page_views"
        )
    else:
        views_df = make_df(spark, rows, "page_views").repartition(16)

    numbered_df = exports.export_sorted(views_df, str(tmp_path / "export"))
    rows_by_file = [
        collect_rows(pq.read_table(file))
        for file in list_data_files(tmp_path / "export")
    ]
    assert [row for file_rows in rows_by_file for row in file_rows] == sorted(rows)
    assert max(map(len, rows_by_file)) < len(rows) / 3
    assert_same_rows(
        numbered_df, [(row_num, *row) for row_num, row in enumerate(sorted(rows), 1)]
    )


def test_write_by_project_overwrites_and_preserves_edge_case_codes(
    spark, awkward_dir, tmp_path
):
    views_df = read_table(spark, awkward_dir, "page_views")
    for _ in range(2):
        stored_df = exports.write_by_project(views_df, "rewritten", str(tmp_path))
    assert_same_rows(spark.table("rewritten"), views_df)
    for condition in ("= ''", "IS NULL", "= 'en '", "= 'de/old'"):
        predicate = f"project_code {condition}"
        assert_same_rows(stored_df.filter(predicate), views_df.filter(predicate))


def test_search_matches_all_terms_exactly_and_reads_only_persisted_index(
    spark, tmp_path
):
    pages = [
        ("en", "Old_Oak", 5),
        ("de", "Oak_(old)", 5),
        ("en", "Old_Oaks", 9),
        ("en", "Oak", 1),
    ]
    views_df = make_df(spark, [(*page, 0) for page in pages], "page_views")
    index = TitleIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index.search(["oak"])
    for df in (make_df(spark, [("en", "Elm", 1, 1)], "page_views"), views_df):
        TitleIndex(spark, str(tmp_path)).build(df)

    assert_same_rows(
        index.search(["OAK_old_oak", "oak", "oak", "elm", "__"], k=2),
        [
            (query, rank, *page)
            for query in ("OAK_old_oak", "oak")
            for rank, page in [(1, pages[1]), (2, pages[0])]
        ],
    )
    assert collect_rows(index.search([])) == []
