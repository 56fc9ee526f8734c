"""End-to-end CLI tests, from input files to printed and stored output."""

import os

import pytest

from pagetide.cli import main
from pagetide.jobs.daily_pages import DailyPagesTable
from pagetide.jobs.hourly_logs import HourlyLogTable
from pagetide.jobs.hourly_totals import HourlyTotalsTable
from pagetide.queries import loads, raw_log
from pagetide.sources.arrivals import split_into_batches
from tests.comparison import assert_matches_sql, assert_same_rows, list_data_files
from tests.samples import file_name, make_df, hour


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a helper that runs a CLI command and returns its stdout with spaces removed."""
    monkeypatch.setattr("pagetide.cli.build_session", lambda master: spark)

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def log(tmp_path):
    # Synthetic log with a truncated last line.
    (tmp_path / "log.out").write_text("en Old_Oak 3 40\nde Oak.png 1 20\nde Elm 1\n")
    return tmp_path / "log.out"


def test_report_is_printed_and_saved(spark, run, log, tmp_path):
    stdout = run("report", "--input", log, "--report", tmp_path / "report")
    assert "|page_size_stats|avg_size|NULL|NULL|30.0|" in stdout
    assert "|top_title_per_project|en|Old_Oak|3|NULL|" in stdout
    assert spark.read.parquet(str(tmp_path / "report")).count() == 12


def test_top_titles_are_exported(run, log, tmp_path):
    run("export-top-titles", "--input", log, "--output", tmp_path / "titles")
    exported = "".join(
        file.read_text() for file in list_data_files(tmp_path / "titles")
    )
    assert exported == "de\tOak.png\t1\nen\tOld_Oak\t3\n"


def test_load_and_validate_print_metrics(run, log, tmp_path):
    assert "|2|20|40|60|30.0|1|1|" in run(
        "load", "--input", log, "--table", tmp_path / "table"
    )
    assert "|too_few_fields|1|" in run(
        "validate", "--input", log, "--output", tmp_path / "checked"
    )


def test_load_hourly_picks_up_landing_directory_changes(spark, run, tmp_path):
    landing_dir = tmp_path / "landing 100% é"
    table_path = tmp_path / "table"

    def write_log_file(name, text, arrival_hour):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (hour(arrival_hour).timestamp(),) * 2)

    for hour_offset in range(3):
        write_log_file(file_name(hour_offset), "en First 1 1\n", arrival_hour=3)
    run("load-hourly", "--input", landing_dir, "--table", table_path)
    assert HourlyLogTable(spark, str(table_path)).read().count() == 3

    write_log_file(file_name(1), "en Second 2 2\n", arrival_hour=4)
    write_log_file(f"resent/{file_name(2)}", "", arrival_hour=4)
    write_log_file(f"_uploading/{file_name(0)}", "en Unfinished 3 3\n", arrival_hour=4)
    write_log_file(
        "unrelated.gz",
        "reading this would fail, as it is not really compressed",
        arrival_hour=4,
    )
    run("load-hourly", "--input", landing_dir, "--table", table_path)
    assert_same_rows(
        HourlyLogTable(spark, str(table_path)).read(),
        [(hour(0), "en", "First", 1, 1), (hour(1), "en", "Second", 2, 2)],
    )


def test_totals_are_stored_corrected_and_rolled_up(spark, run, awkward_dir, tmp_path):
    feed_path = f"{awkward_dir}/hourly_views.parquet"
    totals_path = tmp_path / "a"
    daily_path = tmp_path / "b"
    first_batch, second_batch = split_into_batches(
        spark.read.parquet(feed_path), "arrived_at", 2
    )
    first_batch.write.parquet(str(tmp_path / "first"))
    second_batch.write.parquet(str(tmp_path / "second"))
    run(
        "store-totals",
        "--input",
        tmp_path / "first",
        "--table",
        totals_path,
        "--batch",
        "first",
    )
    run(
        "correct-totals",
        "--input",
        f"{awkward_dir}/view_corrections.parquet",
        "--table",
        totals_path,
    )
    for _ in range(2):
        run(
            "store-totals",
            "--input",
            tmp_path / "second",
            "--table",
            totals_path,
            "--batch",
            "second",
        )
    assert f"/day={hour(24).date()}" in run("compact", "hourly", "--table", totals_path)
    run("add-daily", "--input", feed_path, "--table", daily_path, "--batch", "all")

    corrected_df = HourlyTotalsTable(spark, str(totals_path)).read()
    assert_matches_sql(corrected_df, loads.MERGE_CORRECTIONS_SQL, awkward_dir)
    daily_df = DailyPagesTable(spark, str(daily_path)).read()
    assert_matches_sql(daily_df, loads.INCREMENTAL_DAILY_PAGES_SQL, awkward_dir)


def test_loaded_log_can_be_indexed_and_searched(run, log, tmp_path):
    run("load", "--input", log, "--table", tmp_path / "table")
    run("index", "--input", tmp_path / "table", "--index", tmp_path / "index")
    assert "|OAK|1|en|Old_Oak|3|" in run(
        "search", "--index", tmp_path / "index", "--text", "OAK"
    )


def test_streams_process_new_files_in_landing_directory(
    spark, run, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    for count in (1, 2):
        lines_df = make_df(spark, [(count, 0, "en Oak 3 4")], "log_lines")
        lines_df.write.mode("append").parquet(str(landing_dir))
        stdout = run(
            "stream",
            "top-terms",
            "--input",
            landing_dir,
            "--folder",
            tmp_path / "terms",
        )
        assert f"|oak|{count}|" in stdout

    files_path = f"{awkward_dir}/log_files.parquet"
    stdout = run(
        "stream-ingest",
        "--input",
        landing_dir,
        "--files",
        files_path,
        "--folder",
        tmp_path / "r",
    )
    assert stdout.count("|en|Oak|3|4|") == 2


def test_queries_are_listed_and_run_by_name(spark, run, awkward_dir, tmp_path):
    assert "top_projectsThefiveprojects" in run("list")
    run("query", "top_projects", "--data", awkward_dir, "--output", tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), raw_log.TOP_PROJECTS_SQL, awkward_dir
    )
