"""Test versioned totals, retention rollups and the monthly archive."""

import pyarrow.parquet as pq
import pytest

from pagetide.jobs.history import MonthlyArchive, PageTotalHistory, RolledUpTotals
from pagetide.plans.corrections import compute_page_hour_totals
from pagetide.sources.deltas import DeltaTable
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, list_data_files, collect_rows
from tests.samples import make_df, hour


def test_history_has_one_version_per_change_and_none_while_withdrawn(spark, tmp_path):
    arrivals = [(1, 1), (0, 2), (2, 3), (5, 5)]
    feed_rows = [
        ("en", "Oak", hits, hits, hour(0), hour(arrival_hour))
        for hits, arrival_hour in arrivals
    ]
    corrections = [
        (correction_id, hour(issued_hour), hour(0), "en", "Oak", hits, None, withdrawn)
        for correction_id, issued_hour, hits, withdrawn in [
            (2, 4, 7, False),
            (1, 4, 8, False),
            (3, 6, 7, False),
            (4, 7, None, True),
            (0, 8, None, False),
        ]
    ]
    history = PageTotalHistory(spark, str(tmp_path))
    for _ in range(2):
        history.build(
            make_df(spark, feed_rows, "hourly_views"),
            make_df(spark, corrections, "view_corrections"),
        )
    assert sorted(row[3:] for row in collect_rows(history.read())) == [
        (hour(1), hour(3), 1, 1),
        (hour(3), hour(4), 3, 3),
        (hour(4), hour(7), 7, None),
        (hour(8), None, None, None),
    ]
    hits = [
        [row[3] for row in collect_rows(history.as_of(hour(offset)))]
        for offset in (0.5, 3, 7, 99)
    ]
    assert hits == [[], [3], [], [None]]


def test_rollup_deletes_expired_hours_and_recovers_from_failure_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def make_batch(*hours):
        return make_df(
            spark,
            [("en", "Oak", 1, 2, hour(n), hour(n)) for n in hours],
            "hourly_views",
        )

    def simulate_failure(*_):
        raise ConnectionError("stopped")

    totals = RolledUpTotals(spark, str(tmp_path))
    totals.add(make_batch(1, 23, 24), "first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DeltaTable, "rewrite", simulate_failure)
        totals.add(make_batch(168), "a week on")
    totals.add(make_batch(168), "a week on")
    totals.add(make_batch(5), "late")

    expected = [(hour(0), "day", 3), (hour(24), "hour", 1), (hour(168), "hour", 1)]
    assert_same_rows(
        totals.read().select("period_start", "grain", "total_hits"), expected
    )
    stored_periods = {
        row[0]
        for file in list_data_files(tmp_path)
        for row in collect_rows(pq.read_table(file))
    }
    assert stored_periods == {start for start, *_ in expected}


def test_flattened_archive_matches_hourly_totals(spark, data_dir, tmp_path):
    feed_df = read_table(spark, data_dir, "hourly_views")
    archive = MonthlyArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.build(feed_df)
    assert_same_rows(archive.flattened(), compute_page_hour_totals(feed_df))
