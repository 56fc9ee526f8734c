"""Tests for partitioned table merges, including recovery from mid-write failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from pagetide.sources.partitioned import PartitionedTable
from tests.comparison import assert_same_rows, list_data_files
from tests.samples import make_df

SCHEMA = "log_day date, key string, hits bigint"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
EXISTING_ROWS = [(MONDAY, "a", 1), (TUESDAY, "a", 2), (None, "a", 3)]


def add_up(stored, changes):
    totals_df = (
        stored.unionByName(changes)
        .groupBy("log_day", "key")
        .agg(F.sum("hits").alias("hits"))
    )
    return totals_df.filter("hits <> 0")


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    table.merge(make_df(spark, EXISTING_ROWS, SCHEMA), add_up, "first")
    return table


def test_read_lists_only_requested_partitions(table):
    monday_df = table.read([f"log_day={MONDAY}", "log_day=1999-01-01"])
    assert_same_rows(monday_df, EXISTING_ROWS[:1])
    assert all(f"log_day={MONDAY}/" in file for file in monday_df.inputFiles())


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    monday_files = list_data_files(tmp_path / "table" / f"log_day={MONDAY}")
    table.merge(make_df(spark, [(TUESDAY, "a", 5), (None, "a", 1)], SCHEMA), add_up)
    assert_same_rows(
        table.read(), [(MONDAY, "a", 1), (TUESDAY, "a", 7), (None, "a", 4)]
    )
    assert list_data_files(tmp_path / "table" / f"log_day={MONDAY}") == monday_files
    assert not list((tmp_path / "table" / "_staging").iterdir())


@pytest.mark.parametrize("batch", ["2024/03/04 10:00", ".", "_x", "a.b"])
def test_merge_is_idempotent_per_batch_id(spark, table, batch):
    for _ in range(2):
        table.merge(make_df(spark, [(MONDAY, "a", 10)], SCHEMA), add_up, batch)
    assert_same_rows(table.read(), [(MONDAY, "a", 11), *EXISTING_ROWS[1:]])


def test_partition_can_be_emptied_and_repopulated(spark, table):
    table.merge(make_df(spark, [(MONDAY, "a", -1), (None, "a", -3)], SCHEMA), add_up)
    assert_same_rows(table.read(), [(TUESDAY, "a", 2)])
    table.merge(make_df(spark, [(MONDAY, "b", 4)], SCHEMA), add_up)
    assert_same_rows(table.read(), [(MONDAY, "b", 4), (TUESDAY, "a", 2)])


@pytest.mark.parametrize("next_batch, tuesday_hits", [("second", 12), ("third", 22)])
def test_interrupted_merge_is_recovered_by_next_merge(
    spark, table, monkeypatch, next_batch, tuesday_hits
):
    changes_df = make_df(spark, [(MONDAY, "b", 0), (TUESDAY, "a", 10)], SCHEMA)
    original_overwrite = PartitionedTable._overwrite

    def drop_monday_partition_and_fail(self, rows, partitions):
        original_overwrite(
            self, rows.filter(F.col("log_day") == TUESDAY), [f"log_day={MONDAY}"]
        )
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", drop_monday_partition_and_fail)
        table.merge(changes_df, add_up, "second")

    table.merge(changes_df, add_up, next_batch)
    assert_same_rows(
        table.read(), [EXISTING_ROWS[0], (TUESDAY, "a", tuesday_hits), EXISTING_ROWS[2]]
    )


def test_merge_failure_during_computation_leaves_table_unchanged(spark, table):
    def merge_with_error(stored, changes):
        return add_up(stored, changes).withColumn(
            "hits", F.raise_error("stopped").cast("bigint")
        )

    changes_df = make_df(spark, [(MONDAY, "a", 10)], SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        table.merge(changes_df, merge_with_error, "second")
    assert_same_rows(table.read(), EXISTING_ROWS)
    table.merge(changes_df, add_up, "second")
    assert_same_rows(table.read(), [(MONDAY, "a", 11), *EXISTING_ROWS[1:]])
