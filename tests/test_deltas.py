"""Test DeltaTable write amplification, compaction and failure recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetide.sources.deltas import DeltaTable
from pagetide.sources.folders import Folder
from tests.comparison import (
    assert_same_rows,
    list_data_files,
    get_query_plan,
    collect_rows,
)
from tests.samples import make_df

SCHEMA = "log_day date, key string, hits bigint"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
LARGE_PARTITION_ROWS = [(MONDAY, f"page {n}", n) for n in range(5000)]


def add_up(rows):
    return rows.groupBy("log_day", "key").agg(F.sum("hits").alias("hits"))


@pytest.fixture
def table(spark, tmp_path):
    table = DeltaTable(spark, str(tmp_path), SCHEMA, add_up, max_deltas=3)
    table.add(
        make_df(spark, [*LARGE_PARTITION_ROWS, (TUESDAY, "a", 1)], SCHEMA), "first"
    )
    return table


def test_late_rows_do_not_read_or_rewrite_large_partition(spark, table, tmp_path):
    original_contents = {file: file.read_bytes() for file in list_data_files(tmp_path)}
    for file, content in original_contents.items():
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(bytes(len(content)))
    for _ in range(5):
        table.add(make_df(spark, [(MONDAY, "page 0", 1)], SCHEMA))
    for file, content in original_contents.items():
        file.write_bytes(content)

    new_files = set(list_data_files(tmp_path)) - set(original_contents)
    assert [pq.read_metadata(file).num_rows for file in new_files] == [1]
    assert_same_rows(
        table.read([MONDAY]), [(MONDAY, "page 0", 5), *LARGE_PARTITION_ROWS[1:]]
    )


def test_add_is_idempotent_per_batch_id(spark, table):
    for batch_id in ["2024/03/04, 10:00", "", "first"] * 2:
        table.add(make_df(spark, [(TUESDAY, "a", 10)], SCHEMA), batch_id)
    assert collect_rows(table.read([TUESDAY])) == [(TUESDAY, "a", 21)]


def test_compaction_removes_read_shuffle_and_lists_superseded_files_from_earlier_runs(
    spark, table, tmp_path
):
    reopened_table = DeltaTable(spark, str(tmp_path), SCHEMA, add_up)
    reopened_table.add(make_df(spark, [(TUESDAY, "a", 2)], SCHEMA))
    assert "Exchange" in get_query_plan(table.read())
    reopened_table.compact()
    assert "Exchange" not in get_query_plan(table.read())
    assert_same_rows(table.read(), [*LARGE_PARTITION_ROWS, (TUESDAY, "a", 3)])
    superseded_files = [
        file for path in table.superseded() for file in list_data_files(Path(path))
    ]
    assert [pq.read_table(file)["hits"].to_pylist() for file in superseded_files] == [
        [1]
    ]


def test_uncommitted_batch_is_invisible_until_retried(spark, table, monkeypatch):
    def simulate_failure(folder, name):
        raise ConnectionError("stopped")

    batch_df = make_df(spark, [(TUESDAY, "a", 10)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "mark", simulate_failure)
        table.add(batch_df, "second")
    assert collect_rows(table.read([TUESDAY])) == [(TUESDAY, "a", 1)]
    table.add(batch_df, "second")
    assert collect_rows(table.read([TUESDAY])) == [(TUESDAY, "a", 11)]


def test_rejects_table_with_incompatible_schema_or_layout(spark, table, tmp_path):
    with pytest.raises(ValueError, match="another kind"):
        DeltaTable(spark, str(tmp_path), "log_day date", add_up).compact()
    (tmp_path / "plain" / f"log_day={MONDAY}").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        DeltaTable(spark, str(tmp_path / "plain"), SCHEMA, add_up).read()
