"""A plain, time-partitioned Parquet table that is updated by overwriting individual partitions."""

from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.folders import Folder, WorkFolder
from pagetide.sources.tables import (
    create_empty_df,
    read_parquet_or_empty,
    create_overwrite_writer,
)

# Takes the existing rows of the affected partitions and the changes; returns their new contents.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_paths(rows: DataFrame, by: Sequence[str]) -> list[str]:
    """Return the relative paths, such as `log_day=2024-03-01`, of the partitions in `rows`.

    Partition columns hold days or hours, so the list is small enough to collect to the driver.
    """
    segments = [
        F.concat(
            F.lit(f"{name}="), F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        )
        for name in by
    ]
    paths_df = rows.select(*by).distinct().select(F.concat_ws("/", *segments))
    return [path for (path,) in paths_df.collect()]


class PartitionedTable:
    """A partitioned table that any Parquet reader can open. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: Sequence[str] = ("log_day",),
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.by = tuple(by)
        self._staging = self.folder / "_staging"
        self._applied = self.folder / "_applied"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without scanning the others."""
        return read_parquet_or_empty(self.folder, self.schema, partitions)

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `rows` and truncate any others in `partitions`."""
        self._complete_stopped_merges()
        self._overwrite(rows, partitions)

    def merge(
        self, changes_df: DataFrame, combine: CombineFn, batch_id: str | None = None
    ) -> None:
        """Merge `changes_df`, rewriting only the affected partitions. Reads `changes_df` twice.

        Intended for partitions of bounded size; use `DeltaTable` for those that grow with traffic.
        A `batch_id` that was already applied is skipped to avoid double counting. New partitions
        are fully staged before any existing one is overwritten; if the job fails during the
        overwrite, the next merge completes it from the staged copy.
        """
        batch_id = "batch-" + quote(batch_id or uuid4().hex, safe="")
        self._complete_stopped_merges()
        if (self._applied / batch_id).exists():
            return
        partitions = get_partition_paths(changes_df, self.by)
        if not partitions:
            return

        staging = WorkFolder(self._staging, batch_id)
        merged_df = combine(self.read(partitions), changes_df).hint(
            "rebalance", *self.by
        )
        merged_df.write.partitionBy(*self.by).parquet((staging.folder / "rows").path)
        for partition in partitions:
            if not (staging.folder / "rows" / partition).exists():
                (staging.folder / "emptied").mark(quote(partition, safe=""))
        staging.folder.mark("ready")
        self._publish(staging.folder, batch_id)
        staging.remove()

    def _complete_stopped_merges(self) -> None:
        for name in self._staging.names():
            batch_id = WorkFolder.label_of(name)
            if (self._staging / name / "ready").exists() and not (
                self._applied / batch_id
            ).exists():
                self._publish(self._staging / name, batch_id)

    def _publish(self, staging_folder: Folder, batch_id: str) -> None:
        empty_partitions = [
            unquote(name) for name in (staging_folder / "emptied").names()
        ]
        self._overwrite(
            read_parquet_or_empty(staging_folder / "rows", self.schema),
            empty_partitions,
        )
        self._applied.mark(batch_id)

    def _overwrite(self, rows: DataFrame, partitions: Collection[str]) -> None:
        files_before = {
            partition: (self.folder / partition).names() for partition in partitions
        }
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.by).parquet(self.folder.path)

        # Each write generates new file names, so a partition with unchanged files received no rows.
        for partition, files in files_before.items():
            if files and files == (self.folder / partition).names():
                empty_df = create_empty_df(self.folder.spark, self.schema).drop(
                    *self.by
                )
                create_overwrite_writer(empty_df, (self.folder / partition).path).save()
