"""Exactly-once streaming output: each micro-batch overwrites its own partition on retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.folders import Folder
from pagetide.sources.tables import (
    create_empty_df,
    read_parquet_or_empty,
    create_overwrite_writer,
)


class BatchPartitionedTable:
    """A Parquet table partitioned by `batch_id`.

    `read` treats it as an append-only table. `latest` treats each batch as a full snapshot of a
    result and returns the most recently committed one.
    """

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = schema
        self._complete = folder / "_complete"

    def write(self, df: DataFrame, batch_id: int) -> None:
        create_overwrite_writer(df, self._folder_of(batch_id).path).save()
        self._complete.mark(str(batch_id))

    def is_begun(self, batch_id: int) -> bool:
        return self._folder_of(batch_id).exists()

    def is_complete(self, batch_id: int) -> bool:
        return (self._complete / str(batch_id)).exists()

    def last_complete(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none. Batches commit in order."""
        return max(map(int, self._complete.names()), default=-1)

    def read(self, max_batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, or the batches up to and including `max_batch_id`."""
        max_batch_id = self.last_complete() if max_batch_id is None else max_batch_id
        df = read_parquet_or_empty(self._folder, f"{self._schema}, batch_id bigint")
        return df.filter(F.col("batch_id") <= max_batch_id).drop("batch_id")

    def read_stream(self) -> DataFrame:
        """Read all existing and future batches as a streaming DataFrame."""
        reader = self._folder.spark.readStream.schema(self._schema)
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, which must already have been written."""
        return self._folder.spark.read.schema(self._schema).parquet(
            self._folder_of(batch_id).path
        )

    def latest(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        batch_id = self.last_complete()
        return (
            self.batch(batch_id)
            if batch_id >= 0
            else create_empty_df(self._folder.spark, self._schema)
        )

    def _folder_of(self, batch_id: int) -> Folder:
        return self._folder / f"batch_id={batch_id}"
