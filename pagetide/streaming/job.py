"""Base class for streaming jobs, covering storage layout, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.session import temporary_settings
from pagetide.sources.arrivals import DEFAULT_BATCHES, split_into_batches
from pagetide.sources.folders import Folder
from pagetide.streaming.batch_folders import BatchPartitionedTable


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one folder.

    Starting a job on a previously used folder resumes from its checkpoint. Spark replays at most
    the last micro-batch, with the same batch ID, so every `write_batch` must be idempotent.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `5 minutes`), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides can be restored afterwards.
        with temporary_settings(stream_df.sparkSession, self.settings):
            return writer.start()

    def backfill(
        self, df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_BATCHES
    ) -> DataFrame:
        """Replay a static table through the job in `arrival_col` order and return the result.

        Each batch is written to a staging table that the job reads as a stream. The job stops once
        it has caught up, then resumes from its checkpoint for the next batch. After a failure,
        calling this again with the same arguments resumes the backfill.
        """
        staging = BatchPartitionedTable(
            self.folder / "backfill", df.schema.toNullable().toDDL()
        )
        for batch_id, batch_df in enumerate(
            split_into_batches(df, arrival_col, num_batches)
        ):
            if not staging.is_complete(batch_id):
                staging.write(batch_df, batch_id)
            # A later batch may be partially written and must be restaged before the stream reads it.
            if not staging.is_begun(batch_id + 1):
                self.start(staging.read_stream()).awaitTermination()
        return self.result()
