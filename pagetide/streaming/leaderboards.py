"""Streaming jobs that maintain running aggregates and publish top-k results after each batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.hours import utc_day
from pagetide.operators.joins import LookupTable
from pagetide.operators.ranking import top_k_per_group
from pagetide.plans import headline
from pagetide.session import SHUFFLE_PARTITIONS
from pagetide.sources.deltas import DeltaTable
from pagetide.sources.raw_log import parse_lines
from pagetide.streaming.batch_folders import BatchPartitionedTable
from pagetide.streaming.job import StreamJob

# Use RocksDB for state that may not fit in the executor heap.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Every state partition writes files in every batch, so use few partitions for small state.
_SMALL_STATE_CONF = {SHUFFLE_PARTITIONS: "4"}


class LeaderboardJob(StreamJob):
    """Publishes a new snapshot of a small result after each batch."""

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.editions = BatchPartitionedTable(self.folder / "editions", self.schema)

    @abstractmethod
    def leaders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute the snapshot to publish from one batch of stateful aggregation output."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.editions.write(self.leaders(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.editions.latest()


class TopTerms(LeaderboardJob):
    """Tracks the ten most frequent title terms in a stream of raw lines.

    Counts only increase, so each top term is either in the previous snapshot or in the current
    batch. The cost per batch therefore scales with the batch size, not the total vocabulary.
    """

    schema = "term string, count bigint"
    output_mode = "update"
    settings = _LARGE_STATE_CONF

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return headline.term_frequencies(parse_lines(stream_df))

    def leaders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        candidates_df = headline.get_top_terms(batch_df)
        if batch_id > 0:
            candidates_df = candidates_df.unionByName(self.editions.batch(batch_id - 1))
        counts_df = candidates_df.groupBy("term").agg(F.max("count").alias("count"))
        return headline.get_top_terms(counts_df)


class SlidingTopProjects(StreamJob):
    """Tracks the top five projects by hits in 24-hour windows starting at 0, 6, 12 and 18 UTC.

    Windows accept late data indefinitely, so totals are kept in a table instead of the state
    store. Each batch reranks only the windows it affects, superseding their earlier rankings.
    """

    _TOTALS = (
        "period_start timestamp, project_code string, total_hits bigint, log_day date"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = DeltaTable(
            spark, (self.folder / "totals").path, self._TOTALS, _sum_hits
        )
        schema = f"{self._TOTALS}, place int, batch_id bigint"
        self.lists = DeltaTable(
            spark, (self.folder / "lists").path, schema, _get_latest_rankings
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window_start = F.col("window.start")
        return stream_df.withColumn(
            "window", F.window("log_hour", "24 hours", "6 hours")
        ).select(
            window_start.alias("period_start"),
            "project_code",
            F.col("page_hits").alias("total_hits"),
            utc_day(window_start).alias("log_day"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_df, str(batch_id))
        window_key = ["log_day", "period_start"]
        affected_windows = LookupTable.of(
            batch_df.select(*window_key).distinct(), window_key
        )
        days = [
            day
            for (day,) in affected_windows.rows.select("log_day").distinct().collect()
        ]
        totals_df = affected_windows.attach(self.totals.read(days))
        order_by = [F.desc("total_hits"), "project_code"]
        rankings_df = top_k_per_group(
            totals_df, window_key, order_by, headline.TOP_PROJECTS
        )
        self.lists.add(
            rankings_df.withColumn("batch_id", F.lit(batch_id)), str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.lists.read().select(
            "period_start", "place", "project_code", "total_hits"
        )


def _sum_hits(totals: DataFrame) -> DataFrame:
    by_project = totals.groupBy("log_day", "period_start", "project_code")
    return by_project.agg(F.sum("total_hits").alias("total_hits"))


def _get_latest_rankings(lists: DataFrame) -> DataFrame:
    # Projects are never removed from a window, so a newer ranking covers every earlier rank.
    latest = F.max(F.struct("batch_id", "project_code", "total_hits")).alias("newest")
    return (
        lists.groupBy("log_day", "period_start", "place")
        .agg(latest)
        .select("*", "newest.*")
    )


class TopTitlePerProject(LeaderboardJob):
    """Tracks the row with the most hits for each project, keeping only that row in state.

    Ties are broken by ascending title, then by earliest `log_hour`, with nulls last.
    """

    schema = (
        "project_code string, page_title string, page_hits bigint, log_hour timestamp"
    )
    output_mode = "complete"
    settings = _SMALL_STATE_CONF

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sort_key = F.struct(
            F.bitwise_not("page_hits").alias("reversed_hits"),
            "page_title",
            F.col("log_hour").isNull().alias("undated"),
            "log_hour",
            "page_hits",
        )
        return stream_df.groupBy("project_code").agg(F.min(sort_key).alias("best"))

    def leaders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.select(
            "project_code", "best.page_title", "best.page_hits", "best.log_hour"
        )
