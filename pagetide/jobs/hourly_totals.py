"""Table of hourly page totals that supports upserts and deletes through corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.corrections import CORRECTION_SCHEMA
from pagetide.plans.trends import add_log_day
from pagetide.schema import PAGE_HOUR_KEY
from pagetide.sources.deltas import DeltaTable


class HourlyTotalsTable:
    """One row per page and hour, partitioned by day.

    Corrected rows retain their correction metadata and withdrawn rows are kept as tombstones, so
    older corrections and late-arriving rows cannot overwrite or restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DeltaTable(
            spark, path, f"{CORRECTION_SCHEMA}, log_day date", _resolve_effective_totals
        )

    def store(self, feed: DataFrame, batch: str, replace_days: bool = False) -> None:
        """Add a feed batch to the totals. Idempotent per `batch` name.

        With `replace_days`, overwrite the days the batch covers, including their corrections.
        """
        correction_defaults = {
            "correction_id": F.lit(None).cast("bigint"),
            "issued_at": F.lit(None).cast("timestamp"),
            "withdrawn": F.lit(False),
        }
        self.table.add(
            add_log_day(feed).withColumns(correction_defaults), batch, replace_days
        )

    def correct(self, corrections: DataFrame) -> None:
        """Upsert or soft-delete rows. The result is unaffected by order, duplicates or reruns."""
        self.table.add(add_log_day(corrections))

    def read(self) -> DataFrame:
        """Return the current totals with a `corrected` flag, excluding withdrawn rows."""
        is_corrected = F.col("correction_id").isNotNull()
        return (
            self.table.read()
            .filter(~F.col("withdrawn"))
            .select(
                *PAGE_HOUR_KEY,
                "page_hits",
                "page_size",
                is_corrected.alias("corrected"),
            )
        )


def _resolve_effective_totals(rows: DataFrame) -> DataFrame:
    """Return the latest correction per page and hour, falling back to the sum of the feed rows."""
    correction = F.struct(
        "issued_at", "correction_id", "withdrawn", "page_hits", "page_size"
    )
    latest = F.max(F.when(F.col("correction_id").isNotNull(), correction))
    measures = (
        F.when(latest.isNull(), F.sum(name)).otherwise(latest[name]).alias(name)
        for name in ("page_hits", "page_size")
    )
    return rows.groupBy("log_day", *PAGE_HOUR_KEY).agg(
        *measures,
        latest["correction_id"].alias("correction_id"),
        latest["issued_at"].alias("issued_at"),
        F.coalesce(latest["withdrawn"], F.lit(False)).alias("withdrawn"),
    )
