"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable, null_safe_join
from pagetide.session import temporary_settings
from pagetide.workspace import store

# Composite key that distinguishes null or duplicate ids and avoids skew from duplicate texts.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the `names` that are not in `excluded`. Matching is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def save(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared directory and let Spark clean up the upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return store(df)


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialise `df` and hint a broadcast join if it fits the budget, else a sort-merge join."""
    table = LookupTable.of(df, ())
    return F.broadcast(table.rows) if table.is_small else table.rows.hint("merge")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected` on `DOCUMENT_KEY`, preserving all columns."""
    keyed_docs = documents.select(
        "doc_id", text_hash(), F.struct("*").alias("document")
    )
    rejected_keys = materialize_with_broadcast_hint(rejected.select(*DOCUMENT_KEY))
    return null_safe_join(keyed_docs, rejected_keys, DOCUMENT_KEY, "left_anti").select(
        "document.*"
    )


def sample_by_hash(df: DataFrame, hash_column: Column, limit: int) -> list[Row]:
    """Collect up to `limit` rows by hash. About twice that many leave the executors, at any scale."""
    fraction = min(2 * (limit + 50) / max(df.count(), 1), 1)
    candidates = df.filter(hash_column <= (2 * fraction - 1) * 2.0**63)
    return candidates.orderBy(hash_column).limit(limit).collect()


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add `before`, the total `weight` (or count) of all preceding rows, and the grand `total`.

    Rows are range-partitioned and materialised, so the global window sees one subtotal per partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = save(sorted_df.withColumns(position_columns))

    row_weight = F.col(weight) if weight else F.lit(1)
    subtotals = sorted_df.groupBy("_range").agg(
        F.sum(row_weight).alias("subtotal"), F.min("_place").alias("_first")
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        "_first",
        (F.sum("subtotal").over(running_window) - F.col("subtotal")).alias("_offset"),
        F.sum("subtotal").over(full_window).alias("total"),
    )
    if weight:
        local_sum = (
            F.sum(row_weight).over(Window.partitionBy("_range").orderBy("_place"))
            - row_weight
        )
    else:
        local_sum = F.col("_place") - F.col("_first")
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + local_sum).alias("before"), "total"
    )
