"""Skew-resistant joins between a large fact table and a per-key lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from pagetide.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.pagetide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_FIELD = 16


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a single join may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key and precomputed size statistics.

    Knowing the size before the join is planned allows a small table to be broadcast without
    first shuffling the large side, and a large table to be joined without a skewed partition.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    row_count: int
    total_bytes: int
    widest_row_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize `df`, which must be unique on `keys`, and compute its size statistics."""
        return cls.of_stored(materialize(df), keys)

    @classmethod
    def of_stored(cls, stored_df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Like `of`, but skip materialization for a DataFrame read directly from storage."""
        row_bytes = _estimate_row_bytes(stored_df)
        row_count, total_bytes, max_row_bytes = stored_df.agg(
            F.count("*"), F.sum(row_bytes), F.max(row_bytes)
        ).first()
        return cls(
            stored_df, tuple(keys), row_count, total_bytes or 0, max_row_bytes or 0
        )

    def renamed(self, **aliases: str) -> LookupTable:
        """Return a copy with renamed columns, so the table can be joined on different columns."""
        keys = tuple(aliases.get(key, key) for key in self.keys)
        renamed_df = self.rows.toDF(
            *(aliases.get(name, name) for name in self.rows.columns)
        )
        return replace(self, rows=renamed_df, keys=keys)

    @property
    def is_small(self) -> bool:
        """Whether the whole table is within the broadcast budget."""
        return self.total_bytes <= self._budget()

    def attach(
        self, facts_df: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join `facts_df` to this table using null-safe equality.

        A small table is broadcast in full. For a larger one, only the rows for hot keys in
        `facts_df` are broadcast, and the remaining unskewed keys use a sort-merge join. That scans
        `facts_df` three times, so it should be materialized or cheap to recompute.
        """
        if self.is_small:
            return null_safe_join(facts_df, F.broadcast(self.rows), self.keys, how)

        hot_keys_df = _find_hot_keys(
            facts_df, self.keys, max(self._budget() // self.widest_row_bytes, 1)
        )
        hot_lookup_df = F.broadcast(
            materialize(null_safe_join(hot_keys_df, self.rows, self.keys, how))
        )
        cold_facts_df = null_safe_join(facts_df, hot_lookup_df, self.keys, "left_anti")
        cold_joined_df = null_safe_join(
            cold_facts_df, self.rows.hint("merge"), self.keys, how
        )
        return null_safe_join(facts_df, hot_lookup_df, self.keys).unionByName(
            cold_joined_df
        )

    def _budget(self) -> int:
        return get_broadcast_budget(self.rows.sparkSession)


def _find_hot_keys(
    facts_df: DataFrame, keys: Sequence[str], max_keys: int
) -> DataFrame:
    """Return the keys with over 1/`max_keys` of the rows each; fewer than `max_keys` can qualify."""
    counts_df = materialize(facts_df.groupBy(*keys).agg(F.count("*").alias("_facts")))
    threshold = counts_df.agg(F.sum("_facts") / max_keys).scalar()
    return counts_df.filter(F.col("_facts") > threshold).drop("_facts")


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return row_bytes
