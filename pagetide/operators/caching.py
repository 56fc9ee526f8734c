"""Scoped caching for DataFrames that are reused across several actions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor memory and disk for the duration of a `with` block.

    Lineage is preserved, so partitions on a lost executor are recomputed. A DataFrame that the
    caller already cached is not unpersisted on exit.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
