"""A day-partitioned, merge-on-read table whose write cost scales with batch size, not table size.

Each batch is merged by key and written once, as a delta in its own folder. Reads merge the deltas
of each day, and compaction persists the merged result. Data files are immutable: each table version
is a manifest of the deltas per day, committed by creating an empty marker file.
"""

import json
from collections.abc import Callable, Collection
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.sources.folders import Folder, WorkFolder
from pagetide.sources.tables import create_empty_df

MergeFn = Callable[[DataFrame], DataFrame]
# Maps each ISO date to the names of the deltas that contain its rows.
Manifest = dict[str, list[str]]

_DAY_PARTITION_PREFIX = "day="


class DeltaTable:
    """A merge-on-read table partitioned by a non-null `log_day`. Supports one writer at a time.

    `merge_fn` reduces the rows of each key to one row. It must never merge across days, and must
    give the same result regardless of how its input was partially merged before.

    Compaction deletes replaced deltas only if this instance wrote them. Deltas from earlier runs
    are left in place, and `superseded` lists them for external cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFn,
        max_deltas: int = 8,
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self._fold = merge_fn
        self._max_deltas = max_deltas
        self._versions = self.folder / "_versions"
        self._own: dict[str, WorkFolder] = {}

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._manifest()))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Days with a single delta need no shuffle."""
        manifest = self._manifest(days)
        compacted = {
            day: deltas for day, deltas in manifest.items() if len(deltas) == 1
        }
        uncompacted = {
            day: deltas for day, deltas in manifest.items() if len(deltas) > 1
        }
        return self._rows(compacted).unionByName(self._folded(self._rows(uncompacted)))

    def add(
        self, df: DataFrame, batch_id: str | None = None, replace_days: bool = False
    ) -> None:
        """Append `df` as a new delta, unless `batch_id` was already committed.

        The append does not rewrite existing rows. With `replace_days`, `df` overwrites the days it
        contains. Any day that then exceeds `max_deltas` has its similarly sized deltas compacted.
        """
        label = "" if batch_id is None else "batch-" + quote(batch_id, safe="")
        if label and any(
            name.split(",")[2] == label for name in self._versions.names()
        ):
            return
        self._commit(df, {}, label, replace_days)
        to_compact = {
            day: candidates
            for day, deltas in self._manifest().items()
            if len(deltas) > self._max_deltas
            and (candidates := self._of_like_size(day, deltas))
        }
        if to_compact:
            self._commit(self._rows(to_compact), to_compact)

    def compact(self) -> None:
        """Compact each day into a single delta."""
        uncompacted = {
            day: deltas for day, deltas in self._manifest().items() if len(deltas) > 1
        }
        if uncompacted:
            self._commit(self._rows(uncompacted), uncompacted)

    def rewrite(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically replace the rows of `days` with the result of applying `transform` to them."""
        if days:
            self._commit(transform(self.read(days)), self._manifest(days))

    def superseded(self) -> list[str]:
        """Return the paths the current version does not reference: replaced or uncommitted data."""
        manifest = self._manifest()
        return [
            self._part(delta, day).path
            for delta in sorted(self.folder.names())
            if delta.startswith("delta.")
            for day in self._days_in(delta)
            if delta not in manifest.get(day, ())
        ]

    def _manifest(self, days: Collection[date] | None = None) -> Manifest:
        versions = self._versions.names()
        if not versions:
            if any(name.startswith("log_day=") for name in self.folder.names()):
                raise FileExistsError(
                    f"{self.folder.path} holds a plain partitioned table"
                )
            return {}
        metadata = json.loads(
            (self.folder / max(versions).split(",")[1] / "_manifest").read_text()
        )
        if metadata["schema"] != self.schema:
            raise ValueError(
                f"{self.folder.path} is another kind of table: {metadata['schema']}"
            )
        manifest = metadata["days"]
        requested_days = manifest if days is None else map(str, days)
        return {day: manifest[day] for day in requested_days if day in manifest}

    def _commit(
        self,
        df: DataFrame,
        replaced: Manifest,
        label: str = "",
        replace_days: bool = False,
    ) -> None:
        """Write `df` as a delta and commit a version in which it supersedes `replaced`."""
        manifest = self._manifest()
        new_delta = WorkFolder(self.folder, "delta")
        self._own[new_delta.name] = new_delta
        delta_df = (
            self._folded(df)
            .withColumn("day", F.col("log_day"))
            .hint("rebalance", "day")
        )
        delta_df.write.partitionBy("day").parquet(new_delta.folder.path)

        written_days = self._days_in(new_delta.name)
        if replace_days:
            replaced = {day: manifest.get(day, []) for day in written_days}
        for day in {*written_days, *replaced}:
            retained = [
                name
                for name in manifest.pop(day, ())
                if name not in replaced.get(day, ())
            ]
            if deltas := retained + [new_delta.name] * (day in written_days):
                manifest[day] = deltas
        metadata = {"schema": self.schema, "days": manifest}
        (new_delta.folder / "_manifest").write_text(
            json.dumps(metadata, sort_keys=True)
        )
        self._versions.mark(
            f"{len(self._versions.names()):012},{new_delta.name},{label}"
        )

        for day, deltas in replaced.items():
            for name in self._own.keys() & deltas:
                self._own[name].remove(_DAY_PARTITION_PREFIX + day)

    def _of_like_size(self, day: str, deltas: list[str]) -> list[str]:
        """Select similarly sized deltas for size-tiered compaction.

        To limit write amplification, repeatedly exclude the largest delta while it is larger than
        the rest combined.
        """
        sizes = sorted((self._part(delta, day).size(), delta) for delta in deltas)
        while sizes and 2 * sizes[-1][0] > sum(size for size, _ in sizes):
            sizes.pop()
        return [delta for _, delta in sizes]

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._fold(df).to(StructType.fromDDL(self.schema))

    def _rows(self, manifest: Manifest) -> DataFrame:
        paths = [
            self._part(delta, day).path
            for day, deltas in manifest.items()
            for delta in deltas
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _part(self, delta: str, day: str) -> Folder:
        return self.folder / delta / (_DAY_PARTITION_PREFIX + day)

    def _days_in(self, delta: str) -> list[str]:
        names = (self.folder / delta).names()
        return sorted(
            name.removeprefix(_DAY_PARTITION_PREFIX)
            for name in names
            if name.startswith(_DAY_PARTITION_PREFIX)
        )
