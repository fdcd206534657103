"""Merge-on-read upserts on plain Parquet that write only the changed rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridedesk.operators.dedup import last_per_key
from ridedesk.operators.frames import union_all
from ridedesk.sources.store import TableStore


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    When a level exceeds ``max_change_sets``, its change sets are compacted into one at the next
    level to keep reads cheap. The snapshot is rewritten only once the changes reach
    ``snapshot_share`` of its row count, so write amplification stays low as history grows.
    Keys are compared with null-safe equality. An instance must be its table's only writer.
    """

    store: TableStore
    name: str
    schema: StructType
    keys: Sequence[str]
    max_change_sets: int = 16
    snapshot_share: float = 0.5

    @classmethod
    def open(
        cls,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        initial: Callable[[], DataFrame],
    ) -> "KeyedTable":
        """Open the named table, initializing it from ``initial()`` if it does not exist."""
        initial_store = store.at(0)
        snapshot_table = f"{name}/snapshots"
        if not initial_store.has_committed(snapshot_table):
            return cls(
                store, name, initial_store.write(snapshot_table, initial()).schema, keys
            )
        return cls(store, name, initial_store.read(snapshot_table).schema, keys)

    def read(self) -> DataFrame:
        """Return the latest snapshot with all active change sets applied."""
        snapshot, levels = self._live
        base_df = self._scan(*snapshot.values())
        change_sets = {
            version: path for level in levels for version, path in level.items()
        }
        return (
            self._overlay(base_df, self._newest(change_sets))
            if change_sets
            else base_df
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert rows, which must be unique by key, and return whether the write was applied.

        Streaming jobs pass the batch ID as ``version``; already committed batches are skipped.
        """
        snapshot, levels = self._live
        latest_version = max(chain(snapshot, *levels), default=-1)
        if version is not None and version <= latest_version:
            return False
        store = self.store.at(latest_version + 1 if version is None else version)

        def commit(name: str, output_df: DataFrame) -> dict[int, str]:
            return {store.pinned_version: store.commit(name, output_df.write.parquet)}

        if not snapshot:
            snapshot |= commit(self._snapshots, df.select(self.schema.names))
            return True
        levels[0] |= commit(self._changes(0), df.select(self.schema.names))
        for level_index, level in enumerate(levels):
            if len(level) <= self.max_change_sets:
                break
            changes_df = self._scan(
                *(path for change_sets in levels for path in change_sets.values())
            )
            if (
                changes_df.count()
                >= self.snapshot_share * self._scan(*snapshot.values()).count()
            ):
                self._live[:] = commit(self._snapshots, self.read()), [{}]
                break
            if level is levels[-1]:
                levels.append({})
            levels[level_index + 1] |= commit(
                self._changes(level_index + 1), self._newest(level)
            )
            level.clear()
        return True

    @property
    def _snapshots(self) -> str:
        return f"{self.name}/snapshots"

    def _changes(self, level: int) -> str:
        return f"{self.name}/changes" + (f"-{level}" if level else "")

    @cached_property
    def _live(self) -> list:
        """The latest snapshot and, per level, the change sets not yet superseded by compaction.

        Directories are listed only once; :meth:`upsert` then keeps the cached value up to date.
        """
        snapshot = dict(list(self.store.versions(self._snapshots).items())[-1:])
        stored_levels = (self.store.versions(self._changes(level)) for level in count())
        compacted_version, levels = max(snapshot, default=-1), []
        for level in reversed(list(takewhile(bool, stored_levels))):
            levels.insert(
                0, {v: path for v, path in level.items() if v > compacted_version}
            )
            compacted_version = max(compacted_version, *level)
        return [snapshot, levels or [{}]]

    def _newest(self, change_sets: Mapping[int, str]) -> DataFrame:
        if len(change_sets) == 1:
            return self._scan(*change_sets.values())
        changes_df = union_all(
            self._scan(path).withColumn("_version", F.lit(version))
            for version, path in change_sets.items()
        )
        return last_per_key(changes_df, self.keys, ["_version"]).drop("_version")

    def _scan(self, *paths: str) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        unchanged_df = base_df.alias("old").join(
            changes_df.alias("new"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(changes_df)
