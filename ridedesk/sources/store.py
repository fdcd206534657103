"""Store job outputs as immutable, versioned Parquet directories with atomic commits.

Tables are written to ``<root>/<table>/<version>/<attempt>/``. A version is visible only once its
commit marker exists, so a partial write is ignored and the previous version remains current.
Superseded versions are kept for existing readers; cleanup is left to the storage retention policy.
"""

import logging
import os
from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridedesk.runtime.filesystem import paths_below, touch
from ridedesk.runtime.scratch import shared_folder
from ridedesk.runtime.session import run_concurrently

COMMIT_MARKER = "_COMMITTED"
SCRATCH_OUTPUT_PREFIX = "unnamed-output-"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableStore:
    """Versioned tables under a root directory. Each table should have one writer at a time."""

    spark: SparkSession
    root: str
    pinned_version: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: "Output") -> "TableStore":
        """Open the store at ``root``, or a new one in shared scratch storage if it is None."""
        if isinstance(root, TableStore):
            return root
        if root is None:
            root = f"{shared_folder(spark)}/{SCRATCH_OUTPUT_PREFIX}{uuid4().hex}"
            _log.info("no output folder given, writing to %s", root)
        return cls(spark, str(root))

    def within(self, folder: str) -> "TableStore":
        """Return a store rooted at a subdirectory of this one."""
        return replace(self, root=f"{self.root}/{folder}")

    def at(self, version: int) -> "TableStore":
        """Return a copy of this store pinned to a version, such as a run or micro-batch ID.

        Writes are skipped for tables that already have that version, so retries are idempotent.
        """
        return replace(self, pinned_version=version)

    def versions(self, name: str) -> dict[int, str]:
        """Map a table's committed versions to their paths, oldest first. Does a full listing."""
        return self._committed(name, "[0-9]*")

    def has_committed(self, name: str) -> bool:
        """Return whether the pinned version of a table is already committed."""
        return self.pinned_version is not None and bool(self._visible(name))

    def location(self, name: str) -> str:
        """Return the path of a table's pinned version, or of its latest version if unpinned."""
        versions = self._visible(name)
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no table {name!r}")
        return versions[max(versions)]

    def commit(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new path, commit it as a table version and return the path."""
        versions = self._visible(name)
        version = self.pinned_version
        if version is None:
            version = max(versions, default=0) + 1
        if version in versions:
            return versions[version]
        path = f"{self.root}/{name}/{version:08d}/{uuid4().hex[:12]}"
        write_fn(path)
        touch(self.spark, f"{path}/{COMMIT_MARKER}")
        return path

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a DataFrame as a new table version and read back the committed data."""
        return self.spark.read.schema(rows.schema).parquet(
            self.commit(name, rows.write.parquet)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's pinned version, or its latest version if unpinned."""
        return self.spark.read.parquet(self.location(name))

    def read_appended(
        self, name: str, schema: StructType | str, only: Container[int] | None = None
    ) -> DataFrame:
        """Read the union of an append-only table's versions, optionally limited to ``only``."""
        versions = self.versions(name).items()
        paths = [path for version, path in versions if only is None or version in only]
        return self.spark.read.schema(schema).parquet(*paths)

    def _visible(self, name: str) -> dict[int, str]:
        """List all versions, or just the pinned one so micro-batches avoid a full listing."""
        if self.pinned_version is None:
            return self.versions(name)
        return self._committed(name, f"{self.pinned_version:08d}")

    def _committed(self, name: str, versions: str) -> dict[int, str]:
        table_path = f"{self.root}/{name}"
        markers = paths_below(self.spark, table_path, f"{versions}/*/{COMMIT_MARKER}")
        commits = sorted(
            (int(v), v, attempt) for v, attempt, _ in (m.split("/") for m in markers)
        )
        return {
            number: f"{table_path}/{version}/{attempt}"
            for number, version, attempt in commits
        }


# A job's output location: a directory, an open store, or None for a new scratch directory.
Output = str | os.PathLike | TableStore | None
