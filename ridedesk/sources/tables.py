"""Job input tables, backed by a Parquet directory or arbitrary DataFrames."""

import os
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ridedesk.sources.schemas import SCHEMAS, TABLE_SCHEMAS
from ridedesk.sources.store import TableStore


class Tables:
    """Lazy table access via ``tables.trips`` or ``tables["trips"]``. Only used ones must exist."""

    def __init__(
        self,
        read_fn: Callable[[str], DataFrame],
        derived: Mapping[Callable, DataFrame] | None = None,
    ):
        self._read = cache(read_fn)
        self._derived = derived or {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"the data model has no table {name!r}")
        return self[name]

    def business_tables(self) -> dict[str, DataFrame]:
        """Return the eight business tables, keyed by name."""
        return {name: self[name] for name in TABLE_SCHEMAS}

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new ``Tables`` with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def derive(self, build_fn: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Return ``build_fn(self)``, or its precomputed result if supplied via :meth:`reusing`."""
        return self._derived[build_fn] if build_fn in self._derived else build_fn(self)

    def reusing(self, derived: Mapping[Callable, DataFrame]) -> "Tables":
        """Return a copy with precomputed derived tables, so that each job need not rebuild them."""
        return Tables(self._read, {**self._derived, **derived})


Source = str | os.PathLike | Mapping[str, DataFrame] | TableStore | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a directory of ``<table>.parquet`` datasets, a mapping of DataFrames, or a store.

    Each table is conformed to its declared schema, including column order.
    """
    if isinstance(source, Tables):
        return source

    def read_table(name: str) -> DataFrame:
        if isinstance(source, Mapping):
            return source[name].to(SCHEMAS[name])
        reader = spark.read.schema(SCHEMAS[name])
        if isinstance(source, TableStore):
            return reader.parquet(source.location(name))
        return reader.parquet(f"{source}/{name}.parquet")

    return Tables(read_table)
