"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ridedesk.runtime.filesystem import TemporaryFolder

_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    if (
        configured := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return configured
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ridedesk-"))
    return context.getCheckpointDir()


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, keeping it until the application exits.

    The result is stored as Parquet, so later scans benefit from column and partition pruning and
    joins are planned with accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    rows.write.parquet(
        f"{temp_dir.path}/rows", partitionBy=partition_by, compression=compression
    )
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    _materialized_folders[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def materialize_measuring(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Run :func:`materialize` and compute one aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
