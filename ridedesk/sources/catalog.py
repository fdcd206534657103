"""Publish stored tables as catalog views for SQL users."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ridedesk.runtime.filesystem import qualify_path
from ridedesk.sources.store import SCRATCH_OUTPUT_PREFIX, TableStore

ANALYTICS_SCHEMA = "analytics"

_log = logging.getLogger(__name__)


def publish(
    store: TableStore, name: str, df: DataFrame, schema: str = ANALYTICS_SCHEMA
) -> DataFrame:
    """Write a DataFrame, register it as the view ``<schema>.<name>`` and read it back.

    The view is updated only after the write commits, so readers never see a partial table.
    """
    store.commit(name, df.write.parquet)
    return register_view(store, name, schema)


def register_view(
    store: TableStore, name: str, schema: str = ANALYTICS_SCHEMA
) -> DataFrame:
    """Create or update the view ``<schema>.<name>`` over a committed table and return its rows.

    A view over an explicit output directory is never repointed to the scratch directory of a run
    without ``output``.
    """
    spark = store.spark
    path = qualify_path(spark, store.location(name))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION :folder",
        args={"folder": qualify_path(spark, f"{store.root}/{schema}.db")},
    )
    view = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
    query = f"SELECT * FROM parquet.{_quote_identifier(path)}"
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    elif (
        SCRATCH_OUTPUT_PREFIX not in path
        or SCRATCH_OUTPUT_PREFIX in _get_view_definition(spark, view)
    ):
        # CREATE OR REPLACE is not atomic: it drops the view before recreating it.
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        _log.warning(
            "%s.%s stays as it is; give an output folder to replace it", schema, name
        )
        return spark.sql(query)
    return read_published(spark, name, schema)


def read_published(
    spark: SparkSession, name: str, schema: str = ANALYTICS_SCHEMA
) -> DataFrame:
    """Read a published table by name."""
    return spark.table(f"{_quote_identifier(schema)}.{_quote_identifier(name)}")


def _get_view_definition(spark: SparkSession, view: str) -> str:
    return spark.sql(f"SHOW CREATE TABLE {view}").first()[0]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
