"""Publish marts to the catalog. Each new version atomically replaces the previous one."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import total, to_report_decimal
from ridedesk.operators.frames import alias_columns, union_labelled
from ridedesk.plans.marts import layouts
from ridedesk.runtime.session import run_concurrently
from ridedesk.sources.catalog import ANALYTICS_SCHEMA, register_view, publish
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

PREVIEW_ROWS = 2


def mart_ticket_performance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    schema: str = ANALYTICS_SCHEMA,
) -> DataFrame:
    """Publish the ticket mart: trip attributes, flags, durations, costs and CSAT per ticket."""
    mart = layouts.build_ticket_mart(open_tables(spark, source))
    return publish(TableStore.open(spark, output), layouts.TICKET_MART, mart, schema)


def mart_trip_support_performance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    schema: str = ANALYTICS_SCHEMA,
) -> DataFrame:
    """Publish the trip mart: ticket counts, durations, costs and CSAT per trip."""
    tables = open_tables(spark, source)
    mart = layouts.build_trip_mart(
        tables.trips, layouts.with_outcomes(tables.support_tickets, tables)
    )
    return publish(TableStore.open(spark, output), layouts.TRIP_MART, mart, schema)


def mart_experiment_performance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    schema: str = ANALYTICS_SCHEMA,
) -> DataFrame:
    """Publish the experiment mart: ticket attributes and outcomes per assignment."""
    mart = layouts.build_experiment_mart_from_raw(open_tables(spark, source))
    return publish(
        TableStore.open(spark, output), layouts.EXPERIMENT_MART, mart, schema
    )


def publish_analytics_marts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    schema: str = ANALYTICS_SCHEMA,
) -> DataFrame:
    """Publish all three marts, show a preview of the ticket mart and return the control totals."""
    marts = publish_marts(
        open_tables(spark, source), TableStore.open(spark, output), schema
    )
    marts[layouts.TICKET_MART].show(PREVIEW_ROWS)
    return control_totals(marts)


def publish_marts(
    tables: Tables, store: TableStore, schema: str, tickets: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Publish the ticket mart, then its two downstream marts, and read each back by name.

    Pass a prebuilt ticket mart as ``tickets`` to avoid rebuilding it from ``tables``.
    """
    tickets = layouts.build_ticket_mart(tables) if tickets is None else tickets
    tickets = publish(store, layouts.TICKET_MART, tickets, schema)
    downstream_marts = {
        layouts.TRIP_MART: layouts.build_trip_mart(tables.trips, tickets),
        layouts.EXPERIMENT_MART: layouts.build_experiment_mart(
            tables.experiment_assignments, tickets
        ),
    }
    published = run_concurrently(
        store.spark,
        lambda name: publish(store, name, downstream_marts[name], schema),
        downstream_marts,
    )
    return {layouts.TICKET_MART: tickets, **published}


def attach_marts(
    spark: SparkSession, marts: Output, schema: str = ANALYTICS_SCHEMA
) -> dict[str, DataFrame]:
    """Register marts written by an earlier session as views in the current session."""
    store = TableStore.open(spark, marts)
    mart_names = (layouts.TICKET_MART, layouts.TRIP_MART, layouts.EXPERIMENT_MART)
    views = {
        name: register_view(store, name, schema)
        for name in mart_names
        if store.versions(name)
    }
    if not views:
        raise FileNotFoundError(f"{store.root} holds no mart")
    return views


def read_or_build_mart(
    spark: SparkSession, marts: Output, name: str, builder: Callable[[], DataFrame]
) -> DataFrame:
    """Read a published mart from ``marts``, or build it in a new directory if ``marts`` is None.

    Published marts and catalog entries are never modified.
    """
    store = TableStore.open(spark, marts)
    return store.write(name, builder()) if marts is None else store.read(name)


def control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, column count and total cost for cross-mart reconciliation."""
    totals = {
        name: mart.agg(
            *alias_columns(
                row_count=F.count("*"),
                column_count=F.lit(len(mart.columns)),
                total_support_cost=to_report_decimal(total("total_support_cost")),
            )
        )
        for name, mart in marts.items()
    }
    return union_labelled(totals, "mart_name")
