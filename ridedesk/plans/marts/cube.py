"""Ticket mart metrics aggregated by any combination of dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import ratio, to_report_decimal
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.plans.marts.layouts import TICKET_MART, build_ticket_mart
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, open_tables

DIMENSIONS = ("city", "ride_type", "issue_type", "channel", "priority", "was_escalated")


def support_metrics_cube(
    spark: SparkSession,
    source: Source,
    dimensions: Sequence[str] = DIMENSIONS,
    marts: Output = None,
) -> DataFrame:
    """Return ticket metrics for every combination of dimensions, including all subtotals.

    ``rolled_up`` is a bitmask of rolled-up dimensions, with the first dimension in the highest bit.
    Tickets are pre-aggregated at the finest grain, so the cube only expands the aggregated rows.
    If ``marts`` points to a directory of published marts, no raw tables are read.
    """
    if marts is None:
        tickets = build_ticket_mart(open_tables(spark, source))
    else:
        tickets = TableStore.open(spark, marts).read(TICKET_MART)
    base_cells = _aggregate_cells(tickets, dimensions)
    metrics = _metric_aggregates()
    return (
        base_cells.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *alias_columns(**metrics))
        .select("rolled_up", *dimensions, *metrics)
    )


def aggregate_metrics(tickets: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the cube's metrics for a single grouping set over the given ticket mart rows."""
    return (
        _aggregate_cells(tickets, dimensions)
        .groupBy(*dimensions)
        .agg(*alias_columns(**_metric_aggregates()))
    )


def _averaged_columns() -> dict[str, Column]:
    return {
        "escalation_rate": F.col("was_escalated"),
        "repeat_contact_rate": F.when(terms.is_primary(), F.col("had_repeat_contact")),
        "avg_resolution_minutes": F.col("resolution_minutes"),
        "csat_rate": F.col("csat_satisfied"),
    }


def _aggregate_cells(tickets: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    partial_aggregates = {
        name: F.struct(*alias_columns(sum=F.sum(column), n=F.count(column)))
        for name, column in _averaged_columns().items()
    }
    aggregates = alias_columns(
        tickets=F.count("*"), **partial_aggregates, cost=F.sum("total_support_cost")
    )
    return tickets.groupBy(*dimensions).agg(*aggregates)


def _metric_aggregates() -> dict[str, Column]:
    return {
        "support_tickets": F.sum("tickets"),
        **{
            name: ratio(F.sum(f"{name}.sum"), F.sum(f"{name}.n"))
            for name in _averaged_columns()
        },
        "total_support_cost": to_report_decimal(F.sum("cost")),
    }
