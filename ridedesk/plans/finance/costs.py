"""Support cost reports: cost per ticket, refund cost and cost per 1,000 trips."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import (
    cumulative_share,
    rounded_ratio,
    total,
    to_report_decimal,
)
from ridedesk.operators.distribution import summarize_tiers
from ridedesk.operators.frames import alias_columns, union_labelled
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts, rollups
from ridedesk.plans.scope import filter_to_period
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables


def support_cost_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
    trip_statuses: Sequence[str] = (),
) -> DataFrame:
    """Write the financial report and return support cost per 1,000 trips by ride type.

    The report also includes itemized ticket costs and the refund cost per ticket.
    """
    tables = filter_to_period(
        open_tables(spark, source), first_day, last_day, trip_statuses
    )
    ticket_costs = materialize(
        _tickets_with_costs(tables).drop("was_escalated", "total_handling_minutes")
    )
    aggregates = {"cost_60ths": F.sum("cost_60ths"), "refund": F.sum("refund_cost")}
    ride_type_totals = materialize(
        rollups.totals_by_trip(tables.trips, ticket_costs, ["ride_type"], **aggregates)
    )
    stored_tables = TableStore.open(spark, output).write_all(
        {
            "support_cost_by_ride_type": ride_type_totals.select(
                "ride_type", F.col("trips").alias("total_trips"), *rollups.cost_rates()
            ),
            "support_cost_per_ticket": _select_itemized_costs(ticket_costs),
            "refund_cost_per_ticket": _build_refund_report(
                tables.support_tickets,
                _get_refunds(tables, [domain.REFUND]),
                ride_type_totals.where(F.col("support_tickets") > 0),
            ),
        }
    )
    return stored_tables["support_cost_by_ride_type"]


def support_cost_per_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's agent labor, refund, appeasement credit and total costs."""
    return _select_itemized_costs(_tickets_with_costs(open_tables(spark, source)))


def labor_cost_per_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Return handling minutes and labor cost for each ticket handled by a known agent."""
    tables = open_tables(spark, source)
    return (
        facts.with_agent(tables.support_events, tables, "cost_per_hour", how="inner")
        .groupBy("ticket_id")
        .agg(
            *alias_columns(
                agent_minutes=to_report_decimal(total("handling_minutes")),
                agent_labor_cost=terms.to_rounded_dollars(total(terms.labor_60ths())),
            )
        )
        .join(tables.support_tickets.select("ticket_id"), "ticket_id")
    )


def refund_cost_per_ticket(
    spark: SparkSession, source: Source, types: Sequence[str] = (domain.REFUND,)
) -> DataFrame:
    """Return the average refund per ticket, overall and by ride type.

    The overall row includes refunds with no matching ticket. ``types`` lists the adjustment
    types to treat as refunds.
    """
    tables = open_tables(spark, source)
    refunds = _get_refunds(tables, types)
    refunds_per_ticket = refunds.groupBy("ticket_id").agg(
        F.sum("amount").alias("refund")
    )
    ride_type_totals = (
        facts.with_trip(tables.support_tickets, tables, "ride_type", how="inner")
        .join(refunds_per_ticket, "ticket_id", "left")
        .groupBy("ride_type")
        .agg(*alias_columns(support_tickets=F.count("*"), refund=total("refund")))
    )
    return _build_refund_report(tables.support_tickets, refunds, ride_type_totals)


def cost_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative share of support cost by percentile, most expensive tickets first."""
    ticket_costs = _tickets_with_costs(open_tables(spark, source))
    percentiles = summarize_tiers(
        ticket_costs.select(terms.to_rounded_dollars("cost_60ths").alias("cost")),
        "cost",
        tiers=100,
    )
    return percentiles.select(
        *alias_columns(
            cost_percentile=F.col("tier"),
            support_tickets=F.col("row_count"),
            min_cost=F.col("minimum"),
            max_cost=F.col("maximum"),
            total_cost=to_report_decimal("total"),
            cumulative_cost_share=cumulative_share("total", Window.orderBy("tier")),
        )
    )


def _tickets_with_costs(tables: Tables) -> DataFrame:
    return facts.with_costs(
        tables.support_tickets.select("ticket_id", "trip_id"), tables
    )


def _select_itemized_costs(ticket_costs: DataFrame) -> DataFrame:
    return ticket_costs.select(
        "ticket_id", "trip_id", *alias_columns(**facts.itemized_costs())
    )


def _get_refunds(tables: Tables, types: Sequence[str]) -> DataFrame:
    adjustments = tables.financial_adjustments
    deduplicated = facts.deduplicate_adjustments(
        adjustments, "ticket_id", "adjustment_type", "amount"
    )
    return deduplicated.where(F.col("adjustment_type").isin(*types))


def _build_refund_report(
    tickets: DataFrame, refunds: DataFrame, ride_type_totals: DataFrame
) -> DataFrame:
    refund_total = refunds.agg(total("amount")).scalar()
    overall = tickets.agg(F.count("*").alias("support_tickets")).withColumn(
        "refund", refund_total
    )
    return union_labelled(
        {"overall": overall, "ride_type": ride_type_totals}, "scope"
    ).select(
        "scope",
        "ride_type",
        "support_tickets",
        *alias_columns(
            total_refund_cost=to_report_decimal("refund"),
            refund_cost_per_ticket=rounded_ratio("refund", "support_tickets"),
        ),
    )
