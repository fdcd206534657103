"""Support KPIs: contact rate, repeat contacts, escalations, resolution time and CSAT."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import (
    flag,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
)
from ridedesk.operators.frames import alias_columns, union_all
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts, rollups
from ridedesk.plans.scope import filter_to_period
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, open_tables


def support_kpi_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_day: date | None = None,
    last_day: date | None = None,
    trip_statuses: Sequence[str] = (),
) -> DataFrame:
    """Write the operations report and return its summary: contacts, repeats, escalations, CSAT.

    The report also includes performance by ride type, and resolution time and CSAT by issue type.
    The summary uses the strict repeat rate, over primary tickets with a valid resolution.
    """
    tables = filter_to_period(
        open_tables(spark, source), first_day, last_day, trip_statuses
    )
    store = TableStore.open(spark, output)
    tickets = tables.support_tickets.drop(
        "rider_id", "channel", "priority", "initial_agent_id"
    )
    tickets = facts.with_repeats(facts.with_escalation(tickets, tables), tables)
    tickets = materialize(
        facts.with_response_counts(tickets, tables)
        .withColumn("loose_repeat", flag(F.col("child_tickets") > 0))
        .drop("ticket_id")
    )
    breakdowns = store.write_all(
        {
            "support_performance_by_ride_type": _kpis_by_ride_type(
                tables.trips, tickets
            ),
            "resolution_and_csat_by_issue": _kpis_by_issue_type(tickets),
        }
    )

    contact_counts = breakdowns["support_performance_by_ride_type"].select(
        "trips", F.col("support_tickets").alias("support_contacts")
    )
    is_eligible = terms.is_primary() & terms.has_valid_resolution()
    outcome_counts = tickets.agg(
        *alias_columns(
            eligible=F.count_if(is_eligible),
            repeated=total("had_repeat_contact", where=is_eligible),
            tickets=F.count("*"),
            escalated=total("was_escalated"),
        )
    )
    response_counts = tables.customer_feedback.where(terms.has_valid_score()).agg(
        *alias_columns(answers=F.count("*"), satisfied=F.count_if(terms.is_satisfied()))
    )
    summary = union_all([contact_counts, outcome_counts, response_counts]).agg(
        *alias_columns(
            trips=total("trips"),
            support_contacts=total("support_contacts"),
            contacts_per_1000_trips=rounded_ratio(
                total("support_contacts"), total("trips"), 1000
            ),
            eligible_primary_tickets=total("eligible"),
            repeated_tickets=total("repeated"),
            repeat_contact_rate_pct=rounded_percent(
                total("repeated"), total("eligible")
            ),
            support_tickets=total("tickets"),
            escalated_tickets=total("escalated"),
            escalation_rate_pct=rounded_percent(total("escalated"), total("tickets")),
            valid_responses=total("answers"),
            satisfied_responses=total("satisfied"),
            csat_pct=rounded_percent(total("satisfied"), total("answers")),
        )
    )
    return store.write("support_kpis", summary)


def support_performance_by_ride_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compare ride types on contact rate, escalations, loose repeats and resolution time."""
    tables = open_tables(spark, source)
    tickets = facts.with_loose_repeat(
        facts.with_escalation(tables.support_tickets, tables), tables
    )
    return _kpis_by_ride_type(tables.trips, tickets)


def resolution_and_csat_by_issue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average resolution time and CSAT by issue type."""
    tables = open_tables(spark, source)
    return _kpis_by_issue_type(
        facts.with_response_counts(tables.support_tickets, tables)
    )


def first_contact_resolution(
    spark: SparkSession, source: Source, by: Sequence[str] = ("issue_type", "channel")
) -> DataFrame:
    """Compute the share of resolved primary tickets with no escalation or repeat contact."""
    tables = open_tables(spark, source)
    eligible = tables.support_tickets.where(terms.is_resolved_case())
    return (
        facts.with_repeats(facts.with_escalation(eligible, tables), tables)
        .groupBy(*by)
        .agg(
            *alias_columns(
                eligible_tickets=F.count("*"),
                first_contact_tickets=F.count_if(terms.is_first_contact_resolution()),
            )
        )
        .withColumn("fcr_pct", ratio("first_contact_tickets", "eligible_tickets", 100))
    )


def satisfaction_by_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate valid CSAT responses by ride type and feedback category.

    Responses with no matching ticket or trip are grouped under a null ride type.
    ``dissatisfied_share`` is the category's share of that ride type's non-satisfied responses.
    """
    tables = open_tables(spark, source)
    tickets = facts.with_trip(tables.support_tickets, tables, "ride_type")
    valid_responses = tables.customer_feedback.where(terms.has_valid_score())
    dissatisfied = F.col("responses") - F.col("satisfied")
    return (
        lookup_join(
            valid_responses, tickets.select("ticket_id", "ride_type"), "ticket_id"
        )
        .groupBy("ride_type", "feedback_category")
        .agg(
            *alias_columns(
                responses=F.count("*"),
                satisfied=F.count_if(terms.is_satisfied()),
                avg_csat_score=F.avg("csat_score"),
            )
        )
        .withColumns(
            {
                "csat_rate": ratio("satisfied", "responses"),
                "dissatisfied_share": ratio(
                    dissatisfied,
                    F.sum(dissatisfied).over(Window.partitionBy("ride_type")),
                ),
            }
        )
    )


def _kpis_by_ride_type(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    totals = rollups.totals_by_trip(
        trips, tickets, ["ride_type"], **rollups.difficulty_totals()
    )
    return totals.select(
        "ride_type",
        "trips",
        "support_tickets",
        rollups.contact_rate(),
        *rollups.difficulty_rates()
    )


def _kpis_by_issue_type(tickets: DataFrame) -> DataFrame:
    resolution_micros = F.when(F.col("status") == "resolved", terms.resolution_micros())
    return tickets.groupBy("issue_type").agg(
        *alias_columns(
            resolved_tickets=F.count(resolution_micros),
            avg_resolution_minutes=rollups.rounded_mean_minutes(resolution_micros),
            survey_responses=F.sum("valid_responses"),
            csat_pct=rounded_percent(
                F.sum("satisfied_responses"), F.sum("valid_responses")
            ),
        )
    )
