"""Builders for the three marts, at ticket, trip and experiment assignment grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import flag, coalesce_zero, to_report_decimal
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Tables

TICKET_MART = "mart_ticket_performance"
TRIP_MART = "mart_trip_support_performance"
EXPERIMENT_MART = "mart_experiment_performance"

_TRIP_CONTEXT = ("city", "ride_type", "trip_status", "fare_amount", "distance_km")
_COSTS = ("agent_labor_cost", "refund_cost", "appeasement_cost", "total_support_cost")
_MEASURES = (
    "resolution_minutes",
    "total_handling_minutes",
    *_COSTS,
    "csat_score",
    "csat_satisfied",
    "missing_trip_flag",
    "invalid_resolution_time_flag",
)


def with_outcomes(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add the ticket mart's flag, duration, cost and CSAT columns without joining to trips."""
    tickets = facts.with_csat(
        facts.with_repeats(facts.with_costs(tickets, tables), tables), tables
    )
    return tickets.withColumns(
        {
            "is_repeat_ticket": flag(~terms.is_primary()),
            "resolution_minutes": terms.resolution_minutes(),
            "total_handling_minutes": to_report_decimal("total_handling_minutes"),
            **facts.itemized_costs(),
            "missing_trip_flag": flag(F.col("trip_id").isNull()),
            "invalid_resolution_time_flag": flag(terms.resolved_before_opened()),
        }
    )


def build_ticket_mart(tables: Tables, tickets: DataFrame | None = None) -> DataFrame:
    """Build one row per ticket with its trip attributes, flags, durations, costs and CSAT.

    ``tickets`` limits the rows to build; repeat contacts are still looked up across all tickets.
    """
    tickets = tables.support_tickets if tickets is None else tickets
    return with_outcomes(
        facts.with_trip(tickets, tables, *_TRIP_CONTEXT), tables
    ).select(
        "ticket_id",
        "trip_id",
        "rider_id",
        "parent_ticket_id",
        "issue_type",
        "channel",
        "status",
        "initial_agent_id",
        "opened_at",
        "resolved_at",
        "priority",
        *_TRIP_CONTEXT,
        "is_repeat_ticket",
        "had_repeat_contact",
        "was_escalated",
        *_MEASURES,
    )


def assigned_tickets(tables: Tables) -> DataFrame:
    """Return tickets with an experiment assignment, so downstream joins skip unassigned ones."""
    assigned_ids = tables.experiment_assignments.select("ticket_id").distinct()
    return tables.support_tickets.join(assigned_ids, "ticket_id")


def build_experiment_mart_from_raw(tables: Tables) -> DataFrame:
    """Build the experiment mart from raw tables, for jobs that don't need the ticket mart."""
    tickets = with_outcomes(assigned_tickets(tables), tables)
    enriched_tickets = facts.with_trip(tickets, tables, "city", "ride_type")
    return build_experiment_mart(tables.experiment_assignments, enriched_tickets)


def build_trip_mart(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ticket aggregates to every trip. ``tickets`` needs the :func:`with_outcomes` columns."""
    aggregates = {
        "had_support_contact": F.lit(1),
        "support_ticket_count": F.count("*"),
        "primary_ticket_count": F.count_if(terms.is_primary()),
        "repeat_ticket_count": F.sum("is_repeat_ticket"),
        "had_repeat_contact": F.max("had_repeat_contact"),
        "escalated_ticket_count": F.sum("was_escalated"),
        "had_escalation": F.max("was_escalated"),
        "total_handling_minutes": to_report_decimal(F.sum("total_handling_minutes")),
        "avg_resolution_minutes": F.avg("resolution_minutes"),
        **{cost_col: to_report_decimal(F.sum(cost_col)) for cost_col in _COSTS},
        "survey_response_count": F.count("csat_score"),
        "satisfied_response_count": F.sum("csat_satisfied"),
        "avg_csat_score": F.round(F.avg("csat_score")).cast("int"),
    }
    zero_filled_cols = {
        name: coalesce_zero(name) for name in aggregates if not name.startswith("avg_")
    }
    per_trip = tickets.groupBy("trip_id").agg(*alias_columns(**aggregates))
    return trips.join(per_trip, "trip_id", "left").withColumns(zero_filled_cols)


def build_experiment_mart(assignments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join assignments to ticket attributes and outcomes, dropping unmatched assignments."""
    return lookup_join(assignments, tickets, "ticket_id", "inner").select(
        "assignment_id",
        "ticket_id",
        "experiment_name",
        "experiment_group",
        "assigned_at",
        "trip_id",
        "rider_id",
        "city",
        "ride_type",
        "issue_type",
        "channel",
        "priority",
        "was_escalated",
        "had_repeat_contact",
        *_MEASURES,
    )
