"""Row-level listings of data quality violations, with the context needed to fix them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import is_true
from ridedesk.functions.times import minutes_between
from ridedesk.operators.checks import list_violations
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import lookup_join
from ridedesk.plans.quality import rules
from ridedesk.sources.schemas import TRIP_TIMES
from ridedesk.sources.tables import Source, open_tables


def duplicate_adjustment_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate adjustment IDs; ``versions`` is 1 when all rows for an ID are identical."""
    adjustments = open_tables(spark, source).financial_adjustments
    versions = adjustments.groupBy(*adjustments.columns).agg(
        F.count("*").alias("copies")
    )
    return (
        versions.groupBy("adjustment_id")
        .agg(
            *alias_columns(
                duplicate_num=F.sum("copies"),
                versions=F.count("*"),
                first_created_at=F.min("created_at"),
                last_created_at=F.max("created_at"),
            )
        )
        .where(F.col("duplicate_num") > 1)
    )


def faulty_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ticket and violation: invalid trip, parent, initial agent or timestamps."""
    tables = open_tables(spark, source)
    tickets = enriched = tables.support_tickets
    for column, parent_df, match_flag in (
        ("trip_id", tables.trips, "trip_known"),
        ("parent_ticket_id", tickets, "parent_known"),
        ("initial_agent_id", tables.agents, "agent_known"),
    ):
        lookup_df = rules.prepare_lookup_table(parent_df, column, match_flag)
        enriched = lookup_join(
            enriched, lookup_df, column, keys_like=tickets, row_id="ticket_id"
        )
    ticket_rules = rules.ticket_rules() | {
        "missing_trip": F.col("trip_id").isNull(),
        "unknown_trip": F.col("trip_id").isNotNull() & F.col("trip_known").isNull(),
        "unknown_parent": F.col("parent_ticket_id").isNotNull()
        & F.col("parent_known").isNull(),
        "invalid_initial_agent": F.col("agent_known").isNull(),
    }
    return list_violations(enriched, ticket_rules, "rule").select(
        "ticket_id",
        "rule",
        "trip_id",
        "rider_id",
        "parent_ticket_id",
        "issue_type",
        "opened_at",
        "resolved_at",
        minutes_between("opened_at", "resolved_at").alias("resolution_minutes"),
    )


def orphan_support_events(spark: SparkSession, source: Source) -> DataFrame:
    """List support events whose ``ticket_id`` is null or has no matching ticket."""
    tables = open_tables(spark, source)
    columns = ["event_id", "ticket_id", "event_time", "event_type", "agent_id"]
    tickets = tables.support_tickets.select("ticket_id")
    return lookup_join(tables.support_events, tickets, "ticket_id", "left_anti").select(
        columns
    )


def inconsistent_trips(spark: SparkSession, source: Source) -> DataFrame:
    """List trips whose timestamps conflict with their status or each other, one row per violation."""
    violations = list_violations(
        open_tables(spark, source).trips, rules.trip_rules(), "rule"
    )
    return violations.select("trip_id", "rule", "trip_status", *TRIP_TIMES)


def suspect_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """List raw adjustments that are non-positive, exceed the fare or have an invalid foreign key."""
    tables = open_tables(spark, source)
    enriched = lookup_join(
        rules.adjustments_with_fare(tables),
        rules.prepare_lookup_table(tables.support_tickets, "ticket_id", "ticket_known"),
        "ticket_id",
        keys_like=tables.financial_adjustments,
        row_id="adjustment_id",
    )
    adjustment_rules = rules.adjustment_rules() | {
        "invalid_ticket": F.col("ticket_known").isNull(),
        "invalid_trip": F.col("trip_known").isNull(),
    }
    return enriched.select(
        "adjustment_id",
        "ticket_id",
        "trip_id",
        "adjustment_type",
        "amount",
        "created_at",
        "fare_amount",
        *(
            is_true(condition).alias(name)
            for name, condition in adjustment_rules.items()
        ),
    ).where(F.greatest(*adjustment_rules))


def assignment_eligibility_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List assignments that violate the experiment's rules or can't be confirmed as AV cases."""
    assignments = rules.assignments_with_context(open_tables(spark, source))
    return list_violations(assignments, rules.assignment_rules(), "finding").select(
        "assignment_id", "finding", "ticket_id", "trip_id", "ride_type", "issue_type"
    )
