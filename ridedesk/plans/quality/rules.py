"""Data quality rules shared by the jobs that count and list violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.times import midnight
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.tables import Tables


def prepare_lookup_table(
    df: DataFrame, join_key: str, match_flag: str, *columns: str
) -> DataFrame:
    """Build a lookup table with its first column aliased to ``join_key``.

    After a left join, the ``match_flag`` column is null for unmatched rows.
    """
    return df.select(df[0].alias(join_key), F.lit(True).alias(match_flag), *columns)


def trip_rules() -> dict[str, Column]:
    """Return rules that flag timestamps inconsistent with the trip status or each other."""
    status = F.col("trip_status")
    requested_at = F.col("requested_at")
    started_at = F.col("started_at")
    completed_at = F.col("completed_at")
    cancelled_at = F.col("cancelled_at")
    is_completed = status == "completed"
    is_cancelled = status == "cancelled"
    missing_timestamps = started_at.isNull() | completed_at.isNull()
    return {
        "completed_state": is_completed
        & (missing_timestamps | cancelled_at.isNotNull()),
        "completed_order": is_completed
        & ((started_at < requested_at) | (completed_at < started_at)),
        "cancelled_state": is_cancelled
        & (cancelled_at.isNull() | completed_at.isNotNull()),
    }


def ticket_rules() -> dict[str, Column]:
    """Return row-level ticket rules that require no joins."""
    return {
        "resolved_before_opened": terms.resolved_before_opened(),
        "own_parent": F.col("parent_ticket_id") == F.col("ticket_id"),
    }


def feedback_rules() -> dict[str, Column]:
    """Return rules that flag out-of-range or null CSAT scores."""
    return {
        "score_off_scale": ~terms.has_valid_score(),
        "missing_score": F.col("csat_score").isNull(),
    }


def adjustments_with_fare(tables: Tables) -> DataFrame:
    """Add ``trip_known`` and the fare to raw adjustments, joining on their own ``trip_id``."""
    trips = prepare_lookup_table(tables.trips, "trip_id", "trip_known", "fare_amount")
    return lookup_join(tables.financial_adjustments, trips, "trip_id")


def adjustment_rules() -> dict[str, Column]:
    """Return rules that flag implausible amounts in the output of :func:`adjustments_with_fare`."""
    amount = F.col("amount")
    return {
        "not_positive": amount <= 0,
        "above_fare": terms.is_refund() & (amount > F.col("fare_amount")),
    }


def assignments_with_context(tables: Tables) -> DataFrame:
    """Enrich each assignment with eligibility columns from its ticket and that ticket's trip."""
    tickets = prepare_lookup_table(
        tables.support_tickets, "ticket_id", "ticket_known", "trip_id", "issue_type"
    )
    trips = prepare_lookup_table(tables.trips, "trip_id", "trip_known", "ride_type")
    # Materialize because ticket_id skew causes trip_id skew, visible only after the first join.
    with_ticket = materialize(
        lookup_join(tables.experiment_assignments, tickets, "ticket_id")
    )
    return lookup_join(with_ticket, trips, "trip_id", row_id="assignment_id")


def assignment_rules() -> dict[str, Column]:
    """Return experiment design rules to apply to the output of :func:`assignments_with_context`."""
    ticket_known = F.col("ticket_known")
    trip_known = F.col("trip_known")
    return {
        "invalid_ticket": ticket_known.isNull(),
        "before_launch": F.col("assigned_at") < midnight(domain.LAUNCH_DATE),
        "invalid_group": ~F.col("experiment_group").isin(*domain.ARMS),
        "ineligible_issue": ~F.col("issue_type").isin(*domain.EXPERIMENT_ISSUE_TYPES),
        "no_trip": ticket_known & trip_known.isNull(),
        "not_av": ~terms.is_av(),
        "ride_type_missing": trip_known & F.col("ride_type").isNull(),
    }
