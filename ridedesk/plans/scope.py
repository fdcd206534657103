"""Filters that restrict an analysis to a reporting period, eligible trips or one experiment."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.times import midnight
from ridedesk.operators.joins import filter_by_keys
from ridedesk.plans import facts
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.tables import Tables


def is_eligible_trip(
    first_day: date | None, last_day: date | None, trip_statuses: Sequence[str]
) -> Column:
    """Build a trip predicate from optional, inclusive request date bounds and optional statuses."""
    condition = (
        F.col("trip_status").isin(*trip_statuses) if trip_statuses else F.lit(True)
    )
    if first_day:
        condition &= F.col("requested_at") >= midnight(first_day)
    if last_day:
        condition &= F.col("requested_at") < midnight(last_day + timedelta(days=1))
    return condition


def filter_to_period(
    tables: Tables,
    first_day: date | None = None,
    last_day: date | None = None,
    trip_statuses: Sequence[str] = (),
) -> Tables:
    """Filter to eligible trips, their tickets (regardless of open date) and the tickets' feedback.

    Repeat tickets are still derived from the unfiltered tables. If no filter is given, the input
    is returned unchanged, including tickets with no matching trip.
    """
    if not (first_day or last_day or trip_statuses):
        return tables
    trips = tables.trips.where(is_eligible_trip(first_day, last_day, trip_statuses))
    tickets = materialize(
        filter_by_keys(tables.support_tickets, trips.select("trip_id"))
    )

    def read_table(name: str) -> DataFrame:
        if name == "customer_feedback":
            return filter_by_keys(tables[name], tickets.select("ticket_id"))
        return (
            trips
            if name == "trips"
            else tickets if name == "support_tickets" else tables[name]
        )

    return Tables(read_table).reusing(
        {facts.repeat_tickets: tables.derive(facts.repeat_tickets)}
    )


def filter_to_experiment(
    tables: Tables, experiment: str | None = None, eligible_only: bool = False
) -> Tables:
    """Filter assignments by experiment name, eligibility flag or both. Keeps all by default."""
    if experiment is None and not eligible_only:
        return tables
    condition = F.col("eligibility_flag") if eligible_only else F.lit(True)
    if experiment is not None:
        condition &= F.col("experiment_name") == experiment
    return tables.replacing(
        experiment_assignments=tables.experiment_assignments.where(condition)
    )
