"""Ticket aggregates by any trip dimension, and the standard rates derived from them.

Totals are additive, so tickets are pre-aggregated per trip. The resulting join is one-to-one,
keeps trips without tickets in the denominators and avoids a distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import rounded_percent, rounded_ratio, total
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms


def totals_by_trip(
    trips: DataFrame,
    tickets: DataFrame,
    group_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Compute ``trips``, ``contacted_trips``, ``support_tickets`` and ``aggregates`` per trip group.

    ``aggregates`` are counts and sums over tickets. Tickets without a matching trip are excluded.
    """
    aggregates = {"support_tickets": F.count("*"), **aggregates}
    per_trip = tickets.groupBy("trip_id").agg(*alias_columns(**aggregates))
    return (
        trips.join(per_trip, "trip_id", "left")
        .groupBy(*group_by)
        .agg(
            *alias_columns(
                trips=F.count("*"), contacted_trips=F.count("support_tickets")
            ),
            *(total(name).alias(name) for name in aggregates),
        )
    )


def sum_micros(micros: Column) -> Column:
    """Sum microsecond durations as decimals to avoid overflow."""
    return F.sum(micros.cast("decimal(20,0)"))


def rounded_mean_minutes(micros: Column, half_even: bool = False) -> Column:
    """Aggregate durations to their exact mean in minutes, rounded to two decimal places."""
    return rounded_ratio(
        sum_micros(micros), F.count(micros), terms.MINUTES_PER_MICRO, half_even
    )


def effort_totals() -> dict[str, Column]:
    """Return escalation and resolution time aggregates; requires a ``was_escalated`` column."""
    return {
        "escalated_tickets": F.sum("was_escalated"),
        "timed_tickets": F.count_if(terms.has_valid_resolution()),
        "resolution_micros": sum_micros(terms.resolution_micros()),
    }


def difficulty_totals() -> dict[str, Column]:
    """Return :func:`effort_totals` plus repeat contact aggregates; also requires ``loose_repeat``."""
    return effort_totals() | {
        "primary_tickets": F.count_if(terms.is_primary()),
        "repeated_tickets": total("loose_repeat", where=terms.is_primary()),
    }


def difficulty_rates() -> list[Column]:
    """Derive escalation rate, repeat rate and mean resolution time from :func:`difficulty_totals`."""
    return alias_columns(
        escalation_rate_pct=rounded_percent("escalated_tickets", "support_tickets"),
        repeat_contact_rate_pct=rounded_percent("repeated_tickets", "primary_tickets"),
        avg_resolution_minutes=rounded_ratio(
            "resolution_micros", "timed_tickets", terms.MINUTES_PER_MICRO
        ),
    )


def contact_rate() -> Column:
    """Return tickets per 1,000 trips, rounded to two decimal places."""
    return rounded_ratio("support_tickets", "trips", 1000).alias(
        "contacts_per_1000_trips"
    )


def cost_rates() -> list[Column]:
    """Derive total cost and cost per 1,000 trips from summed ``cost_60ths``, rounded to cents."""
    return alias_columns(
        total_support_cost=terms.to_rounded_dollars("cost_60ths"),
        support_cost_per_1000_trips=rounded_ratio(
            "cost_60ths", "trips", 1000 * terms.DOLLARS_PER_60TH
        ),
    )
