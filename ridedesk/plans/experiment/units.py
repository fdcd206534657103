"""Analysis units and outcome metrics for the guided workflow experiment.

A unit is an assignment with a matching ticket. Units are analyzed as assigned, regardless of
eligibility (intention-to-treat).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.operators.inference import Arms
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.plans.marts.layouts import assigned_tickets, with_outcomes
from ridedesk.sources.tables import Tables

GROUP_COLUMN = "experiment_group"
ARMS = Arms(GROUP_COLUMN, domain.CONTROL, domain.TREATMENT)

# Binary (rate) and continuous (amount) outcomes, with their units of measurement.
RATE_OUTCOMES = ("csat_satisfied", "was_escalated", "had_repeat_contact")
RATE_UNIT = "percentage points"
COST_UNIT = "USD per ticket"
AMOUNT_UNITS = {
    "resolution_minutes": "minutes",
    "total_handling_minutes": "minutes",
    "total_support_cost": COST_UNIT,
}
AMOUNT_OUTCOMES = tuple(AMOUNT_UNITS)
OUTCOMES = (*RATE_OUTCOMES, *AMOUNT_OUTCOMES)

BOOTSTRAP_RESAMPLES = 10_000


def arm_units(tables: Tables, tickets: DataFrame) -> DataFrame:
    """Return control and treatment assignments inner-joined to ``tickets``."""
    return _join_tickets(
        tables.experiment_assignments.where(F.col(GROUP_COLUMN).isin(*domain.ARMS)),
        tickets,
    )


def group_units(tables: Tables, tickets: DataFrame) -> DataFrame:
    """Like :func:`arm_units`, but include every non-null group, even unexpected ones."""
    return _join_tickets(
        tables.experiment_assignments.where(F.col(GROUP_COLUMN).isNotNull()), tickets
    )


def tickets_with_rates(tables: Tables) -> DataFrame:
    """Return assigned tickets with the ``RATE_OUTCOMES`` columns."""
    tickets = facts.with_escalation(assigned_tickets(tables), tables)
    return facts.with_csat(facts.with_repeats(tickets, tables), tables)


def tickets_with_amounts(tables: Tables) -> DataFrame:
    """Return assigned tickets with the ``AMOUNT_OUTCOMES`` columns."""
    return facts.with_costs(assigned_tickets(tables), tables).withColumns(
        {"resolution_minutes": terms.resolution_minutes(), **facts.itemized_costs()}
    )


def tickets_with_outcomes(tables: Tables) -> DataFrame:
    """Return assigned tickets with all of the ticket mart's outcome columns."""
    return with_outcomes(assigned_tickets(tables), tables)


def _join_tickets(assignments: DataFrame, tickets: DataFrame) -> DataFrame:
    return lookup_join(assignments, tickets, "ticket_id", "inner")
