"""Support finance: labor, refunds, credits and their reconciliation."""

from ridedesk.plans.finance.adjustments import (
    adjustment_cost_by_reason,
    adjustment_cost_per_ticket,
    adjustment_totals_by_currency,
    dedupe_adjustments,
    reconcile_support_cost,
)
from ridedesk.plans.finance.compensation import compensation_and_satisfaction
from ridedesk.plans.finance.costs import (
    cost_concentration,
    labor_cost_per_ticket,
    refund_cost_per_ticket,
    support_cost_per_ticket,
    support_cost_report,
)

__all__ = [
    "adjustment_cost_by_reason",
    "adjustment_cost_per_ticket",
    "adjustment_totals_by_currency",
    "compensation_and_satisfaction",
    "cost_concentration",
    "dedupe_adjustments",
    "labor_cost_per_ticket",
    "reconcile_support_cost",
    "refund_cost_per_ticket",
    "support_cost_per_ticket",
    "support_cost_report",
]
