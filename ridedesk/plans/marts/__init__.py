"""The ticket, trip and experiment marts, and the reports built from them."""

from ridedesk.plans.marts.cube import support_metrics_cube
from ridedesk.plans.marts.periods import reporting_period_kpis
from ridedesk.plans.marts.publishing import (
    mart_experiment_performance,
    mart_ticket_performance,
    mart_trip_support_performance,
    publish_analytics_marts,
)

__all__ = [
    "mart_experiment_performance",
    "mart_ticket_performance",
    "mart_trip_support_performance",
    "publish_analytics_marts",
    "reporting_period_kpis",
    "support_metrics_cube",
]
