"""Support operations: KPIs, repeat contacts, timelines and workforce."""

from ridedesk.plans.operations.estimates import (
    approx_resolution_percentiles,
    approx_rider_reach,
)
from ridedesk.plans.operations.kpis import (
    first_contact_resolution,
    resolution_and_csat_by_issue,
    satisfaction_by_topic,
    support_kpi_report,
    support_performance_by_ride_type,
)
from ridedesk.plans.operations.repeats import (
    repeat_chain_roots,
    rider_repeat_contacts,
    ticket_repeat_flags,
)
from ridedesk.plans.operations.timelines import (
    event_transition_times,
    ticket_event_timeline,
)
from ridedesk.plans.operations.workforce import (
    agent_tenure_outcomes,
    agent_workload,
    open_ticket_backlog,
)

__all__ = [
    "agent_tenure_outcomes",
    "agent_workload",
    "approx_resolution_percentiles",
    "approx_rider_reach",
    "event_transition_times",
    "first_contact_resolution",
    "open_ticket_backlog",
    "repeat_chain_roots",
    "resolution_and_csat_by_issue",
    "rider_repeat_contacts",
    "satisfaction_by_topic",
    "support_kpi_report",
    "support_performance_by_ride_type",
    "ticket_event_timeline",
    "ticket_repeat_flags",
]
