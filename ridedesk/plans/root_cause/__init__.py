"""Root cause analysis of support demand and cost by issue type, city, rider segment and month."""

from ridedesk.plans.root_cause.breakdowns import (
    av_excess_cost_hotspots,
    av_issue_demand_by_city,
    avoidable_cost_by_issue,
    city_driver_report,
    issue_driver_report,
    segment_support_burden,
    trip_profile_impact,
)
from ridedesk.plans.root_cause.trends import (
    before_after_launch,
    daily_contact_rate_trend,
    monthly_cost_decomposition,
    monthly_unit_cost_decomposition,
)

__all__ = [
    "av_excess_cost_hotspots",
    "av_issue_demand_by_city",
    "avoidable_cost_by_issue",
    "before_after_launch",
    "city_driver_report",
    "daily_contact_rate_trend",
    "issue_driver_report",
    "monthly_cost_decomposition",
    "monthly_unit_cost_decomposition",
    "segment_support_burden",
    "trip_profile_impact",
]
