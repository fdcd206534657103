"""Data preparation: cleaning, sampling, scoring and routing."""

from ridedesk.plans.preparation.cleaning import (
    bin_feedback_scores,
    impute_missing_channel,
    renumber_events,
    trip_times_to_seconds,
)
from ridedesk.plans.preparation.panels import sample_riders_by_segment
from ridedesk.plans.preparation.triage import route_escalations, ticket_rule_scores

__all__ = [
    "bin_feedback_scores",
    "impute_missing_channel",
    "renumber_events",
    "route_escalations",
    "sample_riders_by_segment",
    "ticket_rule_scores",
    "trip_times_to_seconds",
]
