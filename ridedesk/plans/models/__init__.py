"""Models trained on ticket data to explain and predict outcomes."""

from ridedesk.plans.models.explanations import (
    learn_cost_drivers,
    learn_repeat_contact_drivers,
)
from ridedesk.plans.models.predictions import (
    csat_corrected_for_response,
    learn_csat_response_weights,
    learn_escalation_risk,
)
from ridedesk.plans.models.uplift import learn_workflow_uplift, workflow_uplift_holdout

__all__ = [
    "csat_corrected_for_response",
    "learn_cost_drivers",
    "learn_csat_response_weights",
    "learn_escalation_risk",
    "learn_repeat_contact_drivers",
    "learn_workflow_uplift",
    "workflow_uplift_holdout",
]
