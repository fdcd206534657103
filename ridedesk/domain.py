"""Business constants and thresholds shared by all jobs. Labels are matched exactly."""

from datetime import date

# Ride types.
AV = "AV"
TRADITIONAL = "Traditional"

# Adjustment types itemized in the ticket cost breakdown.
REFUND = "refund"
APPEASEMENT = "appeasement_credit"

# Customer satisfaction (CSAT) score range and the minimum score that counts as satisfied.
MIN_SCORE = 1
MAX_SCORE = 5
MIN_SATISFIED_SCORE = 4

# Criteria for repeat contacts, slow resolutions and high-priority tickets.
REPEAT_WINDOW_HOURS = 168
SLOW_RESOLUTION_MINUTES = 360
HIGH_PRIORITIES = ("high", "urgent")

# Reporting period (both dates inclusive).
PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 6, 30)

# A/B test of the guided workflow (treatment) against the standard workflow (control).
EXPERIMENT_NAME = "stepwise_help_flow"
LAUNCH_DATE = date(2026, 4, 1)
CONTROL = "Control"
TREATMENT = "Treatment"
ARMS = (CONTROL, TREATMENT)
EXPERIMENT_ISSUE_TYPES = (
    "pickup_issue",
    "vehicle_access_issue",
    "trip_status_issue",
    "cancellation_issue",
)

# Shared random seed for reproducible runs.
SEED = 42
