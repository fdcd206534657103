"""Guided workflow experiment: assignment, summaries, hypothesis tests and scorecard."""

from ridedesk.plans.experiment.assignment import assign_experiment_arms
from ridedesk.plans.experiment.hypotheses import (
    experiment_arm_balance,
    experiment_bootstrap_cost_ci,
    experiment_proportion_tests,
    experiment_subgroup_holm,
    experiment_welch_tests,
)
from ridedesk.plans.experiment.planning import plan_expansion_trials
from ridedesk.plans.experiment.scorecard import (
    experiment_per_protocol,
    experiment_scorecard,
    experiment_secondary_outcomes,
    score_published_experiments,
)
from ridedesk.plans.experiment.summaries import (
    experiment_arm_summary,
    experiment_metric_distribution,
    experiment_resolution_histogram,
    experiment_survey_response,
    experiment_treatment_effects,
    experiment_weekly_guardrails,
)

__all__ = [
    "assign_experiment_arms",
    "experiment_arm_balance",
    "experiment_arm_summary",
    "experiment_bootstrap_cost_ci",
    "experiment_metric_distribution",
    "experiment_per_protocol",
    "experiment_proportion_tests",
    "experiment_resolution_histogram",
    "experiment_scorecard",
    "experiment_secondary_outcomes",
    "experiment_subgroup_holm",
    "experiment_survey_response",
    "experiment_treatment_effects",
    "experiment_weekly_guardrails",
    "experiment_welch_tests",
    "plan_expansion_trials",
    "score_published_experiments",
]
