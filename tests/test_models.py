"""Validate models against NumPy reference solutions, synthetic effects and holdout tickets."""

import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridedesk import domain, open_tables
from ridedesk.operators import ridge
from ridedesk.plans import models
from ridedesk.plans.models.explanations import COST_FACTORS
from tests.helpers import (
    at,
    index_by_key,
    collect_rows,
    run_sql,
    run_named_statement,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def build_l2_penalty_matrix(size):
    return np.diag([0.0] + [1.0] * (size - 1))


def compute_roc_auc(labels, scores):
    labels = np.array(labels, bool)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_cost_effects_solve_the_normal_equations(spark, folder):
    tickets = [
        ticket
        for ticket in run_named_statement(folder, "ticket_facts")
        if ticket["on_trip"]
    ]
    levels = [
        ("intercept", None),
        *{(f, ticket[f]) for ticket in tickets for f in COST_FACTORS},
    ]
    x = np.array(
        [[ticket.get(f) == level for f, level in levels] for ticket in tickets], float
    )
    y = np.array([ticket["cost_units"] / 6e5 for ticket in tickets])
    effects = np.linalg.solve(x.T @ x + build_l2_penalty_matrix(len(levels)), x.T @ y)
    actual = index_by_key(models.learn_cost_drivers(spark, folder), "factor", "level")
    assert actual.keys() == set(levels)
    for level, indicator, effect in zip(levels, x.T, effects):
        expected = [indicator.sum(), y[indicator == 1].mean(), effect]
        assert list(actual[level].values())[2:] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(("amounts", "spread"), [(("10", "10"), 0), (("6", "14"), 2)])
def test_cost_model_with_constant_factors(spark, tmp_path, amounts, spread):
    channels = ["email", "phone"]
    input_dir = write_tables(
        tmp_path,
        trips=[{"trip_id": "T"}],
        support_tickets=[
            {"ticket_id": c, "trip_id": "T", "channel": c} for c in channels
        ],
        financial_adjustments=[
            {
                "adjustment_id": c,
                "ticket_id": c,
                "amount": amount,
                "created_at": "2026-01-01",
            }
            for c, amount in zip(channels, amounts)
        ],
    )
    actual = index_by_key(
        models.learn_cost_drivers(spark, input_dir), "factor", "level", value="effect"
    )
    expected = {("intercept", None): 10}
    expected |= {("channel", "email"): -spread, ("channel", "phone"): spread}
    assert actual == pytest.approx(dict.fromkeys(actual, 0) | expected, abs=1e-4)


def test_ridge_fits_high_cardinality_factor(spark):
    num_levels = 150_000
    cells_df = spark.range(num_levels).selectExpr(
        "id AS issue",
        "id % 2 AS channel",
        "1 + id % 3 AS row_count",
        "id % 7 + id % 2 AS outcome_sum",
    )
    effects = dict(
        ridge.fit_ridge(cells_df, ["issue", "channel"], penalty=1.0).collect()
    )
    assert len(effects) == num_levels + 3

    # At the optimum, each level's residuals sum to its effect, and all residuals sum to 0.
    ids = np.arange(num_levels)
    issue_effects = np.array([effects[f"issue={i}"] for i in ids])
    channel_effects = np.array([effects["channel=0"], effects["channel=1"]])
    residuals = (
        ids % 7
        + ids % 2
        - (1 + ids % 3)
        * (effects["intercept"] + issue_effects + channel_effects[ids % 2])
    )
    assert np.abs(residuals - issue_effects).max() < 1e-4
    assert np.bincount(ids % 2, residuals) == pytest.approx(channel_effects, abs=1e-2)
    assert residuals.sum() == pytest.approx(0, abs=1e-2)


def test_repeat_contact_odds_ratios_match_newtons_method(spark, folder):
    assignments = run_sql(
        folder, "FROM experiment_assignments WHERE experiment_group = 'Treatment'"
    )
    treated_ids = {row["ticket_id"] for row in assignments}
    tickets = run_named_statement(folder, "ticket_facts")
    cases = [
        t for t in tickets if t["parent_ticket_id"] is None and t["micros"] is not None
    ]
    factors = {
        "intercept": lambda case: True,
        "escalated": lambda case: case["escalated"],
        "slow": lambda case: case["micros"] > 360 * 6e7,
        "high_priority": lambda case: case["priority"] in ("high", "urgent"),
        "av": lambda case: case["ride_type"] == "AV",
        "guided": lambda case: case["ticket_id"] in treated_ids,
    }
    x = np.array(
        [[predicate(case) for predicate in factors.values()] for case in cases], float
    )
    y = np.array([case["repeated"] for case in cases])
    beta = np.zeros(6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (p * (1 - p)) @ x + build_l2_penalty_matrix(6)
        beta += np.linalg.solve(
            hessian, x.T @ (y - p) - build_l2_penalty_matrix(6) @ beta
        )
    actual = index_by_key(models.learn_repeat_contact_drivers(spark, folder), "term")
    assert actual.keys() == factors.keys()
    for term, indicator, odds_ratio in zip(factors, x.T, np.exp(beta)):
        assert list(actual[term].values())[1:] == pytest.approx(
            [indicator.sum(), indicator @ y, odds_ratio], rel=1e-3
        )


def test_escalation_risk_generalizes_to_holdout_without_label_leakage(spark, sample):
    dated_tickets = [
        ticket
        for ticket in run_named_statement(sample, "ticket_facts")
        if ticket["opened_at"]
    ]
    holdout = [
        ticket for ticket in dated_tickets if ticket["opened_at"] >= at("2026-06-01")
    ]
    train_labels = defaultdict(list)
    for ticket in dated_tickets:
        if ticket["opened_at"] < at("2026-06-01"):
            train_labels[ticket["priority"]].append(ticket["escalated"])
    actual = index_by_key(models.learn_escalation_risk(spark, sample), "ticket_id")
    assert len(actual) == len(holdout)
    labels = [ticket["escalated"] for ticket in holdout]
    assert [
        actual[ticket["ticket_id"]]["was_escalated"] for ticket in holdout
    ] == labels
    risks = [actual[ticket["ticket_id"]]["escalation_risk"] for ticket in holdout]
    baseline_risks = [
        fmean(train_labels[ticket["priority"]] or [0.25]) for ticket in holdout
    ]
    assert (
        compute_roc_auc(labels, risks) > compute_roc_auc(labels, baseline_risks) - 0.02
    )
    assert fmean(risks) == pytest.approx(fmean(labels), abs=0.06)

    tables = open_tables(spark, sample)
    masked_events_df = tables.support_events.where(
        ~F.col("ticket_id").isin(list(actual))
    )
    masked_scores_df = models.learn_escalation_risk(
        spark, tables.replacing(support_events=masked_events_df)
    )
    masked_risks = index_by_key(masked_scores_df, "ticket_id", value="escalation_risk")
    assert [masked_risks[ticket["ticket_id"]] for ticket in holdout] == risks


def test_models_handle_insufficient_training_data(spark, tmp_path):
    ticket = {"ticket_id": "K", "opened_at": "2026-06-02", "resolved_at": "2026-06-03"}
    input_dir = write_tables(tmp_path, support_tickets=[ticket])
    assert models.learn_escalation_risk(spark, input_dir).collect() == [("K", 0, 0.5)]
    terms = models.learn_repeat_contact_drivers(spark, input_dir).collect()
    assert [row.odds_ratio for row in terms] == [None] * 6
    (row,) = models.learn_csat_response_weights(spark, input_dir).collect()
    assert 0.01 <= row.response_probability <= 1 and row.weight == 0
    assert models.learn_cost_drivers(spark, input_dir).collect() == []
    assert models.learn_workflow_uplift(spark, input_dir).collect() == []


def test_response_weights_sum_to_stratum_sizes(spark, sample):
    actual = collect_rows(models.learn_csat_response_weights(spark, sample))
    resolved = [
        t
        for t in run_named_statement(sample, "ticket_facts")
        if t["micros"] is not None
    ]
    tickets = index_by_key(resolved, "ticket_id")
    responded = {
        ticket_id: int(ticket["last_score"] is not None)
        for ticket_id, ticket in tickets.items()
    }
    assert index_by_key(actual, "ticket_id", value="responded") == responded
    strata = defaultdict(list)
    probabilities = defaultdict(set)
    for row in actual:
        ticket = tickets[row["ticket_id"]]
        features = tuple(
            ticket[column]
            for column in ("channel", "issue_type", "priority", "escalated")
        )
        probabilities[features].add(row["response_probability"])
        for column in ("channel", "was_escalated"):
            strata[column, row[column]].append(row)
    assert all(len(values) == 1 for values in probabilities.values())
    large_strata = [rows for rows in strata.values() if len(rows) >= 400]
    assert len(large_strata) >= 4
    for rows in large_strata:
        rate = fmean(row["responded"] for row in rows)
        assert fmean(row["response_probability"] for row in rows) == pytest.approx(
            rate, abs=0.02
        )
        assert sum(row["weight"] for row in rows) == pytest.approx(len(rows), rel=0.08)


def test_weighting_corrects_nonresponse_bias(spark, tmp_path):
    """Half of the tickets are escalated with low CSAT, but their response rate is only 20%."""
    common_fields = {
        "opened_at": "2026-01-01",
        "resolved_at": "2026-01-02",
        "channel": "phone",
    }
    input_dir = write_tables(
        tmp_path,
        support_tickets=[{"ticket_id": f"K{n}", **common_fields} for n in range(4000)],
        support_events=[
            {"event_id": f"E{n}", "ticket_id": f"K{n}", "escalation_flag": True}
            for n in range(2000)
        ],
        customer_feedback=[
            {
                "feedback_id": f"F{n}",
                "ticket_id": f"K{n}",
                "csat_score": 1 if n < 2000 else 5,
            }
            for n in range(1600, 3600)
        ],
    )
    (row,) = models.csat_corrected_for_response(spark, input_dir).collect()
    assert (row.tickets, row.responses, row.csat_rate) == (4000, 2000, 0.8)
    assert row.corrected_csat_rate == pytest.approx(0.5, abs=0.01)
    assert row.effective_responses == pytest.approx(1280, rel=0.01)


def create_synthetic_trial(output_dir, segments):
    """Write a synthetic trial given (size, true saving) per issue type; treated "harmful" tickets escalate more."""
    rng = random.Random(8)
    tables = defaultdict(list)
    for issue, (size, saving) in segments.items():
        for n in range(size):
            ticket_id, treated = f"{issue} {n}", n % 2
            ticket = {"ticket_id": ticket_id}
            cost = f"{rng.gauss(60 - saving * treated, 15):.2f}"
            escalated = rng.random() < (0.6 if treated and issue == "harmful" else 0.2)
            tables["support_tickets"].append(ticket | {"issue_type": issue})
            tables["support_events"].append(
                ticket | {"event_id": ticket_id, "escalation_flag": escalated}
            )
            tables["experiment_assignments"].append(
                ticket
                | {"assignment_id": ticket_id, "experiment_group": domain.ARMS[treated]}
            )
            tables["financial_adjustments"].append(
                ticket
                | {
                    "adjustment_id": ticket_id,
                    "adjustment_type": "refund",
                    "created_at": "2026-05-01",
                }
                | {"amount": cost}
            )
    return write_tables(output_dir, **tables)


def test_uplift_recovers_true_savings_and_shrinks_noisy_estimates(spark, tmp_path):
    segments = {"strong": (1500, 12), "mild": (1500, 6), "useless": (1500, 0)}
    segments |= {"harmful": (1500, 15)} | {f"tiny {n}": (4, 6) for n in range(20)}
    input_dir = create_synthetic_trial(tmp_path, segments)
    actual = index_by_key(models.learn_workflow_uplift(spark, input_dir), "issue_type")

    def compute_mse(column):
        return fmean(
            (actual[issue][column] - saving) ** 2
            for issue, (_, saving) in segments.items()
        )

    assert compute_mse("expected_saving") < compute_mse("observed_saving") / 5
    advice = [
        actual[issue]["advice"] for issue in ("strong", "mild", "useless", "harmful")
    ]
    assert advice == ["expand", "expand", "keep_testing", "hold"]
    rollout_order = sorted(actual, key=lambda issue: actual[issue]["rollout_rank"])
    assert (rollout_order[0], rollout_order[-1]) == ("strong", "harmful")
    assert actual["harmful"]["cumulative_ticket_share"] == 1


@pytest.mark.parametrize("savings", [(30, 15, 0), (6, 6, 6)])
def test_holdout_savings_match_true_savings_per_tier(spark, tmp_path, savings):
    input_dir = create_synthetic_trial(
        tmp_path, {f"issue {n}": (400, savings[n % 3]) for n in range(30)}
    )
    tiers = models.workflow_uplift_holdout(spark, input_dir).orderBy("tier").collect()
    assert sum(tier.tickets for tier in tiers) == 12_000
    for tier, saving in zip(tiers, savings, strict=True):
        assert tier.standard_error == pytest.approx(2 * 15 / tier.tickets**0.5, rel=0.1)
        assert tier.held_out_saving == pytest.approx(
            saving, abs=3 * tier.standard_error
        )
