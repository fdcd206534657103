"""Tests for experiment statistics, checked against textbook formulas in plain Python."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean, variance

import numpy as np
import pytest

from ridedesk import domain
from ridedesk.functions.distributions import student_tail, student_tail_inverse
from ridedesk.operators.bootstrap import bootstrap_mean_difference
from ridedesk.operators.frames import create_small_df
from ridedesk.operators.inference import with_holm_correction
from ridedesk.plans import experiment
from ridedesk.plans.experiment.scorecard import build_scorecard
from ridedesk.plans.experiment.units import AMOUNT_OUTCOMES, ARMS, RATE_OUTCOMES
from tests.helpers import at, index_by_key, collect_rows, run_sql, run_named_statement


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def units(folder):
    mart = run_named_statement(folder, "mart_experiment_performance")
    return [unit for unit in mart if unit["experiment_group"] in domain.ARMS]


def get_metric_values_by_arm(units, metric):
    non_null = [unit for unit in units if unit[metric] is not None]
    return [
        [float(u[metric]) for u in non_null if u["experiment_group"] == a]
        for a in domain.ARMS
    ]


def two_sided_p_value(z):
    return math.erfc(abs(z) / math.sqrt(2))


def z_test(control, treatment):
    effect = fmean(treatment) - fmean(control)
    pooled = fmean(control + treatment)
    std_error = math.sqrt(
        pooled * (1 - pooled) * (1 / len(control) + 1 / len(treatment))
    )
    margin = 1.96 * math.sqrt(
        sum(np.var(arm) / len(arm) for arm in (control, treatment))
    )
    p_value = two_sided_p_value(effect / std_error) if std_error else None
    return dict(
        effect=effect,
        p_value=p_value,
        ci_lower=effect - margin,
        ci_upper=effect + margin,
    )


def t_test(control, treatment):
    effect = fmean(treatment) - fmean(control)
    a = variance(control) / len(control)
    b = variance(treatment) / len(treatment)
    dof = (a + b) ** 2 / (a**2 / (len(control) - 1) + b**2 / (len(treatment) - 1))
    margin = student_tail_inverse(0.05, dof) * math.sqrt(a + b)
    p_value = student_tail(effect / math.sqrt(a + b), dof)
    return dict(
        effect=effect,
        p_value=p_value,
        ci_lower=effect - margin,
        ci_upper=effect + margin,
    )


def assert_close(row, expected):
    for name, value in expected.items():
        expected_value = (
            None if value is None else pytest.approx(value, rel=1e-8, abs=1e-14)
        )
        assert row[name] == expected_value, name


def assert_holm_corrected(rows):
    p_values = sorted(
        row["raw_p_value"] for row in rows if row["raw_p_value"] is not None
    )
    for row in rows:
        expected = None
        if (raw_p_value := row["raw_p_value"]) is not None:
            adjusted = (
                (len(p_values) - j) * p
                for j, p in enumerate(p_values)
                if p <= raw_p_value
            )
            expected = min(1, max(adjusted))
        assert row["holm_p_value"] == expected
        assert row["significant"] is (expected is not None and expected < 0.05)


def assert_scorecard(scorecard_df, units, rate_metrics, amount_metrics):
    actual = index_by_key(scorecard_df, "metric")
    assert actual.keys() == {*rate_metrics, *amount_metrics}
    for metric, row in actual.items():
        stat_test, scale = (z_test, 100) if metric in rate_metrics else (t_test, 1)
        control, treatment = get_metric_values_by_arm(units, metric)
        expected = stat_test(control, treatment)
        expected |= {"control": fmean(control), "treatment": fmean(treatment)}
        assert_close(row, {"raw_p_value": expected.pop("p_value")})
        assert_close(row, {name: scale * value for name, value in expected.items()})
        assert (row["unit"] == "percentage points") is (metric in rate_metrics)
    assert_holm_corrected(actual.values())


def test_proportion_tests(spark, folder, units):
    actual = index_by_key(
        experiment.experiment_proportion_tests(spark, folder), "metric"
    )
    assert actual.keys() == set(RATE_OUTCOMES)
    for metric, row in actual.items():
        control, treatment = get_metric_values_by_arm(units, metric)
        assert_close(row, z_test(control, treatment))
        assert_close(
            row, {"control_successes": sum(control), "treatment_n": len(treatment)}
        )
        assert_close(
            row,
            {
                "p_value": two_sided_p_value(row["z"]),
                "significant": row["p_value"] < 0.05,
            },
        )


def test_welch_tests(spark, folder, units):
    actual = index_by_key(experiment.experiment_welch_tests(spark, folder), "metric")
    assert actual.keys() == set(AMOUNT_OUTCOMES)
    for metric, row in actual.items():
        control, treatment = get_metric_values_by_arm(units, metric)
        assert_close(row, t_test(control, treatment))
        assert_close(
            row, {"control_n": len(control), "treatment_mean": fmean(treatment)}
        )
        assert_close(row, {"p_value": student_tail(row["t"], row["df"])})


def test_scorecard(spark, folder, units):
    actual = experiment.experiment_scorecard(spark, folder)
    assert_scorecard(actual, units, RATE_OUTCOMES, AMOUNT_OUTCOMES)


def test_per_protocol_scorecard(spark, sample):
    tickets = index_by_key(run_sql(sample, "FROM support_tickets"), "ticket_id")
    mart = run_named_statement(sample, "mart_experiment_performance")
    assignment_counts = Counter(unit["ticket_id"] for unit in mart)

    def is_per_protocol(unit):
        ticket = tickets[unit["ticket_id"]]
        return (
            assignment_counts[unit["ticket_id"]] == 1
            and ticket["parent_ticket_id"] is None
            and unit["ride_type"] == "AV"
            and unit["issue_type"] in domain.EXPERIMENT_ISSUE_TYPES
            and all(
                t and t >= at("2026-04-01")
                for t in (ticket["opened_at"], unit["assigned_at"])
            )
        )

    per_protocol_units = list(filter(is_per_protocol, mart))
    assert 0 < len(per_protocol_units) < len(mart)
    actual = experiment.experiment_per_protocol(spark, sample)
    assert_scorecard(actual, per_protocol_units, RATE_OUTCOMES, AMOUNT_OUTCOMES)


def test_secondary_outcomes(spark, folder, units):
    query = (
        "FROM support_tickets WHERE parent_ticket_id IS NULL AND status = 'resolved'"
    )
    resolved = index_by_key(run_sql(folder, query), "ticket_id")

    def is_resolved_on_first_contact(unit):
        if unit["ticket_id"] in resolved and unit["resolution_minutes"] is not None:
            return not (unit["was_escalated"] or unit["had_repeat_contact"])
        return None

    assert_scorecard(
        experiment.experiment_secondary_outcomes(spark, folder),
        [
            unit | {"first_contact_resolution": is_resolved_on_first_contact(unit)}
            for unit in units
        ],
        ["first_contact_resolution"],
        ["agent_labor_cost", "refund_cost", "appeasement_cost"],
    )


def test_subgroups(spark, folder, units):
    subgroups = defaultdict(list)
    for unit in units:
        subgroups[unit["city"], unit["issue_type"]].append(unit)
    samples = {
        key: get_metric_values_by_arm(members, "was_escalated")
        for key, members in subgroups.items()
    }
    expected = {key: z_test(*arms) for key, arms in samples.items() if all(arms)}
    actual = index_by_key(
        experiment.experiment_subgroup_holm(spark, folder), "city", "issue_type"
    )
    assert actual.keys() == expected.keys()
    for key, stats in expected.items():
        assert_close(
            actual[key], {"effect": stats["effect"], "raw_p_value": stats["p_value"]}
        )
    assert_holm_corrected(actual.values())


def test_arm_balance(spark, folder, units):
    counts = defaultdict(Counter)
    for unit in units:
        for dimension in ("all", "city", "issue_type", "channel", "priority"):
            counts[dimension, unit.get(dimension, "all")][unit["experiment_group"]] += 1
    actual = index_by_key(
        experiment.experiment_arm_balance(spark, folder), "dimension", "value"
    )
    assert actual.keys() == counts.keys()
    for key, row in actual.items():
        control, treatment = (counts[key][arm] for arm in domain.ARMS)
        z = (treatment - control) / math.sqrt(control + treatment)
        assert_close(
            row,
            dict(
                control_n=control,
                treatment_n=treatment,
                z=z,
                p_value=two_sided_p_value(z),
            ),
        )
        share = Decimal(100 * treatment) / (control + treatment)
        assert row["treatment_share_pct"] == round(share, 2)


def test_empty_input_returns_one_row_per_metric_with_null_statistics(spark, empty):
    rows = collect_rows(experiment.experiment_proportion_tests(spark, empty))
    assert [(r["control_n"], r["effect"], r["significant"]) for r in rows] == [
        (0, None, False)
    ] * 3
    rows = collect_rows(experiment.experiment_scorecard(spark, empty))
    assert [(r["control"], r["holm_p_value"]) for r in rows] == [(None, None)] * 6
    rows = experiment.experiment_bootstrap_cost_ci(spark, empty).collect()
    assert rows == [(0, 0, None, 10_000, None, None)]


def test_degenerate_outcomes_have_effect_but_no_p_value(spark):
    rows = [("Control", 1, 0.1, 1, 2.0)] + [("Control", 1, 0.1, None, None)] * 70
    rows += [("Treatment", 1, 0.7, n % 2, float(n % 2)) for n in range(70)]
    schema = "experiment_group string, always int, flat double, lone int, single double"
    units = create_small_df(spark, rows, schema).repartition(7)
    actual = index_by_key(
        build_scorecard(units, ["always", "lone"], {"flat": "USD", "single": "USD"}),
        "metric",
    )
    effects = {metric: row["effect"] for metric, row in actual.items()}
    assert effects == pytest.approx(
        {"always": 0, "lone": -50, "flat": 0.6, "single": -1.5}
    )
    for row in actual.values():
        assert (row["ci_lower"], row["raw_p_value"], row["significant"]) == (
            None,
            None,
            False,
        )


def test_holm_correction_handles_ties_nulls_and_families(spark):
    cases = [
        ("a", 0.01, 0.05),
        ("a", 0.011, 0.05),
        ("a", 0.03, 0.09),
        ("a", 0.03, 0.09),
        ("a", 0.2, 0.2),
        ("a", None, None),
        ("b", 0.6, 1.0),
        ("b", 0.7, 1.0),
    ]
    p_values_df = create_small_df(
        spark, cases, "family string, p double, expected double"
    )
    for row in with_holm_correction(p_values_df, "p", ["family"]).collect():
        assert row.holm_p_value == pytest.approx(row.expected)


def test_bootstrap_approximates_in_memory_resampling(spark, folder, units):
    control, treatment = get_metric_values_by_arm(units, "total_support_cost")
    rng = np.random.default_rng(0)
    means = [
        rng.choice(arm, (20_000, len(arm))).mean(axis=1) for arm in (control, treatment)
    ]
    effects = means[1] - means[0]
    actual = experiment.experiment_bootstrap_cost_ci(spark, folder).first()
    assert actual[:4] == pytest.approx(
        (len(control), len(treatment), fmean(treatment) - fmean(control), 10_000)
    )
    expected = np.percentile(effects, [2.5, 97.5])
    assert [actual.ci_lower, actual.ci_upper] == pytest.approx(
        expected, abs=0.15 * effects.std()
    )


def test_bootstrap_is_independent_of_partitioning(spark):
    rows = [(domain.ARMS[n % 2], Decimal(n * n % 401 - 100) / 100) for n in range(900)]
    units = create_small_df(spark, rows, "experiment_group string, cost decimal(9,2)")

    def compute_ci(df, seed=1):
        return bootstrap_mean_difference(df, ARMS, "cost", 500, seed).first()

    assert (
        compute_ci(units.coalesce(1))
        == compute_ci(units.repartition(7))
        != compute_ci(units, seed=2)
    )


def test_bootstrap_sums_beyond_64_bits_do_not_overflow(spark):
    rows = [("Control", Decimal(0))] * 1000 + [("Treatment", Decimal(10**15))] * 1000
    units = create_small_df(spark, rows, "experiment_group string, cost decimal(18,2)")
    actual = bootstrap_mean_difference(units, ARMS, "cost", 100, seed=1).first()
    assert [actual.effect, actual.ci_lower, actual.ci_upper] == pytest.approx(
        [1e15] * 3
    )
