"""Verify reports against a small dataset with hand-calculated results.

Ticket costs: K1 30 labor + 10 refund, K2 10 labor, K3 20 labor + 6 credit + 4 waiver,
K4 5 refund, and K5 (no trip) 3 refund.
"""

from datetime import date

import pytest

from ridedesk.plans import finance, marts, operations, root_cause
from tests.helpers import make_rows, write_tables

JANUARY, FEBRUARY, APRIL = (date(2026, month, 1) for month in (1, 2, 4))


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("reports"),
        agents=make_rows(
            "agent_id cost_per_hour", ("A1", "60"), ("A2", None), ("idle", "30")
        ),
        trips=make_rows(
            "trip_id city ride_type requested_at",
            ("T1", "Ashby", "AV", "2026-01-26"),
            ("T2", "Ashby", "AV", "2026-02-01"),
            ("T3", "Ashby", "AV", "2026-02-02"),
            ("T4", "Ashby", "AV", "2026-04-01"),
            ("T5", "Ashby", "Traditional", "2026-01-05"),
            ("T6", "Ashby", "Traditional", None),
        ),
        support_tickets=make_rows(
            "ticket_id trip_id issue_type parent_ticket_id initial_agent_id",
            ("K1", "T1", "pickup", None, "A1"),
            ("K2", "T2", "pickup", None, "A1"),
            ("K3", "T2", "pickup", "K2", "A2"),
            ("K4", "T5", "pickup", None, None),
            ("K5", None, None, None, "stranger"),
        ),
        support_events=make_rows(
            "event_id ticket_id event_time event_type agent_id escalation_flag handling_minutes",
            ("E1", "K1", "2026-01-26 23:00", "assigned", "A1", False, "10"),
            ("E3", "K1", "2026-01-27 00:30", "reply", "A2", None, "7"),
            ("E2", "K1", "2026-01-27 00:30", "escalated", "A1", True, "20"),
            ("E4", "K2", "2026-02-01 08:00", "assigned", "A1", False, "10"),
            ("E5", "K2", "2026-02-01 08:10", "escalated", None, False, None),
            ("E6", "K3", None, "reply", "A1", False, "20"),
            ("E7", "gone", "2026-02-05", "reply", "A1", True, "1"),
        ),
        financial_adjustments=make_rows(
            "adjustment_id ticket_id adjustment_type amount currency created_at",
            ("J1", "K1", "refund", "99", "EUR", "2026-01-28"),
            ("J1", "K1", "refund", "10", "USD", "2026-01-27"),
            ("J2", "K3", "appeasement_credit", "6", "USD", "2026-02-03"),
            ("J3", "K3", "fee_waiver", "4", "usd", "2026-02-03"),
            ("J4", "K4", "refund", "5", "USD", "2026-01-06"),
            ("J5", "K5", "refund", "3", None, "2026-01-06"),
            ("J6", None, "refund", "-2", "USD", "2026-01-06"),
        ),
    )
    return lambda job, **options: {
        tuple(row) for row in job(spark, folder, **options).collect()
    }


def test_reconciliation_assigns_each_cost_to_exactly_one_category(report):
    actual = report(finance.reconcile_support_cost)
    assert actual == {
        ("adjustment", "duplicate", 1, 99),
        ("adjustment", "no_ticket", 1, -2),
        ("adjustment", "no_trip", 1, 3),
        ("adjustment", "attributed", 4, 25),
        ("labor", "no_ticket", 1, 1),
        ("labor", "attributed", 5, 60),
    }
    assert (
        sum(amount for source, _, _, amount in actual if source == "adjustment") == 125
    )


def test_adjustment_totals_are_grouped_by_currency(report):
    assert report(finance.adjustment_totals_by_currency) == {
        ("USD", 4, 13, 6, 0, 19, 1),
        ("usd", 1, 0, 0, 4, 4, 1),
        (None, 1, 3, 0, 0, 3, 0),
    }


def test_av_excess_cost_uses_traditional_baseline_scaled_by_trip_count(report):
    assert report(root_cause.av_excess_cost_hotspots) == {
        ("Ashby", "pickup", 4, 2, 80, 5, 10, 70)
    }


def test_month_over_month_change_requires_consecutive_months(report):
    assert report(root_cause.monthly_cost_decomposition) == {
        ("AV", JANUARY, 1, 40, 40, None, None, None),
        ("AV", FEBRUARY, 2, 40, 20, 40 - 40, 40, -40),
        ("AV", APRIL, 1, 0, 0, None, None, None),
        ("Traditional", JANUARY, 1, 5, 5, None, None, None),
    }


def test_unit_cost_effects_sum_to_total_change(report):
    assert report(root_cause.monthly_unit_cost_decomposition) == {
        ("AV", JANUARY, 1, 30, 10, None, None, None, None),
        ("AV", FEBRUARY, 1, 15, 5, 0 - 15 - 5, 0, -15, -5),
        ("AV", APRIL, 0, 0, 0, None, None, None, None),
        ("Traditional", JANUARY, 1, 0, 5, None, None, None, None),
    }


def test_avoidable_cost_sums_repeat_contact_cost_and_escalation_premium(report):
    escalation_premium = 40 - (10 + 5) / 2
    assert report(root_cause.avoidable_cost_by_issue) == {
        ("pickup", 4, 85, 1, 30, 1, escalation_premium, (30 + escalation_premium) / 85),
        (None, 1, 3, 0, 0, 0, 0, 0),
    }


def test_rolling_window_spans_seven_calendar_days_not_rows(report):
    assert report(root_cause.daily_contact_rate_trend) == {
        ("Ashby", "AV", date(2026, 1, 26), 1, 1, 1000, 1, 1, 1000),
        ("Ashby", "AV", date(2026, 2, 1), 1, 2, 2000, 2, 3, 1500),
        ("Ashby", "AV", date(2026, 2, 2), 1, 0, 0, 2, 2, 1000),
        ("Ashby", "AV", date(2026, 4, 1), 1, 0, 0, 1, 0, 0),
        ("Ashby", "Traditional", date(2026, 1, 5), 1, 1, 1000, 1, 1, 1000),
    }


def test_cube_distinguishes_null_dimension_from_subtotal(report):
    assert report(marts.support_metrics_cube, dimensions=["ride_type"]) == {
        (0, "AV", 3, 1 / 3, 0, None, None, 76),
        (0, "Traditional", 1, 0, 0, None, None, 5),
        (0, None, 1, 0, 0, None, None, 3),
        (1, None, 3 + 1 + 1, 1 / 5, 0, None, None, 76 + 5 + 3),
    }


def test_workload_includes_idle_agents_and_excludes_unknown_tickets(report):
    assert {(row[0], *row[4:]) for row in report(operations.agent_workload)} == {
        ("A1", 2, 4, 3, 3, 1, 60, 60),
        ("A2", 1, 1, 1, 1, 0, 7, None),
        ("idle", 0, 0, 0, 0, 0, 0, 0),
    }


def test_transitions_are_ordered_by_event_time_then_event_id(report):
    assert report(operations.event_transition_times) == {
        ("pickup", "assigned", "escalated", 2, 2, 0, (90 + 10) / 2, 90),
        ("pickup", "escalated", "reply", 1, 1, 1, 0, 0),
    }
