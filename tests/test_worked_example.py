"""Verify metric definitions against a small dataset with hand-calculated results."""

from decimal import Decimal

import pytest

from ridedesk import open_tables
from ridedesk.plans import facts, finance, operations
from ridedesk.plans.marts.cube import aggregate_metrics
from ridedesk.plans.marts.layouts import build_ticket_mart
from tests.helpers import index_by_key, write_tables
from tests.helpers import make_rows as table


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        trips=table(
            "trip_id ride_type",
            ("T1", "AV"),
            ("T2", "AV"),
            ("T3", "AV"),
            ("T4", "Taxi"),
        ),
        agents=table("agent_id cost_per_hour", ("A1", "33.28")),
        support_tickets=table(
            "ticket_id trip_id rider_id issue_type parent_ticket_id opened_at resolved_at",
            (
                "first",
                "T1",
                "R1",
                "other",
                None,
                "2026-01-01 10:00",
                "2026-01-01 11:30",
            ),
            ("in time", "T1", "R1", "other", "first", "2026-01-08 11:30", None),
            (
                "second",
                "T2",
                "R2",
                "other",
                None,
                "2026-01-01 10:00",
                "2026-01-01 10:00",
            ),
            (
                "too late",
                None,
                "R2",
                "other",
                "second",
                "2026-01-08 10:00:00.000001",
                "2026-01-02",
            ),
        ),
        support_events=table(
            "event_id ticket_id agent_id escalation_flag handling_minutes",
            ("E1", "first", "A1", True, "7"),
            ("E2", "first", "stranger", None, "100"),
            ("E3", "in time", "A1", False, "7"),
            ("E4", "orphan", "A1", True, "60"),
        ),
        financial_adjustments=table(
            "adjustment_id ticket_id adjustment_type amount created_at",
            ("J1", "first", "refund", "99", "2026-01-03"),
            ("J1", "first", "refund", "10", "2026-01-02"),
            ("J1", "first", "refund", "10", "2026-01-02"),
            ("J2", "first", "fee_waiver", "2", "2026-01-02"),
            ("J3", "too late", "appeasement_credit", "5", "2026-01-09"),
        ),
        customer_feedback=table(
            "feedback_id ticket_id csat_score",
            ("F1", "first", 2),
            ("F2", "first", 5),
            ("F3", "first", 6),
        ),
    )
    return open_tables(spark, folder)


def test_ticket_mart_metrics_and_quality_flags(tables):
    mart = index_by_key(build_ticket_mart(tables), "ticket_id")
    expected = {
        "had_repeat_contact": 1,
        "was_escalated": 1,
        "resolution_minutes": 90,
        "total_handling_minutes": 107,
        "agent_labor_cost": Decimal("3.88"),
        "refund_cost": 10,
        "appeasement_cost": 0,
        "total_support_cost": Decimal("13.88"),
        "csat_score": 5,
    }
    assert {column: mart["first"][column] for column in expected} == expected
    assert (
        mart["second"]["had_repeat_contact"],
        mart["second"]["resolution_minutes"],
    ) == (0, 0)
    columns = "missing_trip_flag", "invalid_resolution_time_flag", "resolution_minutes"
    assert [mart["too late"][column] for column in columns] == [1, 1, None]


def test_costs_are_rounded_only_after_aggregation(spark, tables):
    assert set(finance.support_cost_report(spark, tables).collect()) == {
        ("AV", 3, Decimal("19.77"), Decimal("6588.44")),
        ("Taxi", 1, 0, 0),
    }


def test_support_kpi_report_values(spark, tables):
    kpis = operations.support_kpi_report(spark, tables).first()
    assert kpis == (4, 3, 750, 2, 1, 50, 4, 1, 25, 2, 1, 50)


def test_credits_can_be_counted_as_refunds(spark, tables):
    report_df = finance.refund_cost_per_ticket(
        spark, tables, ["refund", "appeasement_credit"]
    )
    cost_per_ticket = index_by_key(report_df, "scope", value="refund_cost_per_ticket")
    assert cost_per_ticket == {"overall": Decimal("3.75"), "ride_type": Decimal("3.33")}


@pytest.mark.parametrize(
    ("options", "repeated"),
    [
        ({}, {"first"}),
        ({"window_hours": 169}, {"first", "second"}),
        ({"anchor": "opened_at"}, set()),
    ],
)
def test_repeat_contact_window_is_configurable(tables, options, repeated):
    flagged_df = facts.with_repeats(tables.support_tickets, tables, **options)
    assert {
        row.ticket_id for row in flagged_df.collect() if row.had_repeat_contact
    } == repeated


def test_aggregates_metrics_by_arbitrary_mart_column(tables):
    assert set(
        aggregate_metrics(build_ticket_mart(tables), ["rider_id"]).collect()
    ) == {
        ("R1", 2, 0.5, 1.0, 90.0, 1.0, Decimal("17.76")),
        ("R2", 2, 0.0, 0.0, 0.0, None, Decimal("5")),
    }
