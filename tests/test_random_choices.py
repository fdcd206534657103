"""Test that randomized and approximate jobs are unbiased, accurate and deterministic."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ridedesk import TableStore, domain, open_tables
from ridedesk.plans import experiment, operations, preparation, quality
from ridedesk.plans.preparation.triage import DEFAULT_TEAM, SPECIALIST_TEAMS
from ridedesk.plans.quality.faults import FAULT_COUNTS
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    run_named_statement,
    write_tables,
)

RANDOMIZED_JOBS = [
    experiment.assign_experiment_arms,
    preparation.impute_missing_channel,
    preparation.route_escalations,
    preparation.sample_riders_by_segment,
    quality.inject_quality_faults,
]


def assert_count_near_expected(count, expected):
    assert abs(count - expected) <= 3 + 4 * math.sqrt(expected)


@pytest.mark.parametrize("job", RANDOMIZED_JOBS)
def test_randomized_jobs_are_independent_of_input_order(
    spark, awkward, awkward_reordered, job
):
    expected = collect_rows(job(spark, awkward))
    assert expected
    assert_same_rows(job(spark, awkward_reordered), expected)


@pytest.mark.parametrize("job", RANDOMIZED_JOBS)
def test_randomized_jobs_return_no_rows_for_empty_tables(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_eligible_tickets_get_sequential_ids_and_balanced_arms(spark, large_sample):
    eligible = run_sql(
        large_sample,
        f"""FROM support_tickets JOIN trips USING (trip_id)
        WHERE parent_ticket_id IS NULL AND opened_at >= '2026-04-01' AND ride_type = 'AV'
          AND issue_type IN {domain.EXPERIMENT_ISSUE_TYPES} ORDER BY ticket_id""",
    )
    actual = index_by_key(
        experiment.assign_experiment_arms(spark, large_sample), "ticket_id"
    )
    assert {
        ticket_id: (row["assignment_id"], row["assigned_at"])
        for ticket_id, row in actual.items()
    } == {
        row["ticket_id"]: (f"EXP{n:06d}", row["opened_at"])
        for n, row in enumerate(eligible, 1)
    }
    for issue in domain.EXPERIMENT_ISSUE_TYPES:
        ids = [row["ticket_id"] for row in eligible if row["issue_type"] == issue]
        treated_count = sum(
            actual[ticket_id]["experiment_group"] == domain.TREATMENT
            for ticket_id in ids
        )
        assert abs(treated_count - len(ids) / 2) <= 2 * math.sqrt(len(ids))

    tables = open_tables(spark, large_sample)
    phone_tickets_df = tables.support_tickets.where(F.col("channel") == "phone")
    phone_assignments_df = experiment.assign_experiment_arms(
        spark, tables.replacing(support_tickets=phone_tickets_df)
    )
    for row in phone_assignments_df.collect():
        assert row.experiment_group == actual[row.ticket_id]["experiment_group"]


def test_imputed_channels_follow_distribution_per_issue_type(spark, tmp_path):
    channels_by_issue = {
        "mixed": ["phone", "phone", "phone", "email", "PHONE"],
        None: ["in_app_chat"],
        "": ["email"],
        "unheard of": ["fax"],
    }
    tickets = [
        {"ticket_id": f"{issue} {n}", "issue_type": issue, "channel": channel}
        for issue, channels in channels_by_issue.items()
        for n, channel in enumerate(channels + [None] * 1000)
    ]
    input_dir = write_tables(tmp_path, support_tickets=tickets)
    actual = preparation.impute_missing_channel(spark, input_dir).collect()
    probabilities = {"mixed": (0, 0.75, 0.25), None: (1, 0, 0), "": (0, 0, 1)}
    probabilities["unheard of"] = (0.65, 0.2, 0.15)
    assert len(actual) == 4000
    assert all(
        (row.p_chat, row.p_phone, row.p_email) == probabilities[row.issue_type]
        for row in actual
    )
    imputed_counts = Counter((row.issue_type, row.drawn_channel) for row in actual)
    for issue, shares in probabilities.items():
        for channel, share in zip(["in_app_chat", "phone", "email"], shares):
            assert_count_near_expected(imputed_counts[issue, channel], 1000 * share)
            assert share or not imputed_counts[issue, channel]


def test_riders_are_sampled_in_proportion_to_weight(spark, large_sample):
    weights = {"Occasional": 1, "Regular": 2.5, "Frequent": 5}
    riders = [
        r
        for r in run_sql(large_sample, "FROM riders")
        if r["customer_segment"] in weights
    ]
    actual = index_by_key(
        preparation.sample_riders_by_segment(spark, large_sample), "rider_id"
    )
    assert {rider_id: row["weight"] for rider_id, row in actual.items()} == {
        rider["rider_id"]: weights[rider["customer_segment"]] for rider in riders
    }
    assert sum(row["times_drawn"] for row in actual.values()) == len(riders)
    total_weight = sum(row["weight"] for row in actual.values())
    for weight in weights.values():
        draws = [
            row["times_drawn"] for row in actual.values() if row["weight"] == weight
        ]
        assert_count_near_expected(
            sum(draws), len(riders) * len(draws) * weight / total_weight
        )
        assert_count_near_expected(
            draws.count(0), len(draws) * (1 - weight / total_weight) ** len(riders)
        )


def test_escalations_are_load_balanced_within_target_team(spark, large_sample):
    agents_by_team = defaultdict(set)
    for agent in run_sql(large_sample, "FROM agents WHERE active_flag"):
        agents_by_team[agent["support_team"]].add(agent["agent_id"])
    escalated = [
        t for t in run_named_statement(large_sample, "ticket_facts") if t["escalated"]
    ]
    actual = collect_rows(preparation.route_escalations(spark, large_sample))
    assert index_by_key(actual, "ticket_id", value="target_team") == {
        t["ticket_id"]: SPECIALIST_TEAMS.get(t["issue_type"], DEFAULT_TEAM)
        for t in escalated
    }
    for team in {row["target_team"] for row in actual}:
        routed = [row for row in actual if row["target_team"] == team]
        assert not any(row["used_fallback"] for row in routed)
        assert {row["candidate_agents"] for row in routed} == {
            len(agents_by_team[team])
        }
        load_by_agent = Counter(row["agent_id"] for row in routed)
        assert load_by_agent.keys() <= agents_by_team[team]
        for agent in agents_by_team[team]:
            assert_count_near_expected(
                load_by_agent[agent], len(routed) / len(agents_by_team[team])
            )


@pytest.mark.parametrize(("active", "expected"), [(True, (1, "A2")), (None, (0, None))])
def test_escalations_fall_back_to_any_active_agent(spark, tmp_path, active, expected):
    input_dir = write_tables(
        tmp_path,
        support_tickets=[{"ticket_id": "K1", "issue_type": "safety_concern"}],
        support_events=[{"event_id": "E1", "ticket_id": "K1", "escalation_flag": True}],
        agents=[
            {"agent_id": "A1", "support_team": "Safety", "active_flag": False},
            {"agent_id": "A2", "support_team": None, "active_flag": active},
        ],
    )
    routed = preparation.route_escalations(spark, input_dir).collect()
    assert routed == [("K1", "Safety", True, *expected)]


def test_injected_faults_are_detected_and_other_data_is_unchanged(
    spark, awkward, tmp_path
):
    rows_by_fault = defaultdict(dict)
    for row in quality.inject_quality_faults(spark, awkward, tmp_path).collect():
        assert row.issues_after - row.issues_before == FAULT_COUNTS[row.fault]
        rows_by_fault[row.fault][row.row_id] = row.fault_no
    for fault, count in FAULT_COUNTS.items():
        assert sorted(rows_by_fault[fault].values()) == list(range(1, count + 1))

    original = open_tables(spark, awkward)
    faulty = open_tables(spark, TableStore.open(spark, tmp_path / "faulty"))
    expected_tickets = index_by_key(original.support_tickets, "ticket_id")
    for row_id in rows_by_fault["missing_trip"]:
        expected_tickets[row_id]["trip_id"] = None
    for row_id in rows_by_fault["resolved_before_opened"]:
        expected_tickets[row_id]["resolved_at"] = expected_tickets[row_id][
            "opened_at"
        ] - timedelta(hours=2)
    assert index_by_key(faulty.support_tickets, "ticket_id") == expected_tickets
    expected_feedback = index_by_key(original.customer_feedback, "feedback_id")
    for row_id in rows_by_fault["invalid_csat"]:
        expected_feedback[row_id]["csat_score"] = 6
    assert index_by_key(faulty.customer_feedback, "feedback_id") == expected_feedback
    for table, added_count in [("financial_adjustments", 25), ("support_events", 10)]:
        before = Counter(original[table].collect())
        after = Counter(faulty[table].collect())
        assert before <= after and (after - before).total() == added_count
    assert (
        len(index_by_key(faulty.support_events, "event_id"))
        == original.support_events.count() + 10
    )


def test_percentile_estimates_are_within_their_rank_error(spark, large_sample):
    groups = defaultdict(list)
    for ticket in run_named_statement(large_sample, "ticket_facts"):
        if ticket["on_trip"] and ticket["micros"] is not None:
            groups[ticket["ride_type"], ticket["issue_type"]].append(
                ticket["micros"] / 6e7
            )
    estimates_df = operations.approx_resolution_percentiles(spark, large_sample)
    actual = index_by_key(estimates_df, "ride_type", "issue_type")
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key]["resolved_tickets"] == len(values)
        for column, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            estimate = actual[key][column]
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (q + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (q - 0.001) * len(values) - 1
            )


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_approx_distinct_rider_counts_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(
        input_dir,
        """SELECT city, date_trunc('month', requested_at)::DATE AS month_start, count(*) AS trips,
            count(DISTINCT rider_id) AS riders,
            count(DISTINCT rider_id) FILTER (trip_id IN (SELECT trip_id FROM support_tickets))
                AS contacting_riders
        FROM trips WHERE requested_at IS NOT NULL GROUP BY city, ROLLUP (month_start)""",
    )
    actual = index_by_key(
        operations.approx_rider_reach(spark, input_dir), "city", "month_start"
    )
    assert len(actual) == len(exact_counts)
    for expected in exact_counts:
        row = actual[expected["city"], expected["month_start"]]
        assert row["trips"] == expected["trips"]
        for column in ("riders", "contacting_riders"):
            assert row[column] == pytest.approx(expected[column], rel=0.05)
