"""Test reporting period filters, per-experiment results and analyses of published marts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ridedesk import TableStore, attach_marts, open_tables
from ridedesk.cli import main
from ridedesk.plans import experiment, marts, root_cause
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_rows,
    run_named_statement,
    write_tables,
)


@pytest.fixture(scope="module")
def two_trials(tmp_path_factory):
    """Write two experiments: treatment prevents escalations in one and causes them in the other."""
    units = [
        (name, arm, n)
        for name in ("helps", "hurts")
        for arm in (0, 1)
        for n in range(20)
    ]
    ids = [f"{name} {arm} {n}" for name, arm, n in units]
    assignments = [
        (i, i, name, ("Control", "Treatment")[arm], n < 18)
        for i, (name, arm, n) in zip(ids, units)
    ]
    return write_tables(
        tmp_path_factory.mktemp("trials"),
        support_tickets=make_rows("ticket_id", *zip(ids)),
        support_events=[
            {
                "event_id": i,
                "ticket_id": i,
                "escalation_flag": n < 15 and arm == (name == "hurts"),
            }
            for i, (name, arm, n) in zip(ids, units)
        ],
        experiment_assignments=make_rows(
            "assignment_id ticket_id experiment_name experiment_group eligibility_flag",
            *assignments,
            ("unnamed", ids[0], None, "Holdout", True),
        ),
    )


def test_experiments_are_scored_separately_from_published_mart(
    spark, two_trials, tmp_path
):
    marts.mart_experiment_performance(spark, two_trials, tmp_path, "two_trials")
    mart_files = spark.table("two_trials.mart_experiment_performance").inputFiles()
    raw_tables = {
        "experiment_assignments": open_tables(spark, two_trials).experiment_assignments
    }

    scores_df = experiment.score_published_experiments(
        spark, raw_tables, marts=tmp_path
    )
    escalations_df = scores_df.where(F.col("metric") == "was_escalated").select(
        "experiment_name",
        "control_n",
        "excluded_assignments",
        F.round("effect", 2),
        "verdict",
    )
    assert set(escalations_df.collect()) == {
        ("helps", 18, 4, -83.33, "better"),
        ("hurts", 18, 4, 83.33, "worse"),
        (None, 0, 1, None, "unclear"),
    }
    scorecard_df = experiment.experiment_scorecard(
        spark, raw_tables, marts=tmp_path, experiment="hurts", eligible_only=True
    ).drop("significant")
    assert_same_rows(
        scores_df.where("experiment_name = 'hurts'").select(scorecard_df.columns),
        scorecard_df,
    )
    assert (
        spark.table("two_trials.mart_experiment_performance").inputFiles() == mart_files
    )


def test_cli_filters_by_experiment(spark, two_trials, tmp_path):
    job = "experiment_proportion_tests"
    options = ["--set", "experiment=helps", "eligible_only=true"]
    main(["run", job, "--input", str(two_trials), "--output", str(tmp_path), *options])
    result = index_by_key(
        TableStore.open(spark, tmp_path).read(f"results/{job}"), "metric"
    )
    assert list(result["was_escalated"].values())[1:5] == [18, 15, 18, 0]


def test_stored_marts_can_be_attached_and_queried_without_raw_tables(
    spark, awkward, tmp_path
):
    marts.publish_analytics_marts(spark, awkward, tmp_path, "first_session")
    assert len(attach_marts(spark, tmp_path, "later_session")) == 3
    mart_name = "mart_ticket_performance"
    assert_same_rows(
        spark.table(f"later_session.{mart_name}"),
        run_named_statement(awkward, mart_name),
    )
    for job in (marts.reporting_period_kpis, marts.support_metrics_cube):
        assert_same_rows(
            job(spark, {}, marts=tmp_path), run_named_statement(awkward, job.__name__)
        )


def test_period_filter_includes_trips_with_their_tickets_and_all_repeat_contacts(
    spark, tmp_path
):
    base_ticket = {"rider_id": "R", "issue_type": "other", "opened_at": "2026-04-02"}
    input_dir = write_tables(
        tmp_path / "in",
        trips=make_rows(
            "trip_id requested_at trip_status",
            ("first", "2026-03-01", "completed"),
            ("last", "2026-03-31 23:59:59", "completed"),
            ("failed", "2026-03-15", "failed"),
            ("later", "2026-04-01", "completed"),
        ),
        support_tickets=[
            base_ticket
            | {"ticket_id": "in", "trip_id": "last", "resolved_at": "2026-04-02"},
            base_ticket
            | {"ticket_id": "out", "trip_id": "later", "parent_ticket_id": "in"},
        ],
        customer_feedback=make_rows("ticket_id csat_score", ("in", 5), ("out", 1)),
    )
    command = [
        "run",
        "support_kpi_report",
        "--input",
        str(input_dir),
        "--output",
        str(tmp_path),
    ]
    period_options = ["first_day=2026-03-01", "last_day=2026-03-31"]
    main([*command, "--set", *period_options, "trip_statuses=completed"])
    kpis = TableStore.open(spark, tmp_path).read("support_kpis").first()
    assert kpis == (2, 1, 500, 1, 1, 100, 1, 0, 0, 1, 1, 100)
    city_report_df = root_cause.city_driver_report(
        spark, input_dir, last_day=date(2026, 3, 31)
    )
    city = city_report_df.first()
    assert (city.trips, city.support_tickets, city.repeat_contact_rate_pct) == (
        3,
        1,
        100,
    )
