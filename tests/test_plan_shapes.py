"""Test physical plan properties that can't be verified from query results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from ridedesk import open_tables
from ridedesk.operators import ordering
from ridedesk.plans import facts, finance, operations, preparation
from ridedesk.plans.marts.layouts import build_ticket_mart
from ridedesk.plans.quality import profiles, suites
from ridedesk.runtime.session import overridden


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_ticket_mart_scans_large_sources_once_with_column_pruning(
    spark, sample, plan_of
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(build_ticket_mart(open_tables(spark, sample)))
    (events_scan,) = find_table_scans(plan, "support_events")
    (adjustments_scan,) = find_table_scans(plan, "financial_adjustments")
    assert "event_id" not in events_scan and "reason" not in adjustments_scan
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(trip_id", plan)) == 2


def test_escalation_filter_is_pushed_down(spark, sample, plan_of):
    tables = open_tables(spark, sample)
    plan = plan_of(facts.with_escalation(tables.support_tickets, tables))
    assert (
        "EqualTo(escalation_flag,true)" in find_table_scans(plan, "support_events")[0]
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample, plan_of):
    plan = plan_of(finance.dedupe_adjustments(spark, sample))
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job", [operations.ticket_event_timeline, preparation.renumber_events]
)
def test_event_numbering_window_is_partitioned_by_slice(
    spark, large_sample, plan_of, job
):
    plan = plan_of(job(spark, large_sample))
    (window_spec,) = re.findall(r"row_number\(\) windowspecdefinition\([^)]*", plan)
    assert "_slice" in window_spec
    assert "NestedLoop" not in plan and "Python" not in plan


def test_planning_scales_to_high_parallelism(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 16)
    monkeypatch.setattr(ordering, "parallelism", lambda spark: 10_000)
    numbered_df = ordering.with_window_measures(
        spark.range(200_000), [], ["id"], place=ordering.row_number()
    )
    assert numbered_df.where(F.col("place") == F.col("id") + 1).count() == 200_000


def test_slice_size_stays_bounded_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 8)
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", 10)
    boundaries = ordering._find_slice_boundaries(spark.range(300_000), [], ["id"])
    assert boundaries.most_cuts_in_a_group == pytest.approx(30_000, rel=0.05)


def test_primary_and_foreign_key_checks_scan_each_table_once(spark, sample, plan_of):
    tables = open_tables(spark, sample)
    assert plan_of(profiles.key_checks(tables)).count("FileScan") == 8
    assert (
        plan_of(suites.count_rule_violations(tables, with_nulls=True)).count("FileScan")
        == 10
    )
