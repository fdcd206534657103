"""Test streaming jobs across multiple micro-batches, mid-batch failures and restarts."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from ridedesk import TableStore, open_tables, streaming
from ridedesk.runtime.session import overridden
from ridedesk.sources import store as store_module
from ridedesk.sources.csv_lines import route_lines, split_into_tables
from ridedesk.sources.keyed_table import KeyedTable
from ridedesk.sources.schemas import SCHEMAS
from ridedesk.streaming.running import TriggerConfig
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_rows,
    run_named_statement,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_batch_bytes=1)

# Stream name -> (source tables, output table whose write is made to fail after others have succeeded).
STREAMS = {
    "stream_load_csv_files": (["csv_lines"], "trips"),
    "stream_event_validation": (["support_events"], "quarantined_events"),
    "stream_daily_adjustment_totals": (["financial_adjustments"], "totals"),
    "stream_experiment_escalations": (
        ["experiment_assignments", "support_events"],
        "totals",
    ),
    "stream_hourly_team_workload": (["support_events"], "hours/changes"),
    "stream_ticket_state": (["support_events"], "tickets/changes"),
    "stream_repeat_contacts": (["support_tickets"], None),
}


def simulate_crash_before_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after a batch's final write."""
    latest_commit = max(
        output_dir.glob("*/checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def assert_lines_loaded_once(spark, folder, store):
    routed_df = route_lines(open_tables(spark, folder).csv_lines)
    for table, expected_df in split_into_tables(routed_df).items():
        assert_same_rows(
            store.read_appended(f"csv_load/{table}", expected_df.schema), expected_df
        )


def assert_events_sorted_once(spark, folder, store):
    clean, quarantined = (
        store.read_appended(
            f"event_validation/{table}", SCHEMAS["support_events"]
        ).collect()
        for table in ("clean_events", "quarantined_events")
    )
    events = open_tables(spark, folder).support_events.collect()
    assert Counter(clean + quarantined) == Counter(events)
    verdict_counts = run_named_statement(folder, "stream_event_validation")
    assert len(clean) == sum(
        row["event_count"] for row in verdict_counts if row["verdict"] == "ok"
    )


STORED_ROW_CHECKS = {
    "stream_load_csv_files": assert_lines_loaded_once,
    "stream_event_validation": assert_events_sorted_once,
}


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_output_across_batches_and_restarts(
    spark, tmp_path, fail_once, name
):
    sources, failing_table = STREAMS[name]
    rows_by_table = generate_edge_case_tables()
    folder = write_tables(
        tmp_path / "in",
        **rows_by_table | {source: rows_by_table[source][2::3] for source in sources},
    )
    output_dir = tmp_path / "out"

    def run_stream():
        return getattr(streaming, name)(spark, folder, output_dir, ONE_FILE_PER_BATCH)

    run_stream()
    for source in sources:
        add_parquet_file(folder, source, rows_by_table[source][0::3])
        add_parquet_file(folder, source, rows_by_table[source][1::3])
    if failing_table:
        fail_once(failing_table)
        with pytest.raises(StreamingQueryException, match="storage is down"):
            run_stream()
    run_stream()
    simulate_crash_before_commit(output_dir)
    assert_same_rows(run_stream(), run_named_statement(folder, name))
    assert len(list(output_dir.glob("*/checkpoint/commits/[0-9]*"))) == 3
    if name in STORED_ROW_CHECKS:
        STORED_ROW_CHECKS[name](spark, folder, TableStore.open(spark, output_dir))


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if STREAMS[name][1] == "totals"]
)
def test_batch_lists_only_current_and_previous_totals(
    spark, tmp_path, monkeypatch, name
):
    list_calls = []
    original_paths_below = store_module.paths_below

    def spy_paths_below(spark, parent, pattern):
        list_calls.append((parent.rpartition("/")[2], pattern.partition("/")[0]))
        return original_paths_below(spark, parent, pattern)

    monkeypatch.setattr(store_module, "paths_below", spy_paths_below)
    folder = write_tables(tmp_path / "in", files=6, **generate_edge_case_tables())
    totals_df = getattr(streaming, name)(
        spark, folder, tmp_path / "out", ONE_FILE_PER_BATCH
    )
    assert_same_rows(totals_df, run_named_statement(folder, name))
    *batch_list_calls, _ = list_calls
    assert set(batch_list_calls) == {
        ("totals", f"{batch_id:08d}") for batch_id in range(6)
    }
    assert max(Counter(batch_list_calls).values()) <= 4


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if STREAMS[name][1] == "totals"]
)
def test_totals_use_native_stateful_aggregation(spark, awkward, tmp_path, name):
    assert_same_rows(
        getattr(streaming, name)(spark, awkward, tmp_path),
        run_named_statement(awkward, name),
    )
    (checkpoint,) = tmp_path.glob("*/checkpoint")
    operators = spark.read.format("state-metadata").load(str(checkpoint)).collect()
    assert [operator.operatorName for operator in operators] == ["stateStoreSave"]


def test_ticket_with_many_events_counts_once_per_assignment_across_files_and_batches(
    spark, tmp_path
):
    assignment = {
        "ticket_id": "K",
        "experiment_group": "Control",
        "assigned_at": "2026-02-01",
    }
    event = {"ticket_id": "K", "handling_minutes": "1.25"}
    folder = write_tables(tmp_path / "in", files=3, support_events=[event] * 12)
    batches = [
        ("support_events", event, []),
        ("experiment_assignments", assignment, [(10, 0, 0.0, 275)]),
        ("support_events", event | {"escalation_flag": True}, [(10, 10, 1.0, 400)]),
        ("experiment_assignments", assignment, [(20, 20, 1.0, 800)]),
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        for source, row, expected in batches:
            for _ in range(2):
                add_parquet_file(folder, source, [row] * 5)
            totals_df = streaming.stream_experiment_escalations(
                spark, folder, tmp_path / "out"
            )
            assert [totals_row[2:] for totals_row in totals_df.collect()] == expected


def test_repeat_contacts_join_parents_across_batches_with_nulls_and_duplicates(
    spark, tmp_path
):
    def make_tickets(*rows):
        columns = "ticket_id parent_ticket_id rider_id issue_type opened_at resolved_at"
        return make_rows(columns, *rows)

    def make_repeat_contacts(prefix):
        return make_tickets(
            *((f"{prefix}{n}", "P", "R", "other", repeat_date, None) for n in range(40))
        )

    parent_date = "2026-01-01"
    repeat_date = "2026-01-08"
    edge_cases = make_tickets(
        ("twice", "Q", "R", "other", repeat_date, None),
        ("twice", "Q", "R", "other", repeat_date, None),
        ("", "", "", "", parent_date, parent_date),
        (None, "P", "R", "other", repeat_date, parent_date),
        ("no rider", "no rider", None, "other", parent_date, parent_date),
        ("no issue", "no issue", "R", None, parent_date, parent_date),
        ("unopened", "P", "R", "other", None, None),
        ("unresolved", "unresolved", "R", "other", parent_date, None),
        ("too late", "P", "R", "other", f"{repeat_date} 00:00:01", None),
    )
    parents = make_tickets(
        *(
            (ticket_id, None, "R", "other", parent_date, parent_date)
            for ticket_id in "PQQ"
        )
    )
    folder = tmp_path / "in"
    for batch_rows in (
        [],
        make_repeat_contacts("early") + edge_cases,
        parents,
        make_repeat_contacts("late"),
    ):
        add_parquet_file(folder, "support_tickets", batch_rows)
        alerts_df = streaming.stream_repeat_contacts(spark, folder, tmp_path / "out")
    expected_counts = {
        row["ticket_id"]: 1
        for row in make_repeat_contacts("early") + make_repeat_contacts("late")
    }
    assert Counter(row.ticket_id for row in alerts_df.collect()) == expected_counts | {
        "": 1,
        "twice": 4,
    }


def test_compaction_preserves_ticket_state(spark, tmp_path):
    events = generate_edge_case_tables()["support_events"]
    folder = write_tables(
        tmp_path / "in", KeyedTable.max_change_sets + 3, support_events=events
    )
    states_df = streaming.stream_ticket_state(
        spark, folder, tmp_path / "out", ONE_FILE_PER_BATCH
    )
    assert_same_rows(states_df, run_named_statement(folder, "stream_ticket_state"))
    assert len(list(tmp_path.glob("out/*/tickets/snapshots/*"))) == 2


def test_processes_file_with_old_modification_time(spark, tmp_path):
    event = {"ticket_id": "K", "event_time": "2026-01-01"}
    folder = write_tables(tmp_path / "in", support_events=[event | {"event_id": "E1"}])
    streaming.stream_ticket_state(spark, folder, tmp_path / "out")
    add_parquet_file(folder, "support_events", [event | {"event_id": "E2"}])
    os.utime(folder / "support_events.parquet" / "part-1.parquet", (1, 1))
    assert (
        streaming.stream_ticket_state(spark, folder, tmp_path / "out")
        .first()
        .event_count
        == 2
    )


def test_running_stream_replaces_adjustment_when_earlier_version_arrives_late(
    spark, tmp_path
):
    def make_adjustment_rows(created_at, amount):
        return [
            {
                "adjustment_id": "J",
                "created_at": created_at,
                "amount": amount,
                "currency": "USD",
            }
        ]

    def wait_for_batch(batch_id):
        deadline = monotonic() + 120
        while (
            batch_id not in store.versions("adjustment_totals/totals")
            and monotonic() < deadline
        ):
            sleep(0.1)

    folder = write_tables(
        tmp_path / "in", financial_adjustments=make_adjustment_rows("2026-02-02", "9")
    )
    store = TableStore.open(spark, tmp_path / "out")
    job = streaming.stream_daily_adjustment_totals
    trigger = TriggerConfig(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, folder, store, trigger)
        try:
            wait_for_batch(0)
            add_parquet_file(
                folder, "financial_adjustments", make_adjustment_rows("2026-02-01", "5")
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().collect() == [(at("2026-02-01").date(), None, "USD", 1, 5)]
