import pytest
from pyspark.sql import functions as F

from ridedesk import TableStore, open_tables
from ridedesk.plans import maintenance
from ridedesk.plans.maintenance.mart_refresh import get_or_create_ticket_mart
from ridedesk.plans.maintenance.tickets import get_or_create_ticket_table
from ridedesk.plans.marts.layouts import build_ticket_mart
from tests.helpers import (
    assert_same_rows,
    at,
    index_by_key,
    run_named_statement,
    write_tables,
)


def build_update_batches(tables):
    """Yield the tables with each of three update batches, newest first, then replay the second."""
    for min_id, max_id in [(100, 999), (0, 49), (50, 99), (0, 49)]:
        batch = tables.ticket_updates.where(F.col("update_id").between(min_id, max_id))
        yield tables.replacing(ticket_updates=batch)


def test_upsert_handles_out_of_order_and_replayed_batches(spark, awkward, tmp_path):
    for batch in build_update_batches(open_tables(spark, awkward)):
        merged = maintenance.upsert_ticket_updates(spark, batch, tmp_path)
    assert_same_rows(merged, run_named_statement(awkward, "upsert_ticket_updates"))


def test_interrupted_and_repeated_refreshes_match_full_rebuild(
    spark, awkward, tmp_path, fail_once
):
    tables = open_tables(spark, awkward)
    store = TableStore.open(spark, tmp_path)
    latest_batch = next(build_update_batches(tables))
    fail_once("current_ticket_mart/changes")
    with pytest.raises(OSError):
        maintenance.refresh_ticket_mart(spark, latest_batch, store)
    assert maintenance.refresh_ticket_mart(spark, latest_batch, store).count() > 0
    assert maintenance.refresh_ticket_mart(spark, tables, store).count() > 0
    assert maintenance.refresh_ticket_mart(spark, tables, store).count() == 0
    current_tickets = maintenance.upsert_ticket_updates(spark, tables).drop(
        "last_update_id"
    )
    rebuilt_mart = build_ticket_mart(tables.replacing(support_tickets=current_tickets))
    assert_same_rows(get_or_create_ticket_mart(tables, store).read(), rebuilt_mart)


def test_incremental_refresh_reads_no_events_or_adjustments(
    spark, awkward, tmp_path, as_if_large
):
    tables = open_tables(spark, awkward)
    without_updates = tables.replacing(ticket_updates=tables.ticket_updates.limit(0))
    assert (
        maintenance.refresh_ticket_mart(spark, without_updates, tmp_path).count() == 0
    )
    required = ("support_tickets", "ticket_updates", "trips", "customer_feedback")
    changes = maintenance.refresh_ticket_mart(
        spark, {t: tables[t] for t in required}, tmp_path
    )
    assert_same_rows(changes, run_named_statement(awkward, "refresh_ticket_mart"))


def test_reparenting_updates_repeat_contact_flag_on_both_parents(spark, tmp_path):
    base_ticket = {"rider_id": "R", "issue_type": "other"}
    parent = base_ticket | {"opened_at": "2026-06-01", "resolved_at": "2026-06-02"}
    child = base_ticket | {"ticket_id": "child", "opened_at": "2026-06-03"}
    folder = write_tables(
        tmp_path,
        support_tickets=[
            *(
                parent | {"ticket_id": ticket_id}
                for ticket_id in ("old", "new", "same")
            ),
            child | {"parent_ticket_id": "old"},
        ],
        ticket_updates=[
            child | {"update_id": 1, "parent_ticket_id": "new"},
            parent | {"update_id": 2, "ticket_id": "same"},
        ],
    )
    changes = maintenance.refresh_ticket_mart(spark, folder, schema="refresh_test")
    flags = index_by_key(changes, "ticket_id", value="had_repeat_contact")
    assert flags == {"old": 0, "new": 1, "child": 0}
    published = spark.table("refresh_test.mart_ticket_performance")
    assert index_by_key(published, "ticket_id", value="had_repeat_contact") == flags | {
        "same": 0
    }


def test_repairs_are_persisted_and_idempotent(spark, tmp_path):
    def make_resolved_event(time):
        return {
            "event_id": time,
            "ticket_id": "K1",
            "event_type": "resolved",
            "event_time": time,
        }

    open_ticket = {"opened_at": "2026-03-02", "status": "open"}
    folder = write_tables(
        tmp_path / "in",
        support_tickets=[
            open_ticket | {"ticket_id": ticket_id} for ticket_id in ("K1", "K2")
        ],
        support_events=[
            make_resolved_event(time)
            for time in ("2026-03-01", "2026-03-04", "2026-03-03")
        ],
    )
    store = TableStore.open(spark, tmp_path / "out")
    assert maintenance.repair_ticket_resolution(spark, folder, store).collect() == [
        ("K1", "open", None, "resolved", at("2026-03-04"), 2880)
    ]
    stored = get_or_create_ticket_table(open_tables(spark, folder), store).read()
    assert index_by_key(stored, "ticket_id", value="status") == {
        "K1": "resolved",
        "K2": "open",
    }
    assert maintenance.repair_ticket_resolution(spark, folder, store).collect() == []
