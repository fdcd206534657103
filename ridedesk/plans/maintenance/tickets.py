"""Ticket table maintenance: upserts, resolution repairs and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import is_true
from ridedesk.functions.times import minutes_between
from ridedesk.operators.dedup import last_per_key
from ridedesk.operators.frames import alias_columns, union_all
from ridedesk.operators.ordering import lead_struct, with_window_measures, row_number
from ridedesk.plans import definitions as terms
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.keyed_table import KeyedTable
from ridedesk.sources.schemas import TICKET_COLUMNS
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

CURRENT_TICKETS = "current_tickets"


def upsert_ticket_updates(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert ticket updates, handling late, duplicate and out-of-order records.

    A ticket is replaced only by an ``update_id`` greater than its ``last_update_id``, so batches
    are idempotent and can be applied in any order. Returns the stored table.
    """
    return merge_updates(open_tables(spark, source), TableStore.open(spark, output))


def repair_ticket_resolution(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Backfill missing or invalid resolution times from events and mark the tickets resolved.

    Uses the latest ``resolved`` event at or after ``opened_at``. Returns the repaired rows.
    """
    tables = open_tables(spark, source)
    ticket_table = get_or_create_ticket_table(tables, TableStore.open(spark, output))
    latest_resolutions = (
        tables.support_events.where(F.col("event_type") == "resolved")
        .groupBy("ticket_id")
        .agg(F.max("event_time").alias("resolved_at"))
    )
    repairs = materialize(
        ticket_table.read()
        .where(F.col("resolved_at").isNull() | terms.resolved_before_opened())
        .withColumnsRenamed({"status": "old_status", "resolved_at": "old_resolved_at"})
        .join(latest_resolutions, "ticket_id")
        .where(terms.has_valid_resolution())
        .withColumn("status", F.lit("resolved"))
    )
    ticket_table.upsert(repairs)
    return repairs.select(
        "ticket_id",
        "old_status",
        "old_resolved_at",
        "status",
        "resolved_at",
        minutes_between("opened_at", "resolved_at").alias("resolution_minutes"),
    )


def append_ticket_versions(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write each ticket's original row and its updates as a numbered version history."""
    tables = open_tables(spark, source)
    updates = materialize(tables.ticket_updates.drop("changed_at").distinct())
    # The original row has a null update_id, so it sorts before all updates.
    versions = with_window_measures(
        union_all([tables.support_tickets, updates]),
        ["ticket_id"],
        ["update_id"],
        version_no=row_number(),
        successor=lead_struct("update_id"),
    )
    history = versions.select(
        *TICKET_COLUMNS,
        *alias_columns(
            version_no=F.col("version_no").cast("int"),
            is_current=F.col("successor").isNull(),
        ),
    )
    return TableStore.open(spark, output).write("ticket_history", history)


def get_or_create_ticket_table(tables: Tables, store: TableStore) -> KeyedTable:
    """Open the stored ticket table, initializing it from the source tickets if it doesn't exist."""

    def build_initial_tickets() -> DataFrame:
        return tables.support_tickets.withColumn(
            "last_update_id", F.lit(None).cast("long")
        )

    return KeyedTable.open(
        store, CURRENT_TICKETS, ["ticket_id"], initial=build_initial_tickets
    )


def merge_updates(tables: Tables, store: TableStore) -> DataFrame:
    """Upsert each ticket's latest update if newer than the stored row, and return all tickets."""
    ticket_table = get_or_create_ticket_table(tables, store)
    latest_updates = last_per_key(
        tables.ticket_updates.drop("changed_at"), ["ticket_id"], ["update_id"]
    )
    applied_update_ids = (
        ticket_table.read().select("ticket_id", "last_update_id").dropna()
    )
    ticket_table.upsert(
        latest_updates.join(applied_update_ids, "ticket_id", "left")
        .where(~is_true(F.col("last_update_id") >= F.col("update_id")))
        .withColumn("last_update_id", F.col("update_id"))
    )
    return ticket_table.read()
