"""Incremental refresh of the stored ticket mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.operators.frames import union_all
from ridedesk.operators.joins import filter_by_keys
from ridedesk.plans import facts
from ridedesk.plans.maintenance.tickets import merge_updates
from ridedesk.plans.marts.layouts import build_ticket_mart
from ridedesk.plans.marts.publishing import publish_marts
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.keyed_table import KeyedTable
from ridedesk.sources.schemas import TICKET_COLUMNS
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, Tables, open_tables

CURRENT_TICKET_MART = "current_ticket_mart"


def refresh_ticket_mart(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    schema: str | None = None,
) -> DataFrame:
    """Apply ticket updates to the stored ticket mart and return the inserted and updated rows.

    Only updated tickets and their previous and current parents are rebuilt, and only changed rows
    are written. The result matches a full rebuild, even after an interrupted refresh.
    Events and adjustments are aggregated once, during the initial build, and never read again.
    If ``schema`` is set, all three marts are then published to it from the refreshed rows.
    """
    store = TableStore.open(spark, output)
    rollup_store = store.within(f"{CURRENT_TICKET_MART}/rollups").at(0)
    tables = facts.materialize_shared_rollups(open_tables(spark, source), rollup_store)
    mart = get_or_create_ticket_mart(tables, store)
    old_mart = mart.read()

    # The mart keeps its own copy of the tickets so updates by other jobs can't leave it out of sync.
    tickets = merge_updates(tables, store.within(CURRENT_TICKET_MART)).select(
        TICKET_COLUMNS
    )
    affected_ids = materialize(
        _find_affected_ids(tables.ticket_updates, old_mart, tickets)
    )
    row_struct = F.struct(*old_mart.columns)
    old_rows = old_mart.select("ticket_id", row_struct.alias("before"))
    old_rows = old_rows.join(affected_ids, "ticket_id", "left_semi")
    change_type = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        _rebuild_mart_rows(tables, tickets, affected_ids)
        .join(old_rows, "ticket_id", "left")
        .where(~row_struct.eqNullSafe(F.col("before")))
        .withColumn("change_type", change_type)
        .drop("before")
    )
    mart.upsert(changes)
    if schema:
        publish_marts(tables, store, schema, mart.read())
    return changes.select(
        "ticket_id",
        "change_type",
        "trip_id",
        "ride_type",
        "issue_type",
        "status",
        "had_repeat_contact",
        "resolution_minutes",
        "total_support_cost",
    )


def get_or_create_ticket_mart(tables: Tables, store: TableStore) -> KeyedTable:
    """Open the stored ticket mart, running a full build if it doesn't exist yet."""
    return KeyedTable.open(
        store, CURRENT_TICKET_MART, ["ticket_id"], lambda: build_ticket_mart(tables)
    )


def _find_affected_ids(
    updates: DataFrame, old_tickets: DataFrame, new_tickets: DataFrame
) -> DataFrame:
    """Return the IDs of updated tickets and of parents whose repeat contact flag may change."""
    id_cols = ["ticket_id", "parent_ticket_id"]
    parent_links = union_all([old_tickets.select(id_cols), new_tickets.select(id_cols)])
    affected_links = parent_links.join(
        updates.select("ticket_id").distinct(), "ticket_id", "left_semi"
    )
    return (
        affected_links.select(F.explode(F.array(*id_cols)).alias("ticket_id"))
        .dropna()
        .distinct()
    )


def _rebuild_mart_rows(
    tables: Tables, tickets: DataFrame, ticket_ids: DataFrame
) -> DataFrame:
    """Rebuild the mart rows for ``ticket_ids``, filtering the inputs to the relevant rows."""
    derived_tables = {
        builder: tables.derive(builder).join(ticket_ids, "ticket_id", "left_semi")
        for builder in facts.EXPENSIVE_ROLLUPS
    }
    repeat_tickets = tickets.dropna(subset="parent_ticket_id")
    derived_tables[facts.repeat_tickets] = filter_by_keys(
        repeat_tickets, ticket_ids.toDF("parent_ticket_id")
    )
    filtered_tables = tables.replacing(
        support_tickets=materialize(tickets.join(ticket_ids, "ticket_id", "left_semi")),
        customer_feedback=filter_by_keys(tables.customer_feedback, ticket_ids),
    )
    return build_ticket_mart(filtered_tables.reusing(derived_tables))
