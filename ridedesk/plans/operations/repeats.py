"""Repeat contact detection under each definition, and tracing of repeat ticket chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import flag, coalesce_zero
from ridedesk.functions.times import MICROS_PER_HOUR, epoch_micros
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.operators.hierarchy import trace_roots
from ridedesk.operators.joins import lookup_join
from ridedesk.operators.ordering import with_next_by_time
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables


def ticket_repeat_flags(
    spark: SparkSession, source: Source, window_hours: int = domain.REPEAT_WINDOW_HOURS
) -> DataFrame:
    """Flag each ticket under the loose and strict repeat definitions to help reconcile reports."""
    tables = open_tables(spark, source)
    return facts.with_repeats(tables.support_tickets, tables, window_hours).select(
        "ticket_id",
        "child_tickets",
        "strict_child_tickets",
        *alias_columns(
            loose_repeat=flag(F.col("child_tickets") > 0),
            strict_repeat=F.col("had_repeat_contact"),
        ),
    )


def rider_repeat_contacts(
    spark: SparkSession, source: Source, window_hours: int = domain.REPEAT_WINDOW_HOURS
) -> DataFrame:
    """Find each ticket's follow-up within ``window_hours`` (default 7 days), ignoring parent links.

    Each ticket is ordered within two partitions: (rider, trip) and (rider, issue type). Its
    follow-up is the earlier of its two successors, which avoids a self-join on rider.
    """
    tickets = open_tables(spark, source).support_tickets
    match_keys = unpivot_values(
        {0: F.col("trip_id"), 1: F.col("issue_type")}, "kind", "topic"
    )
    keyed_tickets = tickets.select(
        "ticket_id", "rider_id", epoch_micros("opened_at").alias("opened"), match_keys
    ).dropna()
    partition_cols = ["rider_id", "kind", "topic"]
    with_next = with_next_by_time(
        keyed_tickets, partition_cols, "opened", "ticket_id", "next"
    )

    gap_micros = F.col("next.opened") - F.col("opened")
    follow_ups = (
        with_next.where(gap_micros <= window_hours * MICROS_PER_HOUR)
        .groupBy("ticket_id")
        .agg(F.min(F.struct(gap_micros.alias("wait"), "next.ticket_id")).alias("next"))
    )
    return tickets.join(follow_ups, "ticket_id", "left").select(
        "ticket_id",
        *alias_columns(
            had_repeat_contact=flag(F.col("next").isNotNull()),
            next_ticket_id=F.col("next.ticket_id"),
            hours_to_next=F.col("next.wait") / MICROS_PER_HOUR,
        ),
    )


def repeat_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each ticket to its root ticket, flagging broken parent links and cycles."""
    tickets = open_tables(spark, source).support_tickets
    hierarchy = trace_roots(tickets, "ticket_id", "parent_ticket_id")
    repeat_counts = (
        hierarchy.where(F.col("depth") > 0)
        .groupBy("root")
        .agg(F.count("*").alias("repeats"))
    )
    return lookup_join(hierarchy, repeat_counts, "root").select(
        *alias_columns(
            ticket_id=F.col("node"),
            chain_state=F.col("state"),
            root_ticket_id=F.col("root"),
            depth=F.col("depth").cast("int"),
            chain_tickets=F.when(
                F.col("root").isNotNull(), coalesce_zero("repeats") + 1
            ),
        )
    )
