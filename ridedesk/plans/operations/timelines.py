"""Ticket event timelines. The number of events per ticket is unbounded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import to_report_decimal
from ridedesk.functions.times import minutes_between
from ridedesk.operators.frames import alias_columns, union_all
from ridedesk.operators.ordering import (
    WindowMeasure,
    with_window_measures,
    row_number,
    lag_struct,
    running_min,
    running_sum,
)
from ridedesk.sources.tables import Source, Tables, open_tables


def ticket_event_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Number each ticket's events and compute gaps, elapsed time and cumulative handling time."""
    events = _sequence_ticket_events(
        open_tables(spark, source),
        ticket_column="opened_at",
        place=row_number(),
        before=lag_struct("event_time"),
        handling=running_sum("handling_minutes"),
    )
    return events.select(
        "event_id",
        "ticket_id",
        "event_time",
        "event_type",
        *alias_columns(
            step_no=F.col("place") - 1,
            gap_minutes=minutes_between(
                F.coalesce("before.event_time", "opened_at"), "event_time"
            ),
            elapsed_minutes=minutes_between("opened_at", "event_time"),
            handling_to_date=to_report_decimal("handling"),
        ),
    )


def event_transition_times(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate wait times and agent handovers by issue type and event type transition."""
    events = _sequence_ticket_events(
        open_tables(spark, source),
        ticket_column="issue_type",
        before=lag_struct("event_time", "event_type", "agent_id"),
    )
    return (
        events.where(F.col("before.event_time").isNotNull())
        .withColumn("wait", minutes_between("before.event_time", "event_time"))
        .groupBy(
            "issue_type",
            *alias_columns(
                from_type=F.col("before.event_type"), to_type=F.col("event_type")
            ),
        )
        .agg(
            *alias_columns(
                transitions=F.count("*"),
                tickets=F.count_distinct("ticket_id"),
                handovers=F.count_if(F.col("agent_id") != F.col("before.agent_id")),
                avg_wait_minutes=F.avg("wait"),
                max_wait_minutes=F.max("wait"),
            )
        )
    )


def _sequence_ticket_events(
    tables: Tables, ticket_column: str, **measures: WindowMeasure
) -> DataFrame:
    """Compute window measures over each known ticket's timestamped events, ordered by time.

    Each ticket is unioned in as a header row with a null timestamp, so it sorts first and its
    ``ticket_column`` is forward-filled. This avoids a join that would shuffle all events again.
    """
    header_rows = tables.support_tickets.select(
        "ticket_id", F.struct(ticket_column).alias("head")
    )
    valid_events = tables.support_events.dropna(subset=["ticket_id", "event_time"])
    windowed = with_window_measures(
        union_all([valid_events, header_rows]),
        ["ticket_id"],
        ["event_time", "event_id"],
        ticket=running_min("head"),
        **measures,
    )
    return windowed.dropna(subset=["ticket", "event_time"]).select("*", "ticket.*")
