"""What is known about a ticket, added to it one source at a time.

Each ``with_...`` function keeps the grain of the tickets that it is given. Events, adjustments and
answers are reduced to one row per ticket before they are joined, so no join fans out and a ticket
with millions of events shrinks to a row per task before the shuffle. All of these roll-ups end up
partitioned by ticket, so any number of them costs the tickets a single shuffle; add the trip first.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import flag, coalesce_zero, total, to_report_decimal
from ridedesk.operators.dedup import first_per_key
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.runtime.session import run_concurrently
from ridedesk.sources.store import TableStore
from ridedesk.sources.tables import Tables


def deduplicate_adjustments(adjustments: DataFrame, *columns: str) -> DataFrame:
    """The version of each adjustment that counts, the first created, narrowed to ``columns``."""
    wanted = {"adjustment_id", "created_at", *(columns or adjustments.columns)}
    narrow = adjustments.select(
        [name for name in adjustments.columns if name in wanted]
    )
    return first_per_key(narrow, ["adjustment_id"], ["created_at"])


def adjustments_per_ticket(tables: Tables) -> DataFrame:
    """``refund_cost``, ``appeasement_cost`` and the all-type ``adjustment_cost`` per ticket id."""
    return (
        deduplicate_adjustments(
            tables.financial_adjustments, "ticket_id", "adjustment_type", "amount"
        )
        .groupBy("ticket_id")
        .agg(
            *alias_columns(
                refund_cost=total("amount", where=terms.is_refund()),
                appeasement_cost=total("amount", where=terms.is_appeasement()),
                adjustment_cost=total("amount"),
            )
        )
    )


def effort_per_ticket(tables: Tables) -> DataFrame:
    """``was_escalated``, ``total_handling_minutes`` and ``labor_60ths`` per ticket id."""
    rated_events = with_agent(tables.support_events, tables, "cost_per_hour")
    return _aggregate_by_ticket(
        rated_events, **_handling_aggregates(), labor_60ths=F.sum(terms.labor_60ths())
    )


EXPENSIVE_ROLLUPS = (effort_per_ticket, adjustments_per_ticket)


def repeat_tickets(tables: Tables) -> DataFrame:
    """The tickets that name a parent."""
    return tables.support_tickets.where(~terms.is_primary())


def materialize_shared_rollups(tables: Tables, store: TableStore) -> Tables:
    """Store the two costly roll-ups once, for all the jobs that are given the returned tables."""

    def stored(build: Callable[[Tables], DataFrame]) -> DataFrame:
        name = build.__name__
        return (
            store.read(name)
            if store.has_committed(name)
            else store.write(name, build(tables))
        )

    return tables.reusing(run_concurrently(store.spark, stored, EXPENSIVE_ROLLUPS))


def with_agent(
    events: DataFrame, tables: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Add columns of each event's agent; ``how="inner"`` drops events without a known agent."""
    return lookup_join(
        events, tables.agents.select("agent_id", *columns), "agent_id", how
    )


def with_trip(
    tickets: DataFrame, tables: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Add columns of each ticket's trip; ``how="inner"`` drops tickets without a known trip."""
    trips = tables.trips.select("trip_id", *columns)
    return lookup_join(
        tickets, trips, "trip_id", how, tables.support_tickets, row_id="ticket_id"
    )


def with_escalation(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``was_escalated``, reading only the escalating events."""
    escalations = tables.support_events.where(F.col("escalation_flag"))
    return _with_totals(
        tickets, _aggregate_by_ticket(escalations, was_escalated=_was_escalated())
    )


def with_handling(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``was_escalated`` and ``total_handling_minutes``, whoever did the handling."""
    return _with_totals(
        tickets, _aggregate_by_ticket(tables.support_events, **_handling_aggregates())
    )


def with_adjustments(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add the columns of :func:`adjustments_per_ticket`."""
    return _with_totals(tickets, tables.derive(adjustments_per_ticket))


def with_costs(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add the columns of :func:`with_handling` and :func:`with_adjustments`, and exact costs.

    ``labor_60ths`` counts the events of known agents. ``cost_60ths`` adds adjustments of every
    type, as the reports do; ``mart_cost_60ths`` only refunds and credits, as the marts do.
    """
    effort = tables.derive(effort_per_ticket)
    labor = F.col("labor_60ths")
    paid_back = F.col("refund_cost") + F.col("appeasement_cost")
    return with_adjustments(_with_totals(tickets, effort), tables).withColumns(
        {
            "cost_60ths": labor + terms.to_60ths("adjustment_cost"),
            "mart_cost_60ths": labor + terms.to_60ths(paid_back),
        }
    )


def itemized_costs() -> dict[str, Column]:
    """The cost columns of the marts over :func:`with_costs`, each rounded from its exact value."""
    return {
        "agent_labor_cost": terms.to_rounded_dollars("labor_60ths"),
        "refund_cost": to_report_decimal("refund_cost"),
        "appeasement_cost": to_report_decimal("appeasement_cost"),
        "total_support_cost": terms.to_rounded_dollars("mart_cost_60ths"),
    }


def with_loose_repeat(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``loose_repeat``: 1 if any ticket at all names this one as its parent."""
    parents = tables.derive(repeat_tickets).select(
        F.col("parent_ticket_id").alias("ticket_id")
    )
    return _with_totals(
        tickets, parents.distinct().withColumn("loose_repeat", F.lit(1))
    )


def with_repeats(
    tickets: DataFrame,
    tables: Tables,
    window_hours: int = domain.REPEAT_WINDOW_HOURS,
    anchor: str = "resolved_at",
) -> DataFrame:
    """Add ``child_tickets``, ``strict_child_tickets`` and the strict ``had_repeat_contact``.

    A strict child has its parent's rider and issue type and opened within the window that starts
    at the parent's ``anchor`` time.
    """
    children = tables.derive(repeat_tickets).select(
        F.col("parent_ticket_id").alias("ticket_id"),
        F.struct("rider_id", "issue_type", "opened_at").alias("child"),
    )
    parents = tables.support_tickets.select(
        "ticket_id", "rider_id", "issue_type", anchor
    )
    is_strict = (
        (F.col("child.rider_id") == F.col("rider_id"))
        & (F.col("child.issue_type") == F.col("issue_type"))
        & terms.in_repeat_window("child.opened_at", anchor, window_hours)
    )
    counts = _aggregate_by_ticket(
        lookup_join(children, parents, "ticket_id", "inner"),
        child_tickets=F.count("*"),
        strict_child_tickets=F.count_if(is_strict),
    )
    repeated = flag(F.col("strict_child_tickets") > 0)
    return _with_totals(tickets, counts).withColumn("had_repeat_contact", repeated)


def with_csat(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``csat_score`` and ``csat_satisfied`` from the last valid answer; null without one."""
    answers = tables.customer_feedback.where(terms.has_valid_score())
    last_answer = _aggregate_by_ticket(
        answers, csat_score=F.max_by("csat_score", "feedback_id")
    )
    answered = tickets.join(last_answer, "ticket_id", "left")
    return answered.withColumn("csat_satisfied", terms.is_satisfied().cast("int"))


def with_response_counts(tickets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``valid_responses`` and ``satisfied_responses``, second answers included."""
    answers = tables.customer_feedback.where(terms.has_valid_score())
    counts = _aggregate_by_ticket(
        answers,
        valid_responses=F.count("*"),
        satisfied_responses=F.count_if(terms.is_satisfied()),
    )
    return _with_totals(tickets, counts)


def _was_escalated() -> Column:
    return F.max(flag("escalation_flag"))


def _handling_aggregates() -> dict[str, Column]:
    return {
        "was_escalated": _was_escalated(),
        "total_handling_minutes": F.sum("handling_minutes"),
    }


def _aggregate_by_ticket(rows: DataFrame, **aggregates: Column) -> DataFrame:
    return rows.groupBy("ticket_id").agg(*alias_columns(**aggregates))


def _with_totals(tickets: DataFrame, totals: DataFrame) -> DataFrame:
    """Join per-ticket totals, which are 0 for tickets that have none."""
    filled = {
        name: coalesce_zero(name) for name in totals.columns if name != "ticket_id"
    }
    return tickets.join(totals, "ticket_id", "left").withColumns(filled)
