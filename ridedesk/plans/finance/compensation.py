"""Customer satisfaction for tickets with and without refunds or credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import ratio, total, to_report_decimal
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables

# Peer groups are defined by these columns and by whether the ticket is primary.
PEER_COLUMNS = (
    "issue_type",
    "city",
    "ride_type",
    "channel",
    "priority",
    "was_escalated",
)


def compensation_and_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the CSAT of compensated tickets with that of their uncompensated peers.

    Only resolved tickets are included. A compensated ticket is matched if both it and at least one
    uncompensated peer have a survey response. Where ``csat_rate`` barely exceeds
    ``peer_csat_rate``, reducing compensation may have little effect on satisfaction.
    CSAT is averaged per peer group, which avoids a pairwise self-join.
    """
    tables = open_tables(spark, source)
    tickets = tables.support_tickets.where(terms.has_valid_resolution())
    tickets = facts.with_escalation(
        facts.with_trip(tickets, tables, "city", "ride_type"), tables
    )
    tickets = facts.with_csat(facts.with_adjustments(tickets, tables), tables)

    amount = F.col("refund_cost") + F.col("appeasement_cost")
    satisfied = F.col("csat_satisfied")
    is_compensated = amount > 0
    is_compensated_with_csat = is_compensated & satisfied.isNotNull()
    peer_groups = tickets.groupBy(*PEER_COLUMNS, terms.is_primary()).agg(
        *alias_columns(
            paid=F.count_if(is_compensated),
            cost=total(amount, where=is_compensated),
            answered=F.count_if(is_compensated_with_csat),
            answered_cost=total(amount, where=is_compensated_with_csat),
            satisfied=total(satisfied, where=is_compensated),
            peer_rate=F.avg(F.when(~is_compensated, satisfied)),
        )
    )
    has_peers = F.col("peer_rate").isNotNull()
    matched_count = total("answered", where=has_peers)
    return (
        peer_groups.where(F.col("paid") > 0)
        .groupBy("issue_type")
        .agg(
            *alias_columns(
                compensated_tickets=total("paid"),
                compensation_cost=to_report_decimal(total("cost")),
                answered_tickets=total("answered"),
                matched_tickets=matched_count,
                csat_rate=ratio(total("satisfied", where=has_peers), matched_count),
                peer_csat_rate=ratio(
                    total(F.col("answered") * F.col("peer_rate")), matched_count
                ),
                avg_compensation=ratio(
                    total("answered_cost", where=has_peers), matched_count
                ),
            )
        )
    )
