"""Ticket triage: compensation likelihood scoring and escalation routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.draws import random_position
from ridedesk.functions.scoring import RuleScore, lookup_value
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.ordering import with_window_measures, row_number
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables

# Scoring rules for the likelihood of a refund and of an appeasement credit.
REFUND_SCORE = RuleScore(
    base=0.08,
    base_by_category={
        "payment_issue": 0.45,
        "cancellation_issue": 0.40,
        "trip_status_issue": 0.30,
        "pickup_issue": 0.20,
        "safety_concern": 0.20,
        "dropoff_issue": 0.18,
        "vehicle_access_issue": 0.18,
        "route_issue": 0.15,
        "lost_item": 0.05,
    },
    increments={"hard": 0.08, "escalated": 0.05, "repeat": 0.07, "slow": 0.05},
    cap=0.75,
)
APPEASEMENT_SCORE = RuleScore(
    base=0.03,
    increments={"hard": 0.10, "escalated": 0.08, "repeat": 0.10, "slow": 0.07},
    cap=0.45,
)

# Escalation team for each issue type.
SPECIALIST_TEAMS = {
    "payment_issue": "Payments",
    "safety_concern": "Safety",
    "pickup_issue": "AV Specialist",
    "vehicle_access_issue": "AV Specialist",
    "trip_status_issue": "AV Specialist",
    "route_issue": "AV Specialist",
}
DEFAULT_TEAM = "General Support"

_ALL_AGENTS_POOL = "all active agents"


def ticket_rule_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every ticket's likelihood of a refund and of a credit with additive, capped rules."""
    tables = open_tables(spark, source)
    conditions = {
        "hard": terms.is_high_priority(),
        "escalated": F.col("was_escalated") == 1,
        "repeat": ~terms.is_primary(),
        "slow": terms.is_slow(),
    }
    return facts.with_escalation(tables.support_tickets, tables).select(
        "ticket_id",
        *alias_columns(
            refund_score=REFUND_SCORE.score("issue_type", conditions),
            appeasement_score=APPEASEMENT_SCORE.score("issue_type", conditions),
        ),
    )


def route_escalations(
    spark: SparkSession, source: Source, seed: int = domain.SEED
) -> DataFrame:
    """Route each escalated ticket to a uniformly sampled active agent on its specialist team.

    Falls back to the pool of all active agents if the team has none.
    """
    tables = open_tables(spark, source)
    pools = {*SPECIALIST_TEAMS.values(), DEFAULT_TEAM, _ALL_AGENTS_POOL}
    agent_pools = F.array_distinct(F.array("support_team", F.lit(_ALL_AGENTS_POOL)))
    pool_members = (
        tables.agents.where(F.col("active_flag"))
        .select("agent_id", F.explode(agent_pools).alias("pool"))
        .where(F.col("pool").isin(*pools))
    )
    pool_sizes = dict(pool_members.groupBy("pool").count().take(len(pools)))
    indexed_agents = with_window_measures(
        pool_members, ["pool"], ["agent_id"], seat=row_number()
    )

    team = F.col("target_team")
    sampled_index = random_position(
        "ticket_id", "routing", seed, F.col("candidate_agents")
    )
    return (
        facts.with_escalation(tables.support_tickets, tables)
        .where(F.col("was_escalated") == 1)
        .withColumn(
            "target_team", lookup_value("issue_type", SPECIALIST_TEAMS, DEFAULT_TEAM)
        )
        .withColumn("used_fallback", ~team.isin(list(pool_sizes)))
        .withColumn(
            "pool", F.when(F.col("used_fallback"), _ALL_AGENTS_POOL).otherwise(team)
        )
        .withColumn(
            "candidate_agents", lookup_value("pool", pool_sizes, 0).cast("long")
        )
        .withColumn("seat", sampled_index)
        .join(indexed_agents, ["pool", "seat"], "left")
        .select(
            "ticket_id", "target_team", "used_fallback", "candidate_agents", "agent_id"
        )
    )
