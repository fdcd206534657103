"""Predictive models for tickets. Scoring uses native column expressions, with no Python UDFs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import clip, flag, ratio
from ridedesk.functions.times import midnight
from ridedesk.operators import regression
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import composite_key, lookup_join
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.tables import Source, open_tables

# The escalation model trains on tickets opened before this date and scores the rest.
SCORING_START = date(2026, 6, 1)

# All of these features are available when a ticket is opened.
RISK_FACTORS = (
    "issue_type",
    "channel",
    "priority",
    "is_repeat",
    "ride_type",
    "trip_status",
    "support_team",
    "tenure_years",
)
SENIOR_TENURE_YEARS = 3

RESPONSE_FACTORS = ("channel", "issue_type", "priority", "was_escalated")

# Prior strength: the cell size at which observed and predicted response rates have equal weight.
RESPONSE_PRIOR_TICKETS = 100

# Caps the inverse probability weight of a response at 100.
MIN_RESPONSE_PROBABILITY = 0.01

# Ridge penalty, equivalent to a prior standard deviation of about 0.45 on the log-odds scale.
PENALTY = 5.0


def learn_escalation_risk(
    spark: SparkSession, source: Source, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train on past tickets and score new ones for escalation risk using open-time features."""
    tables = open_tables(spark, source)
    initial_agents = tables.agents.select(
        F.col("agent_id").alias("initial_agent_id"),
        "support_team",
        clip(F.floor(F.col("tenure_months") / 12), 0, SENIOR_TENURE_YEARS).alias(
            "tenure_years"
        ),
    )
    dated_tickets = tables.support_tickets.where(F.col("opened_at").isNotNull())
    enriched = facts.with_trip(dated_tickets, tables, "ride_type", "trip_status")
    enriched = lookup_join(
        enriched,
        initial_agents,
        "initial_agent_id",
        keys_like=dated_tickets,
        row_id="ticket_id",
    )
    tickets = materialize(
        facts.with_escalation(enriched, tables)
        .withColumn("is_repeat", ~terms.is_primary())
        .withColumn("is_past", F.col("opened_at") < midnight(scoring_start))
        .select("ticket_id", "is_past", "was_escalated", *RISK_FACTORS)
    )
    cells = regression.aggregate_cells(
        tickets.where("is_past"), RISK_FACTORS, "was_escalated"
    )
    risk = regression.fitted_probability(
        cells, regression.hashed_terms(RISK_FACTORS), PENALTY
    )
    scoring_set = tickets.where(~F.col("is_past"))
    return scoring_set.select(
        "ticket_id", "was_escalated", risk.alias("escalation_risk")
    )


def learn_csat_response_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate CSAT survey response propensity and compute inverse probability weights.

    An additive model provides a prior for each factor combination. The prior is blended with the
    combination's observed response rate, which gains weight as its ticket count grows.
    """
    tables = open_tables(spark, source)
    resolved = tables.support_tickets.where(terms.has_valid_resolution())
    tickets = materialize(
        facts.with_response_counts(
            facts.with_escalation(resolved, tables), tables
        ).select(
            "ticket_id",
            *RESPONSE_FACTORS,
            flag(F.col("valid_responses") > 0).alias("responded")
        )
    )
    cells = regression.aggregate_cells(tickets, RESPONSE_FACTORS, "responded")
    levels = regression.hashed_terms(RESPONSE_FACTORS)
    prior_responses = (
        regression.fitted_probability(cells, levels, PENALTY) * RESPONSE_PRIOR_TICKETS
    )
    responses = F.col("outcome_sum") + prior_responses
    smoothed_rate = responses / (F.col("row_count") + RESPONSE_PRIOR_TICKETS)
    cell_key = composite_key(*RESPONSE_FACTORS).alias("cell")
    propensities = cells.select(
        cell_key,
        clip(smoothed_rate, MIN_RESPONSE_PROBABILITY, 1.0).alias(
            "response_probability"
        ),
    )
    return (
        lookup_join(tickets.select("*", cell_key), propensities, "cell")
        .select(
            "ticket_id", "channel", "was_escalated", "responded", "response_probability"
        )
        .withColumn("weight", F.col("responded") / F.col("response_probability"))
    )


def csat_corrected_for_response(spark: SparkSession, source: Source) -> DataFrame:
    """Compute CSAT per channel, both as observed and corrected for nonresponse bias.

    The corrected rate weights each ticket's response using :func:`learn_csat_response_weights`.
    ``effective_responses`` is the Kish effective sample size of the weighted responses.
    """
    tables = open_tables(spark, source)
    weight = F.col("weight")
    satisfied = F.col("csat_satisfied")
    return (
        facts.with_csat(learn_csat_response_weights(spark, tables), tables)
        .groupBy("channel")
        .agg(
            *alias_columns(
                tickets=F.count("*"),
                responses=F.count(satisfied),
                csat_rate=F.avg(satisfied),
                corrected_csat_rate=ratio(F.sum(weight * satisfied), F.sum(weight)),
                effective_responses=ratio(F.sum(weight) ** 2, F.sum(weight**2)),
            )
        )
    )
