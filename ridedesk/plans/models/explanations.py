"""Explanatory regression models that estimate each factor's effect, controlling for the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import is_true, ratio, total
from ridedesk.operators import regression
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.operators.joins import with_membership_flag
from ridedesk.operators.ridge import INTERCEPT, fit_ridge
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts
from ridedesk.sources.tables import Source, open_tables

COST_FACTORS = ("city", "ride_type", "issue_type", "channel", "priority")

# A small ridge penalty ensures a unique fit and shrinks rare levels, barely affecting the others.
PENALTY = 1.0


def learn_cost_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effects of city, ride type, issue type, channel and priority on ticket cost."""
    tables = open_tables(spark, source)
    trip_tickets = facts.with_trip(
        tables.support_tickets, tables, "city", "ride_type", how="inner"
    )
    ticket_costs = facts.with_costs(trip_tickets, tables)
    cells = regression.aggregate_cells(ticket_costs, COST_FACTORS, "cost_60ths")
    effects = fit_ridge(cells, COST_FACTORS, PENALTY)

    levels = {INTERCEPT: F.lit(None).cast("string")} | {
        name: F.col(name) for name in COST_FACTORS
    }
    return (
        cells.select(
            "row_count", "outcome_sum", unpivot_values(levels, "factor", "level")
        )
        .groupBy("factor", "level")
        .agg(
            *alias_columns(
                support_tickets=F.sum("row_count"),
                avg_cost=ratio(
                    F.sum("outcome_sum"), F.sum("row_count"), terms.DOLLARS_PER_60TH
                ),
            )
        )
        .withColumn("term", regression.term(F.col("factor"), "level"))
        .join(effects, "term")
        .withColumn("effect", terms.to_dollars("effect"))
        .drop("term")
    )


def learn_repeat_contact_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate repeat contact odds ratios for escalation, delay, priority, AV and guidance."""
    tables = open_tables(spark, source)
    eligible = tables.support_tickets.where(
        terms.is_primary() & terms.has_valid_resolution()
    )
    treated = tables.experiment_assignments.where(
        F.col("experiment_group") == domain.TREATMENT
    )
    cases = facts.with_trip(eligible, tables, "ride_type")
    cases = facts.with_repeats(facts.with_escalation(cases, tables), tables)
    cases = with_membership_flag(
        cases, "ticket_id", treated.select("ticket_id"), "guided", eligible
    )
    factors = {
        "escalated": F.col("was_escalated") == 1,
        "slow": terms.is_slow(),
        "high_priority": terms.is_high_priority(),
        "av": terms.is_av(),
        "guided": F.col("guided"),
    }
    cases = cases.withColumns(
        {name: is_true(condition) for name, condition in factors.items()}
    )
    cells = regression.aggregate_cells(cases, list(factors), "had_repeat_contact")
    model = regression.fit_logistic(
        cells, regression.indicator_terms(list(factors)), PENALTY
    )

    log_odds = F.lit(None).cast("double")
    if model:
        term = F.col("term")
        log_odds = F.when(term == INTERCEPT, model.intercept).otherwise(
            model.effect(term)
        )
    term_conditions = {INTERCEPT: F.lit(True)} | {name: F.col(name) for name in factors}
    count_exprs = {
        name: F.array(
            total("row_count", where=condition), total("outcome_sum", where=condition)
        )
        for name, condition in term_conditions.items()
    }
    counts = F.col("counts")
    return (
        cells.agg(*alias_columns(**count_exprs))
        .unpivot([], list(count_exprs), "term", "counts")
        .select(
            "term",
            *alias_columns(
                cases=counts[0], repeated_cases=counts[1], odds_ratio=F.exp(log_odds)
            )
        )
    )
