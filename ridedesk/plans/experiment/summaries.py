"""Descriptive statistics for comparing experiment arms, without hypothesis tests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import ratio, rounded_ratio, total
from ridedesk.functions.times import MICROS_PER_MINUTE, day_of
from ridedesk.operators.distribution import describe, histogram
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.operators.inference import arm_moments
from ridedesk.plans import definitions as terms
from ridedesk.plans import facts, rollups
from ridedesk.plans.experiment import units
from ridedesk.plans.experiment.units import GROUP_COLUMN
from ridedesk.plans.scope import filter_to_experiment
from ridedesk.sources.tables import Source, open_tables

# Metrics that must not regress in a rollout, each mapped to the outcome column it averages.
GUARDRAILS = {
    "csat_rate": "csat_satisfied",
    "repeat_contact_rate": "had_repeat_contact",
    "escalation_rate": "was_escalated",
    "avg_resolution_minutes": "resolution_minutes",
    "avg_handling_minutes": "total_handling_minutes",
    "avg_support_cost": "total_support_cost",
}

HISTOGRAM_BINS = 40


def experiment_arm_summary(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Return each experiment group's size and seven means, with half-even rounding for display."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)

    def rounded_mean(outcome: str, scale: int = 1) -> Column:
        return rounded_ratio(F.sum(outcome), F.count(outcome), scale, half_even=True)

    return (
        units.group_units(tables, units.tickets_with_outcomes(tables))
        .groupBy(GROUP_COLUMN)
        .agg(
            *alias_columns(
                tickets=F.count("*"),
                escalation_rate_pct=rounded_mean("was_escalated", 100),
                repeat_contact_rate_pct=rounded_mean("had_repeat_contact", 100),
                csat_rate_pct=rounded_mean("csat_satisfied", 100),
                avg_resolution_minutes=rollups.rounded_mean_minutes(
                    terms.resolution_micros(), half_even=True
                ),
                avg_handling_minutes=rounded_mean("total_handling_minutes"),
                avg_csat_score=rounded_mean("csat_score"),
                avg_support_cost=ratio(F.sum("total_support_cost"), F.count("*")),
            )
        )
    )


def experiment_treatment_effects(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Compare control and treatment on each metric, with absolute and relative differences."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    metrics = GUARDRAILS | {"avg_csat_score": "csat_score"}
    observations = units.arm_units(tables, units.tickets_with_outcomes(tables)).select(
        GROUP_COLUMN,
        F.lit(1).alias("tickets"),
        *(F.col(c).alias(metric) for metric, c in metrics.items()),
    )

    def get_arm_value(arm: str) -> Column:
        is_count = F.col("metric") == "tickets"
        return F.when(is_count, F.col(f"{arm}_n")).otherwise(F.col(f"{arm}_mean"))

    control = get_arm_value("control")
    treatment = get_arm_value("treatment")
    return arm_moments(observations, units.ARMS, ["tickets", *metrics]).select(
        "metric",
        *alias_columns(
            control=control,
            treatment=treatment,
            absolute_difference=treatment - control,
            relative_change_pct=ratio(treatment - control, control, 100),
        ),
    )


def experiment_survey_response(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Return each group's survey response rate and CSAT to check for non-response imbalance."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    tickets = facts.with_csat(tables.support_tickets, tables)
    return response_rates(units.group_units(tables, tickets))


def response_rates(units_df: DataFrame) -> DataFrame:
    """Compute response and satisfaction counts and rates by group from ``csat_satisfied``."""
    tickets = F.count("*")
    responses = F.count("csat_satisfied")
    satisfied = total("csat_satisfied")
    return units_df.groupBy(GROUP_COLUMN).agg(
        *alias_columns(
            tickets=tickets,
            responses=responses,
            satisfied=satisfied,
            response_rate=ratio(responses, tickets),
            satisfaction_rate=ratio(satisfied, responses),
        )
    )


def experiment_metric_distribution(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Summarize resolution time, handling time and cost in each arm, with exact quartiles."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    amounts = {metric: F.col(metric).cast("double") for metric in units.AMOUNT_OUTCOMES}
    unpivoted = units.arm_units(tables, units.tickets_with_amounts(tables)).select(
        GROUP_COLUMN, unpivot_values(amounts, "metric", "value")
    )
    median_if_control = F.when(F.col(GROUP_COLUMN) == domain.CONTROL, F.col("median"))
    control_median = F.max(median_if_control).over(Window.partitionBy("metric"))
    summary_stats = describe(unpivoted, ["metric", GROUP_COLUMN], "value")
    return summary_stats.withColumn(
        "median_difference", F.col("median") - control_median
    )


def experiment_resolution_histogram(
    spark: SparkSession,
    source: Source,
    bins: int = HISTOGRAM_BINS,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Bin the resolution times of each arm into equal-width bins over that arm's own range."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    durations = tables.support_tickets.select(
        "ticket_id", terms.resolution_micros().alias("micros")
    )
    binned = histogram(
        units.arm_units(tables, durations),
        GROUP_COLUMN,
        "micros",
        bins,
        MICROS_PER_MINUTE,
    )
    return binned.withColumnRenamed("row_count", "tickets")


def experiment_weekly_guardrails(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Compute the six guardrail metrics by arm and assignment week."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    cumulative_window = Window.partitionBy(GROUP_COLUMN).orderBy("week_start")
    return (
        units.arm_units(tables, units.tickets_with_outcomes(tables))
        .where(F.col("assigned_at").isNotNull())
        .groupBy(
            F.trunc(day_of("assigned_at"), "week").alias("week_start"), GROUP_COLUMN
        )
        .agg(
            F.count("*").alias("tickets"),
            *(
                ratio(F.sum(c), F.count(c)).alias(metric)
                for metric, c in GUARDRAILS.items()
            ),
        )
        .withColumn("tickets_to_date", F.sum("tickets").over(cumulative_window))
        .select("week_start", GROUP_COLUMN, "tickets", "tickets_to_date", *GUARDRAILS)
    )
