"""Hypothesis tests for the guided workflow experiment. Effects are treatment minus control."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import rounded_percent
from ridedesk.operators import inference
from ridedesk.operators.bootstrap import bootstrap_mean_difference
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.plans import facts
from ridedesk.plans.experiment import units
from ridedesk.plans.experiment.units import ARMS, GROUP_COLUMN
from ridedesk.plans.marts.layouts import assigned_tickets
from ridedesk.plans.scope import filter_to_experiment
from ridedesk.sources.tables import Source, open_tables

BALANCE_DIMENSIONS = ("city", "issue_type", "channel", "priority")


def experiment_arm_balance(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Test for sample ratio mismatch, overall and by city, issue type, channel and priority.

    The expected split is 50/50.
    """
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    strata = {"all": F.lit("all")} | {name: F.col(name) for name in BALANCE_DIMENSIONS}
    total_n = F.col("control_n") + F.col("treatment_n")
    return (
        units.arm_units(
            tables, facts.with_trip(assigned_tickets(tables), tables, "city")
        )
        .select(GROUP_COLUMN, unpivot_values(strata, "dimension", "value"))
        .groupBy("dimension", "value")
        .agg(
            *alias_columns(
                control_n=F.count_if(F.col(GROUP_COLUMN) == domain.CONTROL),
                treatment_n=F.count_if(F.col(GROUP_COLUMN) == domain.TREATMENT),
            )
        )
        .withColumn(
            "treatment_share_pct",
            rounded_percent("treatment_n", total_n, half_even=True),
        )
        .withColumns(inference.even_split_test())
    )


def experiment_proportion_tests(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Run two-proportion z-tests on CSAT, escalation and repeat contact rates, with 95% CIs."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    units_df = units.arm_units(tables, units.tickets_with_rates(tables))
    moments = inference.arm_moments(units_df, ARMS, units.RATE_OUTCOMES)
    return moments.withColumns(inference.proportion_test()).select(
        "metric",
        "control_n",
        F.col("control_sum").cast("long").alias("control_successes"),
        "treatment_n",
        F.col("treatment_sum").cast("long").alias("treatment_successes"),
        "effect",
        "z",
        "p_value",
        inference.is_significant("p_value").alias("significant"),
        "ci_lower",
        "ci_upper",
    )


def experiment_welch_tests(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Run Welch's t-tests (unequal variances) on mean resolution time, handling time and cost."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    units_df = units.arm_units(tables, units.tickets_with_amounts(tables))
    return inference.arm_moments(units_df, ARMS, units.AMOUNT_OUTCOMES).select(
        "metric",
        "control_n",
        "control_mean",
        "treatment_n",
        "treatment_mean",
        "effect",
        *alias_columns(**inference.welch_test()),
    )


def experiment_bootstrap_cost_ci(
    spark: SparkSession,
    source: Source,
    resamples: int = units.BOOTSTRAP_RESAMPLES,
    seed: int = domain.SEED,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Bootstrap a 95% CI for the effect on cost per ticket, since cost is highly non-normal."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    units_df = units.arm_units(tables, units.tickets_with_amounts(tables))
    return bootstrap_mean_difference(
        units_df, ARMS, "total_support_cost", resamples, seed
    )


def experiment_subgroup_holm(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Test the effect on escalation rate by city and issue type, with Holm correction."""
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    tickets = facts.with_escalation(assigned_tickets(tables), tables)
    tickets = facts.with_trip(tickets, tables, "city")
    group_cols = ["city", "issue_type"]
    test_results = (
        inference.arm_moments(
            units.arm_units(tables, tickets), ARMS, ["was_escalated"], group_cols
        )
        .where((F.col("control_n") > 0) & (F.col("treatment_n") > 0))
        .withColumn("raw_p_value", inference.proportion_test()["p_value"])
        .select(*group_cols, "control_n", "treatment_n", "effect", "raw_p_value")
    )
    return inference.with_holm_correction(test_results, "raw_p_value")
