"""Guided workflow scorecard, computed end to end from the experiment mart."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import flag, is_true
from ridedesk.functions.scoring import lookup_value
from ridedesk.functions.times import midnight
from ridedesk.operators import inference, profiling
from ridedesk.operators.bootstrap import bootstrap_mean_difference
from ridedesk.operators.frames import alias_columns
from ridedesk.plans import definitions as terms
from ridedesk.plans.experiment import units
from ridedesk.plans.experiment.assignment import eligible_tickets
from ridedesk.plans.experiment.summaries import response_rates
from ridedesk.plans.experiment.units import ARMS, GROUP_COLUMN
from ridedesk.plans.marts.layouts import (
    EXPERIMENT_MART,
    build_experiment_mart_from_raw,
    with_outcomes,
)
from ridedesk.plans.marts.publishing import read_or_build_mart
from ridedesk.plans.scope import filter_to_experiment
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, open_tables

SCORECARD_TABLE = "experiment_scorecard"

FIRST_CONTACT = "first_contact_resolution"
COST_COMPONENTS = ("agent_labor_cost", "refund_cost", "appeasement_cost")

_RESULT_COLUMNS = (
    "control",
    "treatment",
    "effect",
    "ci_lower",
    "ci_upper",
    "raw_p_value",
    "holm_p_value",
)


def experiment_scorecard(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    marts: Output = None,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Compute the effect, confidence interval and Holm-adjusted significance of six outcomes.

    ``marts`` is a directory of published marts; if omitted, the experiment mart is rebuilt. Group
    sizes, null counts, response rates and a bootstrap CI for cost are written with the result.
    """
    tables = open_tables(spark, source)
    mart = read_or_build_mart(
        spark, marts, EXPERIMENT_MART, lambda: build_experiment_mart_from_raw(tables)
    )
    if experiment is not None:
        mart = mart.where(F.col("experiment_name") == experiment)
    if eligible_only:
        eligible = tables.experiment_assignments.where("eligibility_flag")
        mart = mart.join(eligible, "assignment_id", "left_semi")
    return store_scorecard(mart, TableStore.open(spark, output))


def score_published_experiments(
    spark: SparkSession, source: Source, marts: Output = None
) -> DataFrame:
    """Score each experiment in the mart separately, using only assignments flagged as eligible.

    Experiments are never pooled, and Holm correction is applied within each. If ``marts`` points to
    a directory of published marts, the assignments table is the only raw table read.
    """
    tables = open_tables(spark, source)
    mart = read_or_build_mart(
        spark, marts, EXPERIMENT_MART, lambda: build_experiment_mart_from_raw(tables)
    )
    eligibility = tables.experiment_assignments.select(
        "assignment_id", "eligibility_flag"
    )
    is_included = is_true(
        F.col("eligibility_flag") & F.col(GROUP_COLUMN).isin(*domain.ARMS)
    )
    arm = F.when(is_included, F.col(GROUP_COLUMN))
    assignments = mart.join(eligibility, "assignment_id", "left").withColumn(
        GROUP_COLUMN, arm
    )

    family_cols = ["experiment_name"]
    moments = inference.arm_moments(assignments, ARMS, units.OUTCOMES, family_cols)
    improved = (F.col("effect") > 0) == (F.col("metric") == "csat_satisfied")
    verdict = (
        F.when(~F.col("significant"), "unclear")
        .when(improved, "better")
        .otherwise("worse")
    )
    return _run_significance_tests(
        moments, units.RATE_OUTCOMES, units.AMOUNT_UNITS, family_cols
    ).select(
        *family_cols,
        "metric",
        "unit",
        "control_n",
        "treatment_n",
        F.col("other_n").alias("excluded_assignments"),
        *_RESULT_COLUMNS,
        verdict.alias("verdict"),
    )


def experiment_per_protocol(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Build a per-protocol scorecard to check sensitivity to invalid assignments.

    Includes only tickets that meet the eligibility criteria and were assigned exactly once, on or
    after the launch date.
    """
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    assigned_once = (
        tables.experiment_assignments.groupBy("ticket_id")
        .agg(
            F.count("*").alias("entries"),
            *(F.max(c).alias(c) for c in (GROUP_COLUMN, "assigned_at")),
        )
        .where(
            (F.col("entries") == 1)
            & (F.col("assigned_at") >= midnight(domain.LAUNCH_DATE))
        )
    )
    per_protocol_tickets = eligible_tickets(tables).join(assigned_once, "ticket_id")
    return build_scorecard(with_outcomes(per_protocol_tickets, tables))


def experiment_secondary_outcomes(
    spark: SparkSession,
    source: Source,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Score first-contact resolution and the cost components as a separate family of tests.

    First-contact resolution is computed only over units that are resolved primary tickets.
    """
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    units_df = units.arm_units(tables, units.tickets_with_outcomes(tables)).withColumn(
        FIRST_CONTACT,
        F.when(terms.is_resolved_case(), flag(terms.is_first_contact_resolution())),
    )
    return build_scorecard(
        units_df, [FIRST_CONTACT], dict.fromkeys(COST_COMPONENTS, units.COST_UNIT)
    )


def store_scorecard(mart: DataFrame, store: TableStore) -> DataFrame:
    """Write an experiment mart's scorecard and supporting reports, and return the scorecard."""
    reports = {
        SCORECARD_TABLE: build_scorecard(mart),
        "experiment_group_sizes": profiling.value_distributions(
            {GROUP_COLUMN: mart.select(GROUP_COLUMN)}
        ),
        "experiment_null_counts": profiling.null_counts(mart),
        "experiment_response_rates": response_rates(
            mart.where(F.col(GROUP_COLUMN).isNotNull())
        ),
        "experiment_cost_bootstrap": bootstrap_mean_difference(
            mart, ARMS, "total_support_cost", units.BOOTSTRAP_RESAMPLES, domain.SEED
        ),
    }
    return store.write_all(reports)[SCORECARD_TABLE]


def build_scorecard(
    mart: DataFrame,
    rate_outcomes: Sequence[str] = units.RATE_OUTCOMES,
    amount_units: Mapping[str, str] = units.AMOUNT_UNITS,
) -> DataFrame:
    """One row per outcome: a z-test in percentage points for rates, Welch's test for amounts.

    An outcome isn't tested if an arm has fewer than two values or there is no variation to go by.
    """
    moments = inference.arm_moments(mart, ARMS, [*rate_outcomes, *amount_units])
    return _run_significance_tests(moments, rate_outcomes, amount_units).select(
        "metric", "unit", *_RESULT_COLUMNS, "significant"
    )


def _run_significance_tests(
    moments: DataFrame,
    rate_outcomes: Sequence[str],
    amount_units: Mapping[str, str],
    family_cols: Sequence[str] = (),
) -> DataFrame:
    is_rate = F.col("metric").isin(*rate_outcomes)
    scale = F.when(is_rate, 100).otherwise(1)
    z_test = inference.proportion_test()
    t_test = inference.welch_test()

    def get_result(z_test_key: str, t_test_key: str) -> Column:
        return F.when(is_rate, z_test[z_test_key]).otherwise(t_test[t_test_key])

    is_testable = (F.least("control_n", "treatment_n") >= 2) & get_result(
        "z", "t"
    ).isNotNull()

    def get_result_if_testable(key: str) -> Column:
        return F.when(is_testable, get_result(key, key))

    test_results = moments.select(
        *family_cols,
        "metric",
        "control_n",
        "treatment_n",
        "other_n",
        *alias_columns(
            unit=lookup_value("metric", amount_units, units.RATE_UNIT),
            control=F.col("control_mean") * scale,
            treatment=F.col("treatment_mean") * scale,
            effect=F.col("effect") * scale,
            ci_lower=get_result_if_testable("ci_lower") * scale,
            ci_upper=get_result_if_testable("ci_upper") * scale,
            raw_p_value=get_result_if_testable("p_value"),
        ),
    )
    return inference.with_holm_correction(test_results, "raw_p_value", family_cols)
