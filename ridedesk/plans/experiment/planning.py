"""Power analysis for follow-up experiments that expand the guided workflow."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import ratio
from ridedesk.functions.times import day_of
from ridedesk.operators import inference
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.plans import definitions as terms
from ridedesk.plans.experiment import units
from ridedesk.plans.marts.layouts import TICKET_MART, build_ticket_mart
from ridedesk.plans.marts.publishing import read_or_build_mart
from ridedesk.sources.store import Output
from ridedesk.sources.tables import Source, open_tables

# Standard normal quantile for 80% power.
Z_POWER = 0.8416


def plan_expansion_trials(
    spark: SparkSession,
    source: Source,
    marts: Output = None,
    start_date: date = domain.PERIOD_START,
    end_date: date = domain.PERIOD_END,
) -> DataFrame:
    """Estimate sample size per arm and duration in days for each untested segment and outcome.

    A segment is a ride type and issue type pair. Each experiment is sized to detect the relative
    effect observed in the original one, with 80% power at a two-sided 5% significance level. The
    baseline, variance and daily volume come from unassigned primary tickets opened between
    ``start_date`` and ``end_date``, inclusive.
    """
    tables = open_tables(spark, source)
    tickets = read_or_build_mart(
        spark, marts, TICKET_MART, lambda: build_ticket_mart(tables)
    )
    moments = inference.arm_moments(
        units.arm_units(tables, tickets), units.ARMS, units.OUTCOMES
    )

    segment_cols = ["ride_type", "issue_type"]
    is_tested = terms.is_av() & F.col("issue_type").isin(*domain.EXPERIMENT_ISSUE_TYPES)
    outcomes = {name: F.col(name).cast("double") for name in units.OUTCOMES}
    assigned_ids = tables.experiment_assignments.select("ticket_id").distinct()
    baselines = (
        tickets.dropna(subset=segment_cols)
        .where(
            terms.is_primary()
            & day_of("opened_at").between(start_date, end_date)
            & ~is_tested
        )
        .join(assigned_ids, "ticket_id", "left_anti")
        .select(*segment_cols, unpivot_values(outcomes, "metric", "value"))
        .groupBy(*segment_cols, "metric")
        .agg(
            *alias_columns(
                n=F.count("value"),
                baseline=F.avg("value"),
                variance=inference.sample_variance(F.col("value")),
            )
        )
    )
    target_effect = ratio(F.col("baseline") * F.col("effect"), "control_mean")
    n_per_arm = ratio(
        2 * (inference.Z_95 + Z_POWER) ** 2 * F.col("variance"), target_effect**2
    )
    days = ratio(n_per_arm, "n", 2 * ((end_date - start_date).days + 1))
    # Broadcast the original experiment's results, which have only one row per outcome.
    return baselines.join(F.broadcast(moments), "metric").select(
        *baselines.columns,
        *alias_columns(
            target_effect=target_effect, values_per_arm=n_per_arm, trial_days=days
        )
    )
