"""Uplift modeling to identify the ticket segments that benefit most from the guided workflow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import cumulative_share, is_true
from ridedesk.functions.draws import uniform
from ridedesk.functions.scoring import lookup_value
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.inference import Z_95, arm_moments
from ridedesk.operators.shrinkage import shrink_effects
from ridedesk.plans.experiment import units
from ridedesk.plans.scope import filter_to_experiment
from ridedesk.sources.tables import Source, open_tables

SEGMENT_COLUMNS = ("issue_type", "priority")
HOLDOUT_TIERS = 3

EXPAND = "expand"
KEEP_TESTING = "keep_testing"
HOLD = "hold"

_COST_COLUMN = "total_support_cost"

# The sign of a harmful effect on each guardrail metric.
_HARM_DIRECTIONS = {"csat_satisfied": -1, "was_escalated": 1, "had_repeat_contact": 1}


def learn_workflow_uplift(
    spark: SparkSession,
    source: Source,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Rank ticket segments for rollout by the guided workflow's cost saving per ticket.

    Returns one row per combination of ``segment_cols`` with units in both arms, since no effect
    can be estimated for the others. ``observed_saving`` is the raw difference in cost per ticket.
    ``expected_saving`` and its 95% interval shrink it towards the overall saving according to its
    sampling noise, so that a small segment doesn't rank first by chance. The effects on CSAT,
    escalations and repeat contacts are shrunk in the same way.

    ``advice`` is hold if any of these three guardrails is significantly worse, expand if the saving
    is significantly above 0, and keep testing otherwise. ``rollout_rank`` orders by advice, then by
    saving; ``cumulative_ticket_share`` is the share of tickets covered through that rank.
    """
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    assigned = units.arm_units(tables, units.tickets_with_outcomes(tables))
    effects = shrink_effects(
        arm_moments(
            assigned, units.ARMS, [_COST_COLUMN, *_HARM_DIRECTIONS], segment_cols
        )
    )

    def get_stat(metric: str, column: str = "shrunk_effect") -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    def get_margin(metric: str) -> Column:
        return Z_95 * get_stat(metric, "shrunk_error")

    guardrail_breaches = (
        is_true(get_stat(metric) * sign > get_margin(metric))
        for metric, sign in _HARM_DIRECTIONS.items()
    )
    advice = F.when(F.greatest(*guardrail_breaches), HOLD).when(
        -get_stat(_COST_COLUMN) > get_margin(_COST_COLUMN), EXPAND
    )
    segments = effects.groupBy(*segment_cols).agg(
        *alias_columns(
            control_n=get_stat(_COST_COLUMN, "control_n"),
            treatment_n=get_stat(_COST_COLUMN, "treatment_n"),
            control_cost=get_stat(_COST_COLUMN, "control_mean"),
            observed_saving=-get_stat(_COST_COLUMN, "effect"),
            expected_saving=-get_stat(_COST_COLUMN),
            saving_lower=-get_stat(_COST_COLUMN) - get_margin(_COST_COLUMN),
            saving_upper=-get_stat(_COST_COLUMN) + get_margin(_COST_COLUMN),
            csat_effect=get_stat("csat_satisfied"),
            escalation_effect=get_stat("was_escalated"),
            repeat_effect=get_stat("had_repeat_contact"),
            advice=advice.otherwise(KEEP_TESTING),
        )
    )
    advice_order = lookup_value("advice", {EXPAND: 1, KEEP_TESTING: 2, HOLD: 3})
    rank_window = Window.orderBy(
        advice_order, F.round("expected_saving", 9).desc(), *segment_cols
    )
    ticket_count = F.col("control_n") + F.col("treatment_n")
    return segments.withColumns(
        {
            "rollout_rank": F.row_number().over(rank_window),
            "cumulative_ticket_share": cumulative_share(ticket_count, rank_window),
        }
    )


def workflow_uplift_holdout(
    spark: SparkSession,
    source: Source,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    seed: int = domain.SEED,
    experiment: str | None = None,
    eligible_only: bool = False,
) -> DataFrame:
    """Validate the predicted segment savings with two-fold cross-validation.

    Tickets are randomly split into two folds. Each fold predicts savings for the other's segments,
    which are then bucketed into three tiers of roughly equal volume, highest predicted saving
    first. The ranking from :func:`learn_workflow_uplift` is reliable only if ``held_out_saving``
    decreases from tier to tier by more than its ``standard_error`` explains.
    """
    tables = filter_to_experiment(open_tables(spark, source), experiment, eligible_only)
    assigned = units.arm_units(tables, units.tickets_with_amounts(tables)).withColumn(
        "half", uniform("ticket_id", "uplift holdout", seed) < 0.5
    )
    moments = arm_moments(assigned, units.ARMS, [_COST_COLUMN], ["half", *segment_cols])
    effects = shrink_effects(moments, within=["half"])

    segment_window = Window.partitionBy(*segment_cols).orderBy("half")
    other_fold_effect = F.coalesce(
        *(shift("shrunk_effect").over(segment_window) for shift in (F.lag, F.lead))
    )
    n0 = F.col("control_n")
    n1 = F.col("treatment_n")
    predicted = F.col("predicted")
    size = n0 + n1
    variance = F.col("control_variance") / n0 + F.col("treatment_variance") / n1
    rank_window = Window.partitionBy("half").orderBy(
        F.round(predicted, 9).desc(), *segment_cols
    )
    fold_size = F.sum(size).over(Window.partitionBy("half"))
    midpoint = (F.sum(size).over(rank_window) - size / 2) / fold_size
    return (
        effects.withColumn("predicted", -other_fold_effect)
        .where(predicted.isNotNull() & variance.isNotNull())
        .withColumn("tier", F.floor(midpoint * HOLDOUT_TIERS).cast("int") + 1)
        .groupBy("tier")
        .agg(
            *alias_columns(
                tickets=F.sum(size),
                predicted_saving=F.sum(size * predicted) / F.sum(size),
                held_out_saving=-F.sum(size * F.col("effect")) / F.sum(size),
                standard_error=F.sqrt(F.sum(size**2 * variance)) / F.sum(size),
            )
        )
    )
