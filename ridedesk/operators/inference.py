"""Hypothesis tests for two-arm experiments.

One aggregation reduces the units to a row of moments per hypothesis. The tests are column
expressions over these rows, so any number of metrics and subgroups needs only one scan of the data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import as_column, is_true, total
from ridedesk.functions.distributions import (
    normal_p_value,
    student_critical_value,
    student_p_value,
)
from ridedesk.operators.frames import unpivot_values, create_small_df, union_all

ALPHA = 0.05

# Normal critical value for a two-sided 95% confidence interval, as conventionally rounded.
Z_95 = 1.96


class Arms(NamedTuple):
    """The column that holds a unit's arm, and the labels of the two arms to compare."""

    column: str
    control: str
    treatment: str


def sample_variance(value: Column) -> Column:
    """Return a sample variance aggregate that is exactly 0 for constant values.

    Merging partial variances would otherwise introduce floating-point error.
    """
    is_constant = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def arm_moments(
    units: DataFrame, arms: Arms, metrics: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-arm moments and the difference in means (``effect``) per subgroup and ``metric``.

    The moments are ``<arm>_n``, ``_sum``, ``_mean`` and the sample ``_variance``, for the arms
    ``control`` and ``treatment``. Nulls are skipped per metric. ``other_n`` counts the rows in
    neither arm. Without ``group_by``, every metric gets a row even if the input is empty.
    """
    value = F.col("value")
    metric_values = unpivot_values(
        {m: F.col(m).cast("double") for m in metrics}, "metric", "value"
    )
    long_df = units.select(
        *group_by, arms.column, metric_values, F.lit(True).alias("is_row")
    )
    if not group_by:
        metrics_df = create_small_df(
            units.sparkSession, list(zip(metrics)), "metric string"
        )
        long_df = union_all([long_df, metrics_df])

    in_arm = is_true(F.col(arms.column).isin(arms.control, arms.treatment))
    agg_exprs = [F.count_if(F.col("is_row") & ~in_arm).alias("other_n")]
    for arm, label in (("control", arms.control), ("treatment", arms.treatment)):
        arm_value = F.when(F.col(arms.column) == label, value)
        agg_exprs += [
            F.count(arm_value).alias(f"{arm}_n"),
            total(arm_value).alias(f"{arm}_sum"),
            F.avg(arm_value).alias(f"{arm}_mean"),
            sample_variance(arm_value).alias(f"{arm}_variance"),
        ]
    effect = F.col("treatment_mean") - F.col("control_mean")
    return (
        long_df.groupBy(*group_by, "metric")
        .agg(*agg_exprs)
        .withColumn("effect", effect)
    )


def proportion_test() -> dict[str, Column]:
    """Return two-proportion z-test columns: ``z``, ``p_value`` and the 95% confidence interval.

    Applies to :func:`arm_moments` output for binary metrics. The test uses the pooled standard
    error, as the null hypothesis assumes equal rates; the interval uses the unpooled one. An empty
    arm makes all columns null, and a pooled rate of 0 or 1 makes z and the p-value null.
    """
    (n0, rate0), (n1, rate1) = (
        _columns(arm, "n", "mean") for arm in ("control", "treatment")
    )
    effect = F.col("effect")
    pooled_rate = F.try_divide(F.col("control_sum") + F.col("treatment_sum"), n0 + n1)

    def standard_error(p0: Column, p1: Column) -> Column:
        return F.sqrt(F.try_divide(p0 * (1 - p0), n0) + F.try_divide(p1 * (1 - p1), n1))

    z = F.try_divide(effect, standard_error(pooled_rate, pooled_rate))
    margin = Z_95 * standard_error(rate0, rate1)
    return {
        "z": z,
        "p_value": normal_p_value(z),
        "ci_lower": effect - margin,
        "ci_upper": effect + margin,
    }


def welch_test(alpha: float = ALPHA) -> dict[str, Column]:
    """Return Welch's t-test columns: ``t``, ``df``, ``p_value`` and the confidence interval.

    Applies to :func:`arm_moments` output. All columns are null if an arm has fewer than two values
    or both arms have zero variance.
    """
    (n0, var0), (n1, var1) = (
        _columns(arm, "n", "variance") for arm in ("control", "treatment")
    )
    effect = F.col("effect")
    se0_sq = F.try_divide(var0, n0)
    se1_sq = F.try_divide(var1, n1)
    variance = F.nullif(se0_sq + se1_sq, F.lit(0.0))
    dof = F.try_divide(
        variance**2, F.try_divide(se0_sq**2, n0 - 1) + F.try_divide(se1_sq**2, n1 - 1)
    )
    t = effect / F.sqrt(variance)
    margin = student_critical_value(alpha, dof) * F.sqrt(variance)
    return {
        "t": t,
        "df": dof,
        "p_value": student_p_value(t, dof),
        "ci_lower": effect - margin,
        "ci_upper": effect + margin,
    }


def even_split_test() -> dict[str, Column]:
    """Return ``z`` and ``p_value`` columns for a sample ratio mismatch test.

    Compares ``control_n`` and ``treatment_n`` against a 50/50 split.
    """
    n0, n1 = F.col("control_n"), F.col("treatment_n")
    z = F.try_divide(n1 - n0, F.sqrt(n0 + n1))
    return {"z": z, "p_value": normal_p_value(z)}


def is_significant(p_value: Column | str, alpha: float = ALPHA) -> Column:
    """Return whether the p-value is below ``alpha``; false if it is null."""
    return is_true(as_column(p_value) < alpha)


def with_holm_correction(
    tests: DataFrame,
    p_value_col: str,
    family_cols: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Add ``holm_p_value`` and ``significant`` to a table with one row per hypothesis.

    Holm's step-down method controls the family-wise error rate at ``alpha``.
    Hypotheses with a null p-value don't count towards the family size.
    """
    p = F.col(p_value_col)
    remaining_count = F.count(p).over(
        Window.partitionBy(*family_cols).orderBy(p.desc())
    )
    running_max = F.max("_scaled").over(Window.partitionBy(*family_cols).orderBy(p))
    return (
        tests.withColumn("_scaled", p * remaining_count)
        .withColumn(
            "holm_p_value", F.when(p.isNotNull(), F.least(running_max, F.lit(1.0)))
        )
        .withColumn("significant", is_significant("holm_p_value", alpha))
        .drop("_scaled")
    )


def _columns(arm: str, *moments: str) -> list[Column]:
    return [F.col(f"{arm}_{moment}") for moment in moments]
