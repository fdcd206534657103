"""Empirical Bayes estimates of treatment effects across many subgroups.

Raw effects are dominated by sampling noise in small subgroups. This random-effects model assumes
the true effects are normally distributed around a common mean, with the between-group variance
estimated from the subgroups themselves (DerSimonian and Laird, 1986). Each subgroup gets its
posterior mean and standard deviation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import coalesce_zero


def shrink_effects(moments: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the subgroups that have both arms, with ``shrunk_effect`` and ``shrunk_error`` added.

    ``moments`` comes from :func:`ridedesk.operators.inference.arm_moments`. Shrinkage is applied
    separately per metric and value of ``within``. Effects are unchanged if the pooled within-arm
    variance is zero.
    """
    n0 = F.col("control_n")
    n1 = F.col("treatment_n")
    effect = F.col("effect")
    sampling_var = F.col("_noise")
    between_var = F.col("_scatter")
    window = Window.partitionBy("metric", *within)

    weight = 1 / (sampling_var + between_var)
    total_weight = F.sum(weight).over(window)
    common_effect = F.sum(weight * effect).over(window) / total_weight
    shrinkage = sampling_var / (sampling_var + between_var)
    posterior = {
        "shrunk_effect": F.coalesce(
            effect + shrinkage * (common_effect - effect), effect
        ),
        "shrunk_error": F.sqrt(shrinkage * between_var + shrinkage**2 / total_weight),
    }
    return (
        moments.where((n0 > 0) & (n1 > 0))
        .withColumn("_noise", _pooled_variance(window) * (1 / n0 + 1 / n1))
        .withColumn("_scatter", _variance_of_true_effects(effect, sampling_var, window))
        .withColumns(posterior)
        .drop("_noise", "_scatter")
    )


def _pooled_variance(window: WindowSpec) -> Column:
    """Pool the variance across subgroups, as small-sample estimates are too noisy for weighting."""
    arms = ("control", "treatment")
    sum_sq = sum(
        coalesce_zero(F.col(f"{arm}_variance") * (F.col(f"{arm}_n") - 1))
        for arm in arms
    )
    dof = sum(F.col(f"{arm}_n") - 1 for arm in arms)
    pooled_var = F.try_divide(F.sum(sum_sq).over(window), F.sum(dof).over(window))
    return F.nullif(pooled_var, F.lit(0.0))


def _variance_of_true_effects(
    effect: Column, sampling_var: Column, window: WindowSpec
) -> Column:
    """Estimate the between-group variance (tau squared) not explained by sampling error.

    The estimate is often 0 by chance. To preserve the ranking of the subgroups, it is floored at
    the variance of the common effect, which is statistically indistinguishable from 0.
    """

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(value / sampling_var).over(window)

    group_count = F.count("*").over(window)
    cochran_q = weighted_sum(effect**2) - weighted_sum(effect) ** 2 / weighted_sum(1)
    scale = weighted_sum(1) - weighted_sum(1 / sampling_var) / weighted_sum(1)
    tau_squared = F.when(
        group_count > 1, F.try_divide(cochran_q - (group_count - 1), scale)
    )
    return F.greatest(tau_squared, 1 / weighted_sum(1))
