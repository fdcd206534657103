"""Distributed bootstrap confidence interval for a difference in means, without collecting the data.

In the Poisson bootstrap (Hanley and MacGibbon, 2006) each unit gets an independent Poisson(1)
weight in each resample. The k units that share a value therefore have a combined Poisson(k) weight,
so the cost scales with the number of distinct values rather than the number of units.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import coalesce_zero, ratio, total
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.inference import ALPHA, Arms
from ridedesk.runtime.session import parallelism

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Resample index reserved for the observed sample.
_OBSERVED = 0


def bootstrap_mean_difference(
    units_df: DataFrame,
    arms: Arms,
    metric: str,
    resamples: int,
    seed: int,
    alpha: float = ALPHA,
    decimals: int = 2,
) -> DataFrame:
    """Return one row with arm sizes, ``effect``, ``resamples`` and the effect's percentile interval.

    The metric is rounded to ``decimals`` places and summed as integers, and the RNG is seeded per
    value, so the result is bit-for-bit identical regardless of partitioning. Resamples with an
    empty arm have an undefined effect and are skipped.
    """
    scale_factor = 10**decimals
    arm = F.col(arms.column)
    counts_df = (
        units_df.where(
            arm.isin(arms.control, arms.treatment) & F.col(metric).isNotNull()
        )
        .groupBy(
            *alias_columns(
                treated=arm == arms.treatment,
                steps=F.round(F.col(metric) * scale_factor).cast("long"),
            )
        )
        .agg(F.count("*").alias("copies"))
    )
    # The value counts are small but expensive per row, so partitions must not be coalesced by size.
    partial_sums_df = counts_df.repartition(
        parallelism(units_df.sparkSession), "steps"
    ).mapInArrow(
        partial(_resample, resamples=resamples, seed=seed),
        "resample long, treated boolean, size long, steps decimal(38,0)",
    )

    def arm_size(in_arm: Column) -> Column:
        return total("size", where=in_arm)

    def arm_mean(in_arm: Column) -> Column:
        return ratio(total("steps", where=in_arm), arm_size(in_arm))

    treated = F.col("treated")
    effects_df = partial_sums_df.groupBy("resample").agg(
        *alias_columns(
            control_n=arm_size(~treated),
            treatment_n=arm_size(treated),
            effect=(arm_mean(treated) - arm_mean(~treated)) / scale_factor,
        )
    )

    def observed_value(column: str) -> Column:
        return F.max(F.when(F.col("resample") == _OBSERVED, F.col(column)))

    resampled_effect = F.when(F.col("resample") != _OBSERVED, F.col("effect"))
    return effects_df.agg(
        *alias_columns(
            control_n=coalesce_zero(observed_value("control_n")),
            treatment_n=coalesce_zero(observed_value("treatment_n")),
            effect=observed_value("effect"),
            resamples=F.lit(resamples),
            ci_lower=F.percentile(resampled_effect, alpha / 2),
            ci_upper=F.percentile(resampled_effect, 1 - alpha / 2),
        )
    )


def _resample(
    batches: Iterator[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sizes and sums per arm and resample for one partition of value counts."""
    totals_by_arm = {}
    headroom = np.iinfo(np.int64).max
    for batch in batches:
        for treated, scaled_value, count in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            rng = np.random.default_rng(
                [seed, treated, scaled_value < 0, abs(scaled_value)]
            )
            weights = rng.poisson(count, resamples + 1)
            weights[_OBSERVED] = count
            # NumPy overflows silently, so switch to Python integers once a sum may exceed int64.
            headroom -= int(weights.max()) * abs(scaled_value)
            weighted_values = (
                weights if headroom > 0 else weights.astype(object)
            ) * scaled_value
            size, value_sum = totals_by_arm.get(treated, (0, 0))
            totals_by_arm[treated] = size + weights, value_sum + weighted_values
    for treated, (size, value_sum) in totals_by_arm.items():
        yield pa.record_batch(
            {
                "resample": np.arange(resamples + 1),
                "treated": np.full(resamples + 1, treated),
                "size": size,
                "steps": pa.array(value_sum.tolist(), pa.decimal128(38, 0)),
            }
        )
