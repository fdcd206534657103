"""Exact distribution statistics: quantiles, histograms and equal-count tiers.

Spark's ``percentile`` holds all of a group's values in one task's memory. These operators avoid
that by counting distinct values first and ranking them with :func:`with_window_measures`.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import coalesce_zero
from ridedesk.operators.frames import alias_columns, union_all
from ridedesk.operators.joins import lookup_join
from ridedesk.operators.ordering import (
    WindowMeasure,
    group_sum,
    with_window_measures,
    running_sum,
)
from ridedesk.runtime.scratch import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def describe(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics for each group that has non-null values.

    Returns ``n``, ``mean``, sample ``std``, ``minimum``, the quantiles and ``maximum``. A quantile
    q is interpolated linearly at position q * (n - 1) of the sorted values.
    """
    value = F.col("value")
    frequency = F.col("copies")
    n = F.col("n")
    numeric_df = df.withColumn(column, F.col(column).cast("double"))
    ranked_df = _rank_distinct_values(
        numeric_df, group_by, column, value_sum=group_sum(value * frequency)
    )
    mean = F.col("value_sum") / n

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(rank.between(F.col("first_rank"), F.col("last_rank")), value)
        )

    def quantile(q: float) -> Column:
        position = (n - 1) * q
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    is_constant = F.min(value) == F.max(value)
    sum_of_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(frequency * (value - mean) ** 2)
    )
    return ranked_df.groupBy(*group_by).agg(
        *alias_columns(
            n=F.max(n),
            mean=F.max(mean),
            std=F.sqrt(F.try_divide(sum_of_squares, F.max(n) - 1)),
            minimum=F.min(value),
            **{name: quantile(q) for name, q in quantiles.items()},
            maximum=F.max(value),
        )
    )


def summarize_tiers(df: DataFrame, column: str, tiers: int) -> DataFrame:
    """Rank values in descending order and split them into equal-count tiers, numbered from 1.

    Returns ``tier``, ``row_count``, ``minimum``, ``maximum`` and ``total`` for each non-empty tier.
    Ties that span a tier boundary are split between the tiers.
    """
    tier = F.col("tier")
    n = F.col("n")
    value = F.col("value")
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    spanned_tiers = F.sequence(
        _integer_divide(first_rank * tiers, n), _integer_divide(last_rank * tiers, n)
    )

    def tier_start(index: Column) -> Column:
        return _integer_divide(index * n + tiers - 1, F.lit(tiers))

    rows_in_tier = F.least(last_rank + 1, tier_start(tier + 1)) - F.greatest(
        first_rank, tier_start(tier)
    )
    return (
        _rank_distinct_values(df, [], column, descending=True)
        .withColumn("tier", F.explode(spanned_tiers))
        .select(
            (tier + 1).cast("int").alias("tier"), value, rows_in_tier.alias("row_count")
        )
        .where(F.col("row_count") > 0)
        .groupBy("tier")
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                minimum=F.min(value),
                maximum=F.max(value),
                total=F.sum(value * F.col("row_count")),
            )
        )
    )


def histogram(
    df: DataFrame, group_col: str, column: str, bins: int, unit: int = 1
) -> DataFrame:
    """Compute an equal-width histogram over each group's value range.

    Returns ``bin_no``, ``bin_from``, ``bin_to`` and ``row_count`` for every bin, including empty
    ones. Only the last bin includes its upper edge. A constant group gets a range one ``unit`` wide
    around its value. ``column`` must be an integer or decimal column so that values on an edge are
    binned exactly. Edges are reported in multiples of ``unit``.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    decimal_df = df.select(
        group_col, F.col(column).cast("decimal(30,6)").alias("value")
    )
    values_df = materialize(
        decimal_df.where(F.col(group_col).isNotNull() & value.isNotNull())
    )
    padding = coalesce_zero(
        F.when(F.min(value) == F.max(value), F.lit(Decimal(unit) / 2))
    )
    ranges_df = materialize(
        values_df.groupBy(group_col).agg(
            *alias_columns(low=F.min(value) - padding, high=F.max(value) + padding)
        )
    )
    assigned_bin = F.least(
        _integer_divide((value - low) * bins, high - low) + 1, F.lit(bins)
    ).cast("int")

    def bin_edge(index: Column) -> Column:
        return (low * bins + (high - low) * index).cast("double") / (bins * unit)

    binned_df = lookup_join(values_df, ranges_df, group_col, "inner").withColumn(
        "bin_no", assigned_bin
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    return (
        union_all([binned_df, all_bins_df])
        .groupBy(group_col, "low", "high", "bin_no")
        .agg(F.count(value).alias("row_count"))
        .select(
            group_col,
            bin_no,
            *alias_columns(bin_from=bin_edge(bin_no - 1), bin_to=bin_edge(bin_no)),
            "row_count",
        )
    )


def _rank_distinct_values(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    descending: bool = False,
    **extra_measures: WindowMeasure
) -> DataFrame:
    """Return each distinct ``value`` with its count, zero-based rank range and group size ``n``."""
    counts_df = (
        df.where(F.col(column).isNotNull())
        .groupBy(*group_by, F.col(column).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    sort_key = -F.col("value") if descending else F.col("value")
    ranked_df = with_window_measures(
        materialize(counts_df),
        group_by,
        [sort_key],
        so_far=running_sum("copies"),
        n=group_sum("copies"),
        **extra_measures,
    )
    running_count = F.col("so_far")
    return ranked_df.withColumns(
        {"first_rank": running_count - F.col("copies"), "last_rank": running_count - 1}
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
