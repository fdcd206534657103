"""Deterministic sampling, reproducible across runs and independent of input order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import coalesce_zero
from ridedesk.functions.draws import (
    random_bits,
    random_position,
    uniform,
    weighted_choice,
)
from ridedesk.functions.scoring import lookup_value
from ridedesk.operators.frames import prevent_inlining, alias_columns
from ridedesk.operators.ordering import with_window_measures, row_number


def sample_ids(
    df: DataFrame, id_column: str, sample_size: int, purpose: str, seed: int
) -> list:
    """Randomly sample exactly ``sample_size`` of the unique IDs, or all if there are fewer."""
    shuffled = df.select(id_column).orderBy(
        random_bits(id_column, purpose, seed), id_column
    )
    return [row[0] for row in shuffled.take(sample_size)]


def resample_by_stratum(
    df: DataFrame, id_column: str, stratum: str, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Resample with replacement to the same row count, weighting each row by its stratum.

    Returns the rows of the weighted strata with their ``weight`` and ``times_drawn``. Each row
    generates one draw, first of a stratum and then of a position in it, so the sample size is
    exact and no single task has to process all the draws.
    """
    population = df.where(F.col(stratum).isin(*weights))
    counts = dict(population.groupBy(stratum).count().take(len(weights)))
    stratum_sizes = {name: counts.get(name, 0) for name in weights}
    total_weights = {
        name: float(weight * stratum_sizes[name]) for name, weight in weights.items()
    }

    drawn_stratum = weighted_choice(uniform(id_column, "stratum", seed), total_weights)
    drawn_position = random_position(
        id_column, "place", seed, lookup_value(stratum, stratum_sizes)
    )
    draw_counts = (
        population.withColumn(stratum, prevent_inlining(drawn_stratum))
        .groupBy(stratum, drawn_position.alias("_place"))
        .agg(F.count("*").alias("_draws"))
    )
    weight = lookup_value(stratum, weights).cast("double")
    return (
        with_window_measures(population, [stratum], [id_column], _place=row_number())
        .join(draw_counts, [stratum, "_place"], "left")
        .select(
            *df.columns,
            *alias_columns(weight=weight, times_drawn=coalesce_zero("_draws"))
        )
    )
