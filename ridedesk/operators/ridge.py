"""Ridge regression with one coefficient per level, for factors of any cardinality.

The normal equations are solved by the conjugate gradient method, with vectors stored as columns of
a table with one row per level. The preconditioner solves the block of the most frequent levels
exactly and uses only the diagonal for the rest, so a typical model converges in one iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import total
from ridedesk.functions.literals import literal_map
from ridedesk.operators.frames import alias_columns
from ridedesk.operators.joins import lookup_join
from ridedesk.operators.regression import term
from ridedesk.runtime.scratch import materialize, materialize_measuring

INTERCEPT = "intercept"

# Size of the exactly solved preconditioner block. Affects the iteration count, not the result.
FREQUENT_TERMS = 256
TOLERANCE = 1e-8
MAX_STEPS = 1_000


def fit_ridge(cells: DataFrame, factors: Sequence[str], penalty: float) -> DataFrame:
    """Fit a ridge regression and return each ``term`` with its coefficient, ``effect``.

    Minimizes the sum of squared errors plus ``penalty`` times the sum of squared coefficients.
    ``cells`` comes from :func:`aggregate_cells`. The ``intercept`` term isn't penalized.
    """
    terms = F.array(F.lit(INTERCEPT), *(term(name, name) for name in factors))
    cells = cells.withColumns(
        {"terms": terms, "weight": F.col("row_count").cast("double")}
    )
    cell_terms = materialize(
        cells.withColumn("cell", F.monotonically_increasing_id()).select(
            "cell", "weight", "outcome_sum", F.explode("terms").alias("term")
        )
    )
    l2_penalty = F.when(F.col("term") == INTERCEPT, 0.0).otherwise(penalty)
    state = materialize(
        cell_terms.groupBy("term")
        .agg(
            *alias_columns(
                diagonal=F.sum("weight") + l2_penalty,
                residual=F.sum("outcome_sum").cast("double"),
            )
        )
        .withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    )
    top_terms, block = _build_frequent_term_block(cells, state)

    def apply_preconditioner(df: DataFrame) -> Column:
        residuals = dict(
            df.where(F.col("term").isin(top_terms)).select("term", "residual").collect()
        )
        solution = np.linalg.solve(block, [residuals[name] for name in top_terms])
        block_value = literal_map(dict(zip(top_terms, solution.tolist())), "double")[
            F.col("term")
        ]
        return F.coalesce(block_value, F.col("residual") / F.col("diagonal"))

    residual = F.col("residual")
    direction = F.col("direction")
    correction = F.col("correction")
    sq_residual_norms: list[float] = []
    for _ in range(MAX_STEPS):
        state = state.withColumn("correction", apply_preconditioner(state))
        sq_residual_norms += state.agg(total(residual * correction)).first()
        if sq_residual_norms[-1] <= TOLERANCE**2 * sq_residual_norms[0]:
            return state.select("term", "effect")
        beta = (
            sq_residual_norms[-1] / sq_residual_norms[-2]
            if len(sq_residual_norms) > 1
            else 0.0
        )
        state = state.withColumn("direction", correction + beta * direction).drop(
            "image"
        )
        matvec_df = (
            lookup_join(cell_terms, state.select("term", "direction"), "term", "inner")
            .withColumn("predicted", F.sum(direction).over(Window.partitionBy("cell")))
            .groupBy("term")
            .agg(F.sum(F.col("weight") * F.col("predicted")).alias("image"))
        )
        state, curvature = materialize_measuring(
            state.join(matvec_df, "term").withColumn(
                "image", F.col("image") + l2_penalty * direction
            ),
            F.sum(direction * F.col("image")),
        )
        step_size = sq_residual_norms[-1] / curvature
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
        )
    raise ArithmeticError(f"the ridge regression did not converge in {MAX_STEPS} steps")


def _build_frequent_term_block(
    cells: DataFrame, levels: DataFrame
) -> tuple[list[str], np.ndarray]:
    """Return the most frequent terms and their submatrix of the normal equations."""
    top_rows = levels.orderBy(F.desc("diagonal"), "term").take(FREQUENT_TERMS)
    term_to_index = {row.term: index for index, row in enumerate(top_rows)}
    indices = F.transform("terms", lambda name: literal_map(term_to_index, "int")[name])
    cooccurrences = (
        cells.select("weight", F.array_compact(indices).alias("places"))
        .withColumn("i", F.explode("places"))
        .withColumn("j", F.explode("places"))
        .where("i < j")
        .groupBy("i", "j")
        .sum("weight")
    )
    block = np.diag([row.diagonal for row in top_rows])
    for i, j, weight in cooccurrences.collect():
        block[i, j] = block[j, i] = weight
    return list(term_to_index), block
