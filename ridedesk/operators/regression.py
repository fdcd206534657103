"""Logistic regression on categorical factors, fitted with MLlib.

Rows with identical factor values are first aggregated into one weighted cell. That gives the same
optimum, and the solver iterates over the cells instead of the rows. Only the model is collected to
the driver, and its terms are indicators or hashed levels, so its size is bounded regardless of
cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import as_column, coalesce_zero, total
from ridedesk.functions.literals import literal_map
from ridedesk.operators.frames import alias_columns, unpivot_values
from ridedesk.runtime.scratch import cached, materialize

# Number of feature hashing buckets. Collisions are rare with a few hundred levels.
HASHED_TERMS = 2**17

# Solver tolerances. Predictions converge long before the coefficients of correlated terms do.
EFFECT_TOLERANCE = 1e-10
PREDICTION_TOLERANCE = 1e-5

_CELLS_PER_TASK = 100_000


def term(factor: Column | str, level: Column | str) -> Column:
    """Return the model term name for one level of a factor. Null is treated as its own level."""
    return F.concat_ws("=", F.lit(factor), as_column(level).cast("string"))


def hashed_terms(factors: Sequence[str]) -> list[Column]:
    """Hash the row's level of each factor into one of ``HASHED_TERMS`` buckets."""
    return [
        F.pmod(F.hash(term(name, name)), HASHED_TERMS).cast("string")
        for name in factors
    ]


def indicator_terms(factors: Sequence[str]) -> list[Column]:
    """Return one term per boolean factor: the factor's name where it is true, otherwise null."""
    return [F.when(F.col(factor), factor) for factor in factors]


def aggregate_cells(
    df: DataFrame, factors: Sequence[str], outcome: Column | str
) -> DataFrame:
    """Materialize one row per combination of factors, with ``row_count`` and ``outcome_sum``."""
    agg_exprs = alias_columns(row_count=F.count("*"), outcome_sum=total(outcome))
    return materialize(df.groupBy(*factors).agg(*agg_exprs))


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model: an intercept plus one coefficient (effect) for each of a row's terms."""

    terms: Sequence[Column]
    intercept: float
    effects: dict[str, float]

    def effect(self, term_name: Column) -> Column:
        """Return a term's coefficient, or 0 if the term was not seen in training."""
        return coalesce_zero(literal_map(self.effects, "double")[term_name])

    def prediction(self) -> Column:
        """Return the linear predictor for a row."""
        return sum((self.effect(name) for name in self.terms), F.lit(self.intercept))

    def probability(self) -> Column:
        """Return a row's predicted probability under a logistic model."""
        return 1 / (1 + F.exp(-self.prediction()))


def fit_logistic(
    cells: DataFrame,
    terms: Sequence[Column],
    penalty: float,
    tolerance: float = EFFECT_TOLERANCE,
) -> AdditiveModel | None:
    """Fit an L2-regularized logistic regression.

    Minimizes the total log loss plus ``penalty / 2`` times the sum of squared coefficients.
    ``terms`` come from :func:`hashed_terms` or :func:`indicator_terms`. The outcome is 0 or 1.
    Returns None unless both classes are present, as there is otherwise no finite optimum.
    """
    cell_count, row_count, positives = _totals(cells)
    if not 0 < positives < row_count:
        return None
    pos_weight = F.col("outcome_sum")
    by_label = unpivot_values(
        {1.0: pos_weight, 0.0: F.col("row_count") - pos_weight}, "_label", "_weight"
    )
    examples = cells.select("*", by_label).where(F.col("_weight") > 0)
    estimator = LogisticRegression(regParam=penalty / row_count, tol=tolerance)
    return _fit(estimator, examples, terms, cell_count)


def fitted_probability(
    cells: DataFrame, terms: Sequence[Column], penalty: float
) -> Column:
    """Return a row's probability of outcome 1, or the smoothed base rate if no model can be fit."""
    if model := fit_logistic(cells, terms, penalty, PREDICTION_TOLERANCE):
        return model.probability()
    _, row_count, positives = _totals(cells)
    return F.lit((positives + 1) / (row_count + 2))


def _totals(cells: DataFrame) -> tuple[int, int, float]:
    return cells.agg(
        F.count("*"), total("row_count"), total("outcome_sum").cast("double")
    ).first()


def _fit(
    estimator: LogisticRegression,
    examples: DataFrame,
    terms: Sequence[Column],
    cell_count: int,
) -> AdditiveModel:
    """Encode terms as sparse vectors and fit on examples with ``_label`` and ``_weight``."""
    terms_df = examples.select(
        F.array_compact(F.array(*terms)).alias("terms"), "_label", "_weight"
    )
    # A deterministic row order makes the solver's floating-point sums reproducible across runs.
    partitioned_df = terms_df.repartition(cell_count // _CELLS_PER_TASK + 1, "terms")
    with cached(partitioned_df.sortWithinPartitions("terms", "_label")) as training_df:
        distinct_terms = training_df.select(F.explode("terms")).distinct().collect()
        vocabulary = sorted(name for (name,) in distinct_terms) or [""]
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
        estimator.setParams(
            labelCol="_label", weightCol="_weight", standardization=False, maxIter=500
        )
        model = estimator.fit(encoder.transform(training_df))
    effects = dict(zip(vocabulary, model.coefficients.toArray().tolist()))
    return AdditiveModel(terms, model.intercept, effects)
