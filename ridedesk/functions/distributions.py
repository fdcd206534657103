"""Normal and Student's t tail probabilities, which Spark SQL does not provide.

These functions run after aggregation, on one row per hypothesis.
"""

import math
import sys
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Degrees of freedom above which Hill's normal approximation is more precise than the beta function.
_LARGE_DF = 100_000


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value for a z-statistic."""
    return _apply_elementwise(normal_tail, z)


def student_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value for a t-statistic with ``df`` degrees of freedom."""
    return _apply_elementwise(student_tail, t, df)


def student_critical_value(alpha: float, df: Column) -> Column:
    """Return the two-sided critical t-value at significance level ``alpha``."""
    return _apply_elementwise(student_tail_inverse, F.lit(alpha), df)


def normal_tail(z: float) -> float:
    """Compute P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2))


def student_tail(t: float, df: float) -> float:
    """Compute P(|T| >= |t|), preserving relative precision in the extreme tail."""
    odds = t * t / df
    if odds == 0:
        return 1.0
    if df > _LARGE_DF:
        z = math.sqrt((df - 0.5) * math.log1p(odds))
        return normal_tail(z + (z**3 + 3 * z) / (48 * (df - 0.5) ** 2))
    a, b, x = df / 2, 0.5, 1 / (1 + odds)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(b * math.log(odds) - (a + b) * math.log1p(odds) - log_beta)
    if x < (a + 1) / (a + b + 2):
        return prefactor / (a * _beta_continued_fraction(a, b, x))
    return 1 - prefactor / (b * _beta_continued_fraction(b, a, odds * x))


def student_tail_inverse(probability: float, df: float) -> float:
    """Solve ``student_tail(t, df) == probability`` for positive t by bisection."""
    low, high = 0.0, 1.0
    while student_tail(high, df) > probability:
        low, high = high, 2 * high
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if student_tail(mid, df) > probability else (low, mid)
    return high


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    value, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        c, d = 1 + term / c, 1 / (1 + term * d)
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            return value


def _apply_elementwise(func: Callable[..., float], *columns: Column) -> Column:
    """Apply a scalar function of doubles as an Arrow UDF; null or non-finite inputs yield null."""

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.fill_null(math.nan).to_pylist() for array in arrays))
        results = [func(*row) if all(map(math.isfinite, row)) else None for row in rows]
        return pa.array(results, pa.float64())

    return F.arrow_udf(apply, "double")(*(column.cast("double") for column in columns))
