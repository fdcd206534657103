"""Deduplicate rows by key.

These operators use aggregations rather than ranking windows. Each task deduplicates map-side before
the shuffle, so even a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``, with nulls first.

    The result is deterministic if rows that tie on ``order_by`` are exact duplicates. Otherwise,
    add the remaining columns as tiebreakers.
    """
    return _deduplicate(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``; see :func:`first_per_key`."""
    return _deduplicate(df, keys, order_by, F.max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_kept")
    return (
        df.groupBy(*keys).agg(selected_row).select(*keys, "_kept.*").select(df.columns)
    )
