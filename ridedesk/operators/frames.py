"""Helpers for unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a column that holds the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression by its keyword, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_values(
    values: Mapping[object, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator column that emits a ``(label_col, value_col)`` row for each entry.

    All values must have the same type.
    """
    entries = (
        F.struct(F.lit(key).alias(label_col), v.alias(value_col))
        for key, v in values.items()
    )
    return F.inline(F.array(*entries))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that the optimizer won't inline it into filters and join keys.

    Inlining repeats expensive work, and grows the plan exponentially when each column in a chain
    references the previous one several times. Generator output is opaque to the optimizer, so this
    explodes a single-element array.
    """
    return F.explode(F.array(expr))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing a small file per task."""
    return df.hint("rebalance")
