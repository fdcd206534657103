"""Table profiling: row counts, duplicate keys, null counts and value distributions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import rounded_percent, total
from ridedesk.operators.frames import alias_columns, unpivot_values, union_labelled


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``column_count`` per table, including empty ones."""
    shapes = {
        name: df.agg(
            *alias_columns(row_count=F.count("*"), column_count=F.lit(len(df.columns)))
        )
        for name, df in tables.items()
    }
    return union_labelled(shapes, "table_name")


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``key_column``, ``row_count``, ``column_count`` and ``duplicate_keys``.

    ``duplicate_keys`` is the row count minus the distinct key count, so it includes all null keys.
    """
    return df.agg(
        *alias_columns(
            key_column=F.lit(key),
            row_count=F.count("*"),
            column_count=F.lit(len(df.columns)),
            duplicate_keys=F.count("*") - F.count_distinct(key),
        )
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return one row with ``duplicate_rows``: total minus distinct rows, with nulls equal."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return counts.agg(total(F.col("_copies") - 1).alias("duplicate_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``row_count`` for each column containing nulls.

    All columns are counted in a single scan.
    """
    non_null_counts = df.agg(
        F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in df.columns)
    )
    null_count_exprs = {column: F.col("_rows") - F.col(column) for column in df.columns}
    return non_null_counts.select(
        unpivot_values(null_count_exprs, "column_name", "null_count"),
        F.col("_rows").alias("row_count"),
    ).where(F.col("null_count") > 0)


def value_distributions(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute value counts for each named single-column DataFrame.

    Returns ``distribution``, ``value`` as a string, ``row_count`` and ``share_pct``, which is
    rounded half to even.
    """
    string_dfs = {
        name: df.select(df[0].cast("string").alias("value"))
        for name, df in column_dfs.items()
    }
    total_rows = F.sum("row_count").over(Window.partitionBy("distribution"))
    return (
        union_labelled(string_dfs, "distribution")
        .groupBy("distribution", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("_whole", total_rows)
        .withColumn("share_pct", rounded_percent("row_count", "_whole", half_even=True))
        .drop("_whole")
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and a 128-bit ``checksum`` independent of row order."""
    # Spark's hash functions skip nulls, so hash a null indicator for each column as well.
    hash_inputs = [*df.columns, *(F.col(name).isNull() for name in df.columns)]
    hash_sums = (
        total(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (0, 1)
    )
    return df.agg(*alias_columns(row_count=F.count("*"), checksum=F.array(*hash_sums)))


class CopyComparison(NamedTuple):
    """Row counts of a table and its copy, and the number of rows missing from the copy."""

    original_rows: int
    copy_rows: int
    unmatched_rows: int


def compare_copy(original_df: DataFrame, copy_df: DataFrame) -> CopyComparison:
    """Reconcile a copy with its original, matching rows one-to-one.

    The comparison is null-safe and treats empty strings as null. Fingerprints are checked first to
    avoid shuffling the rows; the row-level comparison runs only if they differ.
    """
    normalized_cols = [
        F.nullif(name, F.lit("")).alias(name) if data_type == "string" else name
        for name, data_type in original_df.dtypes
    ]
    original_df, copy_df = original_df.select(normalized_cols), copy_df.select(
        normalized_cols
    )
    expected = fingerprint(original_df).first()
    actual = fingerprint(copy_df).first()
    unmatched_count = (
        0 if expected == actual else original_df.exceptAll(copy_df).count()
    )
    return CopyComparison(expected.row_count, actual.row_count, unmatched_count)
