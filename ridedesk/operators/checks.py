"""Data quality checks that count or list rule violations.

A rule is a condition that is true for an invalid row. As in SQL, a null condition does not match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import total
from ridedesk.operators.frames import (
    alias_columns,
    unpivot_values,
    create_small_df,
    union_all,
)

# A (table name, column name) pair.
KeyColumn = tuple[str, str]


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return ``check_name`` and ``issue_count`` for every rule, computed in a single scan."""
    counts_df = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in rules.items())
    )
    return counts_df.unpivot([], list(rules), "check_name", "issue_count")


def list_violations(
    df: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``label_col``."""
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.withColumn(label_col, F.explode(violations)).where(
        F.col(label_col).isNotNull()
    )


def check_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[Sequence[KeyColumn]]
) -> DataFrame:
    """Check primary keys and referential integrity with one scan of each table.

    Each entry of ``keys`` is a primary key followed by its foreign keys. Returns one row per column
    with ``table_name``, ``column_name``, ``row_count``, ``null_rows`` and ``distinct_keys``, plus
    ``orphan_rows`` and ``orphan_keys`` for values missing from the primary key. Keys are matched in
    one aggregation instead of joins, so duplicate ids are safe and hot keys are reduced to counts
    before the shuffle.
    """
    structs_by_table: dict[str, list[Column]] = {}
    for family, columns in enumerate(keys):
        for side, (table, column) in enumerate(columns):
            key_struct = F.struct(
                *alias_columns(
                    family=F.lit(family), side=F.lit(side), key=F.col(column)
                )
            )
            structs_by_table.setdefault(table, []).append(key_struct)
    sides = range(max(map(len, keys)))
    key_counts_df = (
        union_all(
            tables[table].select(F.inline(F.array(*structs)))
            for table, structs in structs_by_table.items()
        )
        .groupBy("family", "key")
        .agg(
            *(F.count_if(F.col("side") == side).alias(f"rows_{side}") for side in sides)
        )
        .withColumn("is_orphan", F.col("key").isNotNull() & (F.col("rows_0") == 0))
        .select(
            "*",
            unpivot_values(
                {side: F.col(f"rows_{side}") for side in sides}, "side", "rows"
            ),
        )
        .where(F.col("rows") > 0)
    )
    key_columns_df = create_small_df(
        key_counts_df.sparkSession,
        [
            (family, side, *column)
            for family, columns in enumerate(keys)
            for side, column in enumerate(columns)
        ],
        "family int, side int, table_name string, column_name string",
    )
    return (
        union_all([key_counts_df, key_columns_df])
        .groupBy("family", "side")
        .agg(
            *alias_columns(
                row_count=total("rows"),
                null_rows=total("rows", where=F.col("key").isNull()),
                distinct_keys=F.count("key"),
                orphan_rows=total("rows", where=F.col("is_orphan")),
                orphan_keys=F.count_if("is_orphan"),
            )
        )
        .join(F.broadcast(key_columns_df), ["family", "side"])
        .drop("family", "side")
    )
