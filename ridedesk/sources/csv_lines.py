"""Parse raw export lines (the ``csv_lines`` feed) into typed rows and rejected lines.

Each line is validated independently, so this requires no shuffle and also works on streams.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridedesk.functions.arithmetic import is_true
from ridedesk.functions.csv_text import (
    VALUE_PATTERNS,
    is_malformed,
    split_record,
    cast_field,
)
from ridedesk.functions.scoring import lookup_value
from ridedesk.operators.frames import prevent_inlining
from ridedesk.runtime.scratch import materialize
from ridedesk.sources.schemas import SCHEMAS, TABLE_SCHEMAS

# Validation outcomes, stored in the ``verdict`` column.
LOADED = "loaded"
SKIPPED = "skipped"
BAD_STRUCTURE = "bad_structure"
BAD_VALUE = "bad_value"
REJECTED = (BAD_STRUCTURE, BAD_VALUE)

QUARANTINE_TABLE = "rejected_lines"
DESTINATION = "destination"


def belongs_to_tables(tables: Iterable[str]) -> Column:
    """Build a predicate matching lines from any of the given tables.

    Uses equalities rather than ``isin`` so the optimizer can prune the branch when a query filters
    on a different table.
    """
    return reduce(
        or_, (F.col("source_table") == table for table in tables), F.lit(False)
    )


def validate_lines(
    lines: DataFrame, tables: Iterable[str] = TABLE_SCHEMAS
) -> DataFrame:
    """Validate the lines of the given tables, adding ``fields``, ``verdict`` and ``bad_column``.

    Headers and null or empty lines are skipped. Invalid quoting or a wrong field count gives
    ``BAD_STRUCTURE``. Otherwise, the first value that does not match its type gives ``BAD_VALUE``.
    """
    schemas = {table: SCHEMAS[table] for table in tables}
    line = F.col("line")
    field_count = lookup_value(
        "source_table", {table: len(schema) for table, schema in schemas.items()}
    )
    is_well_formed = is_true(F.array_size("fields") == field_count)
    invalid_column = lookup_value(
        "source_table", {t: _first_invalid_column(s) for t, s in schemas.items()}
    )
    verdict = (
        F.when((F.col("line_no") == 1) | ~is_true(line != ""), SKIPPED)
        .when(~is_well_formed, BAD_STRUCTURE)
        .when(F.col("bad_column").isNotNull(), BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        lines.where(F.col("source_table").isin(*schemas))
        .withColumn("fields", prevent_inlining(split_record(line)))
        .withColumn(
            "bad_column", prevent_inlining(F.when(is_well_formed, invalid_column))
        )
        .withColumn("verdict", verdict)
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Validate lines and add ``destination``: a table, the quarantine table, or null if skipped.

    Values the destination does not need are nulled out, so the result is cheap to store and reread.
    """
    is_loaded = F.col("verdict") == LOADED
    is_rejected = F.col("verdict").isin(*REJECTED)
    return validate_lines(lines).withColumns(
        {
            "fields": F.when(is_loaded, F.col("fields")),
            "line": F.when(is_rejected, F.col("line")),
            DESTINATION: F.when(is_loaded, F.col("source_table")).when(
                is_rejected, QUARANTINE_TABLE
            ),
        }
    )


def raw_field(table: str, column: str) -> Column:
    """Return the raw string value of a column from a valid line."""
    return F.get("fields", SCHEMAS[table].names.index(column))


def typed_columns(table: str) -> list[Column]:
    """Return expressions that cast a valid line's fields to the table's schema."""
    return [
        cast_field(raw_field(table, column.name), column.dataType).alias(column.name)
        for column in SCHEMAS[table]
    ]


def quarantine_columns() -> list[Column | str]:
    """Return the original columns of a rejected line, plus ``reason`` and ``bad_column``."""
    return [*SCHEMAS["csv_lines"].names, F.col("verdict").alias("reason"), "bad_column"]


def split_into_tables(
    routed_df: DataFrame, keep_line_id: bool = False
) -> dict[str, DataFrame]:
    """Split :func:`route_lines` output into the eight typed tables and the quarantine table."""
    lineage_columns = ["line_id"] if keep_line_id else []
    columns = {table: typed_columns(table) + lineage_columns for table in TABLE_SCHEMAS}
    columns[QUARANTINE_TABLE] = quarantine_columns()
    destination = F.col(DESTINATION)
    return {
        name: routed_df.where(destination == name).select(columns[name])
        for name in columns
    }


def stage_lines(lines: DataFrame) -> DataFrame:
    """Route and materialize lines in one pass, partitioned by destination for partition pruning."""
    return materialize(route_lines(lines), partition_by=DESTINATION)


def _first_invalid_column(schema: StructType) -> Column:
    checks = (
        F.when(is_malformed(F.get("fields", position), column.dataType), column.name)
        for position, column in enumerate(schema)
        if column.dataType in VALUE_PATTERNS
    )
    return F.coalesce(*checks, F.lit(None).cast("string"))
