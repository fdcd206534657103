"""Load CSV exports into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import flag, total
from ridedesk.operators.frames import (
    compact_partitions,
    alias_columns,
    union_all,
    union_labelled,
)
from ridedesk.operators.profiling import row_counts
from ridedesk.runtime.session import trim_native_memory
from ridedesk.sources import csv_lines
from ridedesk.sources.csv_files import open_csv_tables
from ridedesk.sources.schemas import TABLE_SCHEMAS
from ridedesk.sources.store import Output, TableStore
from ridedesk.sources.tables import Source, open_tables

_CONTROL_TOTAL_TYPE = "decimal(28,2)"


def load_raw_tables(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the CSV exports into the eight typed tables and count loaded and rejected lines.

    Duplicate and orphan records are loaded and left to the data quality checks. Rejected lines are
    quarantined with their file and line number. A rerun overwrites the tables.
    """
    stored_tables = _store_tables(spark, source, output)
    rejected = stored_tables.pop(csv_lines.QUARANTINE_TABLE).select(
        *alias_columns(table_name=F.col("source_table"), rejected_lines=F.lit(1))
    )
    return (
        union_all([row_counts(stored_tables), rejected])
        .groupBy("table_name")
        .agg(
            *alias_columns(
                row_count=total("row_count"), rejected_lines=total("rejected_lines")
            )
        )
    )


def load_csv_files(
    spark: SparkSession, paths: Mapping[str, str], output: Output = None
) -> DataFrame:
    """Load one CSV file or directory per table and return control totals for the stored data.

    Each table's totals are its row count, rejected record count, multiline row count, the sum of
    all decimal columns and the character count of all string columns.
    """

    def compute_control_totals(df: DataFrame) -> DataFrame:
        text = F.concat_ws(
            "", *(name for name, dtype in df.dtypes if dtype == "string")
        )
        decimal_sums = (
            total(name) for name, dtype in df.dtypes if dtype.startswith("decimal")
        )
        return df.agg(
            *alias_columns(
                row_count=F.count("*"),
                rejected_records=F.lit(0),
                multiline_rows=F.count_if(text.contains("\n")),
                decimal_total=sum(decimal_sums, F.lit(0)).cast(_CONTROL_TOTAL_TYPE),
                text_chars=total(F.length(text)),
            )
        )

    stored_tables = _store_files(spark, paths, output)
    rejected = stored_tables.pop(csv_lines.QUARANTINE_TABLE).select(
        *alias_columns(table_name=F.col("source_table"), rejected_records=F.lit(1))
    )
    totals = union_labelled(
        {table: compute_control_totals(df) for table, df in stored_tables.items()},
        "table_name",
    )
    return (
        union_all([totals, rejected])
        .groupBy("table_name")
        .agg(*(total(name).alias(name) for name in totals.columns[1:]))
        .withColumn("decimal_total", F.col("decimal_total").cast(_CONTROL_TOTAL_TYPE))
    )


def load_tickets_typed(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the ticket exports into typed rows and count unparseable timestamps per line."""
    table = "support_tickets"
    validated = csv_lines.validate_lines(open_tables(spark, source).csv_lines, [table])
    parse_error_flags = (
        flag(
            (csv_lines.raw_field(table, timestamp_col) != "")
            & F.col(timestamp_col).isNull()
        )
        for timestamp_col in ("opened_at", "resolved_at")
    )
    return (
        validated.where(F.col("verdict") == csv_lines.LOADED)
        .select("line_id", *csv_lines.typed_columns(table), "fields")
        .withColumn("unreadable_times", sum(parse_error_flags))
        .drop("fields")
    )


def quarantine_csv_lines(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Quarantine CSV lines that fail validation, with their location and rejection reason."""
    rejected = _get_rejected_lines(open_tables(spark, source).csv_lines)
    return TableStore.open(spark, output).write(
        csv_lines.QUARANTINE_TABLE, compact_partitions(rejected)
    )


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    return (
        csv_lines.validate_lines(lines)
        .where(F.col("verdict").isin(*csv_lines.REJECTED))
        .select(csv_lines.quarantine_columns())
    )


def _store_files(
    spark: SparkSession, paths: Mapping[str, str], output: Output
) -> dict[str, DataFrame]:
    """Load CSV files into the store without staging, since they are already split by table.

    Rejected lines are counted during each write, so tables known to have none are not rescanned.
    """
    lines = open_csv_tables(spark, paths).csv_lines
    trim_native_memory(spark)
    store = TableStore.open(spark, output)
    validation_status = F.col("verdict")
    observations = {table: Observation() for table in TABLE_SCHEMAS}
    tables = {
        table: csv_lines.validate_lines(lines, [table])
        .select(*csv_lines.typed_columns(table), validation_status)
        .observe(
            observations[table],
            F.count_if(validation_status.isin(*csv_lines.REJECTED)).alias("rejects"),
        )
        .where(validation_status == csv_lines.LOADED)
        .drop("verdict")
        for table in TABLE_SCHEMAS
    }
    # A retry skips committed tables, so reading their observations would block forever.
    already_committed = [table for table in tables if store.has_committed(table)]
    stored_tables = store.write_all(tables)
    tables_to_rescan = [
        table
        for table in tables
        if table in already_committed or observations[table].get["rejects"]
    ]
    rejected = compact_partitions(
        _get_rejected_lines(lines.where(csv_lines.belongs_to_tables(tables_to_rescan)))
    )
    return stored_tables | {
        csv_lines.QUARANTINE_TABLE: store.write(csv_lines.QUARANTINE_TABLE, rejected)
    }


def _store_tables(
    spark: SparkSession, source: Source, output: Output
) -> dict[str, DataFrame]:
    lines = csv_lines.stage_lines(open_tables(spark, source).csv_lines)
    return TableStore.open(spark, output).write_all(csv_lines.split_into_tables(lines))
