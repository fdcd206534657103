"""Write CSV files losslessly and read them with a declared schema."""

import logging
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridedesk.functions.arithmetic import flag, coalesce_zero
from ridedesk.functions.csv_text import cast_field
from ridedesk.operators.frames import alias_columns, union_labelled
from ridedesk.operators.ordering import with_window_measures, row_number
from ridedesk.runtime.scratch import materialize, materialize_measuring
from ridedesk.sources.csv_lines import LOADED, REJECTED, validate_lines, typed_columns
from ridedesk.sources.csv_records import (
    FILE_KEY,
    assemble_records,
    has_odd_quotes,
    strip_carriage_return,
)
from ridedesk.sources.tables import Tables

# RFC 4180 quoting; whitespace and backslashes are treated as literal text.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Most readers cannot split a multiline CSV file across tasks, so keep files small.
MAX_RECORDS_PER_FILE = 1_000_000

# Identifies an input split, the byte range of a file read by a single task.
_SPLIT_KEY = [*FILE_KEY, "part_start"]

_log = logging.getLogger(__name__)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, empty nulls and microsecond timestamps."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Use :func:`open_csv_tables` for other CSV files."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.schema(string_schema).options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(path, lineSep="\n").select(
        [
            cast_field(F.col(column.name), column.dataType).alias(column.name)
            for column in schema
        ]
    )


def open_csv_tables(spark: SparkSession, paths: Mapping[str, str]) -> Tables:
    """Open one CSV file or directory per table as typed tables, plus ``csv_lines`` for load jobs.

    The typed tables contain exactly the rows a load job would write. The number of rejected records
    is logged as a warning.
    """

    def read_table(name: str) -> DataFrame:
        if name == "csv_lines":
            return read_csv_lines(spark, paths)
        if name not in paths:
            raise FileNotFoundError(
                f"the job needs the table {name!r}, but no CSV path was given"
            )
        validated_df = validate_lines(
            read_csv_lines(spark, {name: paths[name]}), [name]
        )
        typed_df, rejected_count = materialize_measuring(
            validated_df.select(*typed_columns(name), "verdict"),
            F.count_if(F.col("verdict").isin(*REJECTED)),
        )
        if rejected_count:
            _log.warning(
                "%s: rejected %d records; see quarantine_csv_lines",
                name,
                rejected_count,
            )
        return typed_df.where(F.col("verdict") == LOADED).drop("verdict")

    return Tables(read_table)


def read_csv_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one CSV file or directory per table into the ``csv_lines`` feed, one row per record.

    Supports LF and CRLF line endings. Large files are split across tasks, each counting its own
    lines. The lines are materialized once, then numbered without a shuffle using per-split offsets.
    """
    line_columns = alias_columns(
        file_name=F.col("_metadata.file_path"),
        part_start=F.col("_metadata.file_block_start"),
        place_in_task=F.monotonically_increasing_id(),
        line=F.col("value"),
    )
    raw_dfs = {
        t: spark.read.text(str(path), lineSep="\n").select(line_columns)
        for t, path in paths.items()
    }
    counted_df = (
        union_labelled(raw_dfs, "source_table")
        .withColumn("odd", has_odd_quotes())
        .withColumn("span_in_task", _running_count_in_partition("odd"))
    )
    # Materialize the counts with the lines, since another scan may split the files differently.
    lines = materialize(counted_df, compression="zstd")
    offsets_df, odd_quote_tables = _compute_split_offsets(lines)
    line_no = F.col("place_in_task") + F.col("line_shift")
    # Safe to broadcast: one row per input split, the same as in Spark's own scan plan.
    numbered_df = lines.join(F.broadcast(offsets_df), _SPLIT_KEY).select(
        (F.shiftleft("file_no", 32) + line_no).alias("line_id"),
        *FILE_KEY,
        line_no.cast("int").alias("line_no"),
        "line",
        "file_no",
        "odd",
        (F.col("span_in_task") + F.col("span_shift")).alias("span"),
    )
    return assemble_records(numbered_df, odd_quote_tables).withColumn(
        "line", strip_carriage_return()
    )


def _running_count_in_partition(flag_column: str) -> Column:
    """Return a per-partition running count of true values, including the current row."""

    @F.arrow_udf("long")
    def running_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            flags = batch.to_numpy(zero_copy_only=False)
            yield pa.array(offset + flags.cumsum(dtype="int64"))
            offset += int(flags.sum())

    return running_count.asNondeterministic()(flag_column)


def _compute_split_offsets(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Compute each split's ``file_no`` and the offsets from task-local to file-level counts.

    Also returns the tables that have a line with an odd quote count, collected in the same pass.
    """
    splits_df, odd_quote_tables = materialize_measuring(
        lines.groupBy(_SPLIT_KEY).agg(
            *alias_columns(
                lines=F.count("*"),
                odd_lines=F.count_if("odd"),
                place_before=F.min("place_in_task") - 1,
                span_before=F.min(F.col("span_in_task") - flag("odd")),
            )
        ),
        F.collect_set(F.when(F.col("odd_lines") > 0, F.col("source_table"))),
    )
    files_df = with_window_measures(
        splits_df.select(*FILE_KEY).distinct(), [], FILE_KEY, file_no=row_number()
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("part_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = alias_columns(
        line_shift=coalesce_zero(F.sum("lines").over(preceding_window))
        - F.col("place_before"),
        span_shift=coalesce_zero(F.sum("odd_lines").over(preceding_window))
        - F.col("span_before"),
    )
    return (
        materialize(
            splits_df.join(files_df, list(FILE_KEY)).select(
                *_SPLIT_KEY, "file_no", *offset_columns
            )
        ),
        odd_quote_tables,
    )
