"""Reassemble multiline CSV records (quoted fields containing line breaks) in parallel.

A multiline record starts on a line with an odd quote count and ends on the next such line, so each
pair of consecutive odd-quote lines delimits a candidate record, called a span. A span's lines are
validated individually and merged only if the span is well formed. A malformed record therefore
loses only its own first line, and an unclosed quote never pulls the rest of a file into one task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.csv_text import split_record
from ridedesk.functions.scoring import lookup_value
from ridedesk.operators.frames import prevent_inlining, alias_columns
from ridedesk.operators.joins import lookup_join
from ridedesk.operators.ordering import with_window_measures, row_number
from ridedesk.runtime.scratch import materialize, materialize_measuring
from ridedesk.sources.csv_lines import belongs_to_tables
from ridedesk.sources.schemas import SCHEMAS

FILE_KEY = ("source_table", "file_name")

# Spans are tracked in 64-bit bitmap blocks, one bit per span. Above this limit, use a shuffle join.
MAX_BROADCAST_BLOCKS = 1_000_000


def has_odd_quotes() -> Column:
    """Return whether ``line`` has an odd quote count, i.e. opens or closes a multiline field."""
    unquoted = F.replace("line", F.lit('"'))
    return (F.octet_length("line") - F.octet_length(unquoted)) % 2 == 1


def strip_carriage_return() -> Column:
    """Strip the trailing carriage return left in the ``line`` column by a CRLF line ending."""
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def assemble_records(lines: DataFrame, odd_quote_tables: Iterable[str]) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the first line's number.

    ``lines`` is a ``csv_lines`` DataFrame that should be cheap to rescan. It also needs
    ``file_no``, ``odd`` (see :func:`has_odd_quotes`) and ``span``, the file's running count of
    odd-quote lines including the current one. Only ``odd_quote_tables`` are searched for multiline
    records, and only tables that contain any are rescanned to merge them.
    """
    columns = SCHEMAS["csv_lines"].names
    spans_df, multiline_tables = materialize_measuring(
        _well_formed_spans(lines.where(belongs_to_tables(odd_quote_tables))),
        F.collect_set("source_table"),
    )
    if not multiline_tables:
        return lines.select(columns)

    # A line can't both end a record and start one, so keep every other span in a consecutive run.
    numbered_df = with_window_measures(
        spans_df, ["file_no"], ["span"], number=row_number()
    )
    runs_df = materialize(
        numbered_df.withColumn("chain", F.col("span") - F.col("number"))
    )
    records = with_window_measures(
        runs_df, ["file_no", "chain"], ["span"], place=row_number()
    )

    in_multiline_table = belongs_to_tables(multiline_tables)
    tagged_df = _with_record(
        lines.where(in_multiline_table), records.where("place % 2 = 1")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    multiline_df = (
        tagged_df.where(F.col("record").isNotNull())
        .groupBy(*FILE_KEY, "record")
        .agg(
            *alias_columns(
                line_id=F.min("line_id"), line_no=F.min("line_no"), line=text
            )
        )
    )
    single_line_df = tagged_df.where(F.col("record").isNull()).select(columns)
    assembled_df = single_line_df.unionByName(
        materialize(multiline_df.drop("record"), compression="zstd")
    )
    # Filter both sides of the union so that a single-table query scans only one branch.
    return (
        lines.where(~in_multiline_table)
        .select(columns)
        .unionByName(assembled_df.where(in_multiline_table))
    )


def _with_record(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``record`` column: the span in ``records`` that each line belongs to, or null.

    A record consists of all lines in its span plus the odd-quote line that starts the next span.
    """
    span, step = F.col("span"), F.col("step")
    block_id = (F.shiftleft("file_no", 32) + F.shiftright(span, 6)).alias("block")
    bit_index = (span % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmaps = alias_columns(
        opens=F.bit_or(F.when(step == 0, mask)),
        closes=F.bit_or(F.when(step == 1, mask)),
    )
    blocks_df, block_count = materialize_measuring(
        records.select(
            "file_no", F.posexplode(F.array(span, span + 1)).alias("step", "span")
        )
        .groupBy(block_id)
        .agg(*bitmaps),
        F.count("*"),
    )
    keyed_df = lines.select("*", block_id)
    if block_count <= MAX_BROADCAST_BLOCKS:
        joined_df = keyed_df.join(F.broadcast(blocks_df), "block", "left")
    else:
        joined_df = lookup_join(keyed_df, blocks_df, "block", row_id="line_id")
    opens, closes = (F.getbit(name, bit_index) == 1 for name in ("opens", "closes"))
    return joined_df.withColumn(
        "record", F.when(opens, span).when(closes & F.col("odd"), span - 1)
    )


def _well_formed_spans(lines: DataFrame) -> DataFrame:
    """Return spans with valid quoting and the expected field count. Headers never start a span."""
    odd_quotes, closes = F.col("odd"), F.col("closes")
    opens = odd_quotes & ~closes
    # Each line must parse on its own once the quotes from its neighbouring lines are added.
    balanced_line = F.concat_ws(
        "", F.when(~opens, '"'), strip_carriage_return(), F.when(~closes, '"')
    )
    field_count = lookup_value(
        "source_table", {table: len(schema) for table, schema in SCHEMAS.items()}
    )
    return (
        lines.where(
            F.col("line").contains('"') & (F.col("span") > 0) & (F.col("line_no") > 1)
        )
        .withColumn(
            "closes", F.explode(F.array_distinct(F.array(F.lit(False), odd_quotes)))
        )
        .withColumn(
            "commas", prevent_inlining(F.array_size(split_record(balanced_line)) - 1)
        )
        .groupBy(
            "source_table",
            "file_no",
            (F.col("span") - closes.cast("int")).alias("span"),
        )
        .agg(
            *alias_columns(
                ends=F.count_if(odd_quotes),
                broken=F.count_if(F.col("commas").isNull()),
                fields=F.sum("commas") + 1,
            )
        )
        .where(
            (F.col("ends") == 2)
            & (F.col("broken") == 0)
            & (F.col("fields") == field_count)
        )
        .select("source_table", "file_no", "span")
    )
