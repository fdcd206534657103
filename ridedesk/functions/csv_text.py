"""Strict parsing of CSV records (RFC 4180) and their field values.

``from_csv`` silently repairs unclosed quotes and accepts ``1e3`` or ``1.005`` as monetary amounts.
This module defines the grammar explicitly so that loads can reject such records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
)

from ridedesk.functions.times import parse_timestamp

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required format per validated type. Strings, dates and timestamps are never flagged as malformed.
VALUE_PATTERNS = {
    IntegerType(): r"\A-?\d{1,9}\z",
    DecimalType(10, 2): r"\A-?\d{1,8}(\.\d{1,2})?\z",
    BooleanType(): r"\A(?i:true|false)\z",
}


def split_record(line: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Check whether non-empty text fails to match its type's pattern in ``VALUE_PATTERNS``."""
    return (text != "") & ~text.rlike(VALUE_PATTERNS[data_type])


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null for empty or unparseable text."""
    if isinstance(data_type, DateType | TimestampNTZType):
        return parse_timestamp(text).cast(data_type)
    return F.when(text != "", text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
