"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``timestampdiff`` and ``date_trunc`` convert these values through the session time zone, shifting
timestamps that fall in a daylight-saving gap. These helpers don't depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Timestamp formats used in exports: year-first with seconds, or month-first without seconds.
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,9})?)?\z"
_MONTH_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})( \d\d:\d\d)?\z"


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def hours(num_hours: int) -> Column:
    """Return an interval literal of ``num_hours`` hours."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed duration from ``start`` to ``end`` in microseconds."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(midnight(date(1970, 1, 1)), timestamp)


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def round_to_second(timestamp: Column | str) -> Column:
    """Round a timestamp to the nearest second using half-even rounding."""
    timestamp = as_column(timestamp)
    seconds = F.extract(F.lit("SECOND"), timestamp)
    return timestamp + F.make_dt_interval(secs=F.bround(seconds) - seconds)


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in any export format; return null for other formats or invalid values.

    Date-only values parse as midnight, and fractional seconds are truncated to microseconds.
    """
    text = as_column(text)
    iso_text = F.when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4"),
    )
    return iso_text.try_cast("timestamp_ntz")
