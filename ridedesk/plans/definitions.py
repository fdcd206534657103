"""Business definitions expressed as column expressions over the data model."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedesk import domain
from ridedesk.functions.arithmetic import as_column, to_report_decimal
from ridedesk.functions.times import MICROS_PER_MINUTE, hours, micros_between

# Labor cost is minutes * hourly rate / 60, which a decimal cannot always represent exactly. Costs
# are therefore kept in sixtieths of a dollar (``_60ths`` columns) and divided once, at the end.
DOLLARS_PER_60TH = Fraction(1, 60)

# For the same reason, durations are summed as integer microseconds.
MINUTES_PER_MICRO = Fraction(1, MICROS_PER_MINUTE)


def to_rounded_dollars(cost_60ths: Column | str) -> Column:
    """Convert sixtieths of a dollar to dollars, rounded to cents (half away from zero)."""
    return to_report_decimal(as_column(cost_60ths) / DOLLARS_PER_60TH.denominator)


def to_dollars(cost_60ths: Column | str) -> Column:
    """Convert sixtieths of a dollar to dollars without rounding."""
    return as_column(cost_60ths).cast("double") / DOLLARS_PER_60TH.denominator


def labor_60ths() -> Column:
    """Return an event's labor cost in sixtieths of a dollar. Requires a join to agents."""
    return F.col("handling_minutes") * F.col("cost_per_hour")


def to_60ths(amount: Column | str) -> Column:
    """Convert dollars to sixtieths of a dollar, the unit used for labor costs."""
    return as_column(amount) * DOLLARS_PER_60TH.denominator


def is_primary() -> Column:
    """Return whether a ticket is primary, meaning it has no parent ticket."""
    return F.col("parent_ticket_id").isNull()


def has_valid_resolution() -> Column:
    """Return whether a ticket was resolved at or after the time it was opened."""
    return F.col("resolved_at") >= F.col("opened_at")


def resolved_before_opened() -> Column:
    """Return whether ``resolved_at`` precedes ``opened_at``, which is invalid."""
    return F.col("resolved_at") < F.col("opened_at")


def is_resolved_case() -> Column:
    """Return whether a ticket is primary, with a resolved status and valid timestamps."""
    return is_primary() & (F.col("status") == "resolved") & has_valid_resolution()


def is_first_contact_resolution() -> Column:
    """Return whether a ticket had neither an escalation nor a repeat contact."""
    return (F.col("was_escalated") == 0) & (F.col("had_repeat_contact") == 0)


def resolution_micros() -> Column:
    """Return the resolution time in microseconds, or null if it is missing or negative."""
    return F.when(has_valid_resolution(), micros_between("opened_at", "resolved_at"))


def resolution_minutes() -> Column:
    """Return the resolution time in fractional minutes, or null if it is missing or negative."""
    return resolution_micros() / MICROS_PER_MINUTE


def is_slow() -> Column:
    """Return whether a ticket's resolution time exceeds the slow-resolution threshold."""
    return resolution_micros() > domain.SLOW_RESOLUTION_MINUTES * MICROS_PER_MINUTE


def is_high_priority() -> Column:
    """Return whether a ticket has high or urgent priority."""
    return F.col("priority").isin(*domain.HIGH_PRIORITIES)


def in_repeat_window(
    opened_at: Column | str,
    start: Column | str,
    window_hours: int = domain.REPEAT_WINDOW_HOURS,
) -> Column:
    """Return whether ``opened_at`` is within ``window_hours`` after ``start``, bounds inclusive."""
    start = as_column(start)
    return as_column(opened_at).between(start, start + hours(window_hours))


def has_valid_score() -> Column:
    """Return whether a CSAT score is within the valid range."""
    return F.col("csat_score").between(domain.MIN_SCORE, domain.MAX_SCORE)


def is_satisfied() -> Column:
    """Return whether a CSAT score is within the satisfied range."""
    return F.col("csat_score").between(domain.MIN_SATISFIED_SCORE, domain.MAX_SCORE)


def is_refund() -> Column:
    """Return whether an adjustment is a fare refund."""
    return F.col("adjustment_type") == domain.REFUND


def is_appeasement() -> Column:
    """Return whether an adjustment is an appeasement (goodwill credit)."""
    return F.col("adjustment_type") == domain.APPEASEMENT


def is_av() -> Column:
    """Return whether a ride was in an autonomous vehicle (AV)."""
    return F.col("ride_type") == domain.AV
