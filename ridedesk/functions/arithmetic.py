"""Helpers for sums, flags and ratios that avoid intermediate rounding."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

REPORT_DECIMAL_TYPE = "decimal(18,2)"

_WIDE_DECIMAL_TYPE = "decimal(38,6)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column | str) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return is_true(condition).cast("int")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def to_report_decimal(value: Column | str) -> Column:
    """Cast an exact numeric value to the reporting decimal type, rounding ties away from zero."""
    return as_column(value).cast(REPORT_DECIMAL_TYPE)


def ratio(
    numerator: Column | str, denominator: Column | str, scale: Fraction | int = 1
) -> Column:
    """Return ``numerator * scale / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double") * scale.numerator,
        as_column(denominator).cast("double") * scale.denominator,
    )


def cumulative_share(value: Column | str, window: WindowSpec) -> Column:
    """Return the running sum as a fraction of the total. Intended for small, aggregated reports."""
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ratio(F.sum(value).over(window), F.sum(value).over(full_window))


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: Fraction | int = 1,
    half_even: bool = False,
) -> Column:
    """Round ``numerator * scale / denominator`` once to two decimals; null on division by zero.

    Decimal ``/`` rounds its quotient, which can turn a near-tie into a tie. To avoid double
    rounding, integer division truncates to three decimals and the remainder identifies exact
    ties. Ties round away from zero, or to the even digit if ``half_even`` is set.
    """
    dividend = as_column(numerator).cast(_WIDE_DECIMAL_TYPE) * (1000 * scale.numerator)
    divisor = as_column(denominator).cast(_WIDE_DECIMAL_TYPE) * scale.denominator
    truncated = F.call_function("div", dividend, divisor) * F.lit(Decimal("0.001"))
    rounded = F.round(truncated, 2)
    if half_even:
        rounded = F.when(dividend % divisor == 0, F.bround(truncated, 2)).otherwise(
            rounded
        )
    return to_report_decimal(F.when(divisor != 0, rounded))


def rounded_percent(
    part: Column | str, whole: Column | str, half_even: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part, whole, 100, half_even)


def clip(value: Column | str, lower: object, upper: object) -> Column:
    """Clamp a value to the inclusive range ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
