"""Lookup tables and additive rule scores as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import as_column, flag


def lookup_value(
    value: Column | str, mapping: Mapping, default: object = None
) -> Column:
    """Look up a value in a small literal mapping; return ``default`` for null or unmapped keys."""
    value = as_column(value)
    matches = (F.when(value == key, result) for key, result in mapping.items())
    return F.coalesce(*matches, F.lit(default))


@dataclass(frozen=True)
class RuleScore:
    """A capped additive score: a per-category base plus an increment for each true condition."""

    base: float
    increments: Mapping[str, float]
    cap: float
    base_by_category: Mapping[str, float] = field(default_factory=dict)

    def score(self, category: Column | str, conditions: Mapping[str, Column]) -> Column:
        """Sum the score in decimal to avoid floating-point error. Null conditions are false."""
        bases = {
            name: _decimal_literal(base) for name, base in self.base_by_category.items()
        }
        points = lookup_value(category, bases, _decimal_literal(self.base))
        for name, increment in self.increments.items():
            points += flag(conditions[name]) * _decimal_literal(increment)
        return F.least(points, _decimal_literal(self.cap)).cast("double")


def _decimal_literal(number: float) -> Column:
    return F.lit(Decimal(str(number)))
