"""Deterministic random sampling based on a hash of the row key.

Unlike ``rand``, results don't depend on partitioning, input order or task retries. Draws with
different ``salt`` values are independent of each other.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_bits(key: Column | str, salt: str, seed: int) -> Column:
    """Hash the seed, salt and key into 64 pseudorandom bits."""
    return F.xxhash64(F.lit(seed), F.lit(salt), key)


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Draw a uniform random number in [0, 1)."""
    bits = F.shiftrightunsigned(random_bits(key, salt, seed), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def random_position(key: Column | str, salt: str, seed: int, size: Column) -> Column:
    """Draw a uniform random integer in ``[1, size]``, or return null if ``size`` is 0."""
    return F.when(size > 0, F.pmod(random_bits(key, salt, seed), size) + 1)


def weighted_choice(draw: Column, weights: Mapping[str, Column | float]) -> Column:
    """Map a uniform draw to a label with probability proportional to the label's weight."""
    if not weights:
        return F.lit(None).cast("string")
    bounds = list(accumulate(F.lit(weight) for weight in weights.values()))
    scaled_draw = draw * bounds[-1]
    return F.coalesce(
        *(F.when(scaled_draw < bound, label) for label, bound in zip(weights, bounds))
    )
