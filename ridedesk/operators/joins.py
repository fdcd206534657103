"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream reuses the partitioning. Joins against aggregates don't qualify, so hot keys
are salted here instead.
"""

import re
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedesk.functions.arithmetic import is_true
from ridedesk.runtime.scratch import materialize_measuring, release
from ridedesk.runtime.session import parallelism

# Approximate row count at which a key is salted. The session setting overrides the default.
HOT_KEY_ROWS_SETTING = "spark.ridedesk.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Larger hot key tables use a shuffle join, which AQE can split, instead of a broadcast.
MAX_BROADCAST_HOT_KEYS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALTS_PER_HOT_KEY_ROWS = 4
_SALTS_PER_TASK = 4
_SALT, _SALTS = "_salt", "_salts"


class HotKeys(NamedTuple):
    """A materialized table of each hot ``key`` and its number of ``salts``, plus its row count."""

    table: DataFrame
    size: int


_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, int], HotKeys]] = (
    WeakKeyDictionary()
)


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit or " ")
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold_bytes
    )


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find a column's hot keys, including null, with salt counts proportional to their row counts.

    Frequencies are estimated from a sample, and the result is cached per DataFrame and column.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    cache = _hot_key_cache.setdefault(rows, {})
    if (key, threshold) not in cache:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample = rows.select(F.col(key).alias("key")).sample(fraction, seed=0)
        skew_ratio = F.col("count") / (fraction * threshold)
        max_salts = F.lit(_SALTS_PER_TASK * parallelism(spark))
        salt_count = F.least(
            F.ceil(skew_ratio * _SALTS_PER_HOT_KEY_ROWS), max_salts
        ).alias("salts")
        hot_keys = (
            sample.groupBy("key")
            .count()
            .where(skew_ratio >= 1)
            .select("key", salt_count)
        )
        cache[key, threshold] = HotKeys(*materialize_measuring(hot_keys, F.count("*")))
    return cache[key, threshold]


def release_hot_keys(rows: DataFrame) -> None:
    """Release a DataFrame's cached hot keys once its joins are done, e.g. after a micro-batch."""
    release(*(entry.table for entry in _hot_key_cache.pop(rows, {}).values()))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique join keys, salting hot keys to avoid skew.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and the result always matches
    the unsalted join. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same
    key distribution as ``keys_like`` to sample for hot keys. ``row_id`` distinguishes rows that
    share a key. It defaults to the first non-key column, which is the wrong choice if an earlier
    join has moved its own key to the front.
    """
    key_source = rows if keys_like is None else keys_like
    if (
        can_broadcast(key_source)
        or can_broadcast(lookup_df)
        or not find_hot_keys(key_source, key).size
    ):
        return rows.join(lookup_df, key, how)

    hot_keys, hot_key_count = find_hot_keys(key_source, key)
    hot_keys = hot_keys.toDF("_hot_key", _SALTS)
    hot_keys = (
        F.broadcast(hot_keys) if hot_key_count <= MAX_BROADCAST_HOT_KEYS else hot_keys
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        return joined.withColumn(_SALT, salt).drop(*hot_keys.columns)

    # Hashing the partition ID also spreads exact duplicates. Unlike a random salt, it is
    # deterministic across task retries.
    id_cols = [row_id] if row_id else rows.drop(key).columns[:1]
    salt_count = F.coalesce(_SALTS, F.lit(1))
    row_salt = F.pmod(F.hash(*id_cols, F.spark_partition_id()), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup_df, all_salts), [key, _SALT], how)
        .drop(_SALT)
    )


def composite_key(*columns: str) -> Column:
    """Combine columns into a single null-safe string join key for :func:`lookup_join`."""
    return F.to_json(F.struct(*columns))


def with_membership_flag(
    rows: DataFrame,
    key: str,
    ids: DataFrame,
    name: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column for whether the key is in ``ids`` (one column, duplicates allowed)."""
    members = ids.toDF(key).distinct().withColumn(name, F.lit(True))
    return lookup_join(rows, members, key, keys_like=keys_like).withColumn(
        name, is_true(name)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, whose only column is the join key and must be distinct."""
    return lookup_join(rows, keys, *keys.columns, how="left_semi").select(rows.columns)
