"""Salted many-to-one joins for skewed join keys.

Adaptive query execution detects skew by partition size in bytes, but duplicate rows compress to almost
nothing. Hot keys are therefore detected by row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import quote
from lakeflux.operators.frames import can_be_broadcast
from lakeflux.operators.merge import left_join, semi_join, anti_join
from lakeflux.operators.sketches import frequent_values

_HOT_KEY_MIN_FRACTION = 0.001
_HOT_KEY_MIN_ROWS = 1000
_SALT = "_salt"


def is_hot_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Collect the keys with at least 0.1% of the rows (about 1,000 keys at most) and return a predicate for them."""
    key_hash = F.xxhash64(*map(quote, join_keys))
    frequent_df = frequent_values(
        df.select(key_hash.alias("key_hash")), ["key_hash"], _HOT_KEY_MIN_FRACTION
    )
    hot_keys = frequent_df.filter(
        F.col("estimated_rows") >= _HOT_KEY_MIN_ROWS
    ).collect()
    return key_hash.isin([row.field_value for row in hot_keys])


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot-key rows by partition ID and replicate the matching `lookup_df` row for every salt value.

    The join keys must be unique in `lookup_df` and have the same types on both sides. If `lookup_df` is
    small enough to broadcast, there is no shuffle and salting is skipped.
    """
    if can_be_broadcast(lookup_df):
        return df, F.broadcast(lookup_df), list(join_keys)
    num_salts = F.when(
        is_hot_key(df, join_keys), df.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    return (
        df.withColumn(_SALT, F.spark_partition_id() % num_salts),
        lookup_df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*join_keys, _SALT],
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run `merge.left_join`, salting hot keys to spread their rows across tasks."""
    return left_join(*_salt_hot_keys(df, lookup_df, join_keys)).drop(_SALT)


def salted_semi_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run `merge.semi_join`, salting hot keys to spread their rows across tasks."""
    return semi_join(*_salt_hot_keys(df, lookup_df, join_keys)).drop(_SALT)


def salted_anti_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run `merge.anti_join`, salting hot keys to spread their rows across tasks."""
    return anti_join(*_salt_hot_keys(df, lookup_df, join_keys)).drop(_SALT)
