"""Skew-tolerant deduplication and joins by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.text import ColumnOrName

_SALT = "_salt"
# Salts are hash-partitioned, so several per partition are needed to even out collisions.
_SALTS_PER_PARTITION = 8
# Above the maximum number of columns in a sheet, but still a small row count for one task.
_HOT_ROWS = 20_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MOST_HOT_KEYS = 1_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName, keep_ties: bool = False
) -> DataFrame:
    """Return the first row per key in the given order, or all rows tied for first if ``keep_ties`` is set.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles one row per input task.
    """
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order: str, keep_ties: bool = False
) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` columns descending with nulls last."""
    return first_per_key(df, keys, *map(F.desc, order), keep_ties=keep_ties)


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching rows with a hot key, which may be null. Eagerly runs a job to count the keys."""
    key_hash = F.xxhash64(key)
    hot_keys = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > _HOT_ROWS)
        .orderBy(F.desc("count"))
    )
    return key_hash.isin(
        [value for (value,) in hot_keys.select(key_hash).take(_MOST_HOT_KEYS)]
    )


def salt(df: DataFrame, salt_by: str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(salt_by), F.lit(num_partitions * _SALTS_PER_PARTITION))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner, left or anti join, salting the keys to spread skewed ``left`` rows across tasks.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the join key.
    ``right`` is replicated only for the salts that occur for each key, so rare keys add no overhead.
    ``left`` is read twice. With ``store``, the replicated side is materialized first, so Spark knows its size and
    avoids shuffling ``left`` when that side is small enough to broadcast.
    """
    salted = left.withColumn(_SALT, salt(left, salt_by))
    replicated = salted.select(*keys, _SALT).distinct().join(right, list(keys))
    return salted.join(
        store(replicated) if store else replicated, [*keys, _SALT], how
    ).drop(_SALT)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
