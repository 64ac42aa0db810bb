"""Relational building blocks with semantics of their own.

Plain selects, filters, joins and aggregates are written directly with the
DataFrame API where they are used; only patterns that carry a rule (latest
row per key, exists flag, share of a total, top-k with a
unique tie-break) live here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under ``order`` (e.g. newest first).

    ``row_number() = 1`` is planned by Catalyst as a window group limit: each
    map task keeps only its best row per key before the shuffle, so a key
    holding a large share of the rows moves at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def exists_flag(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, flag: str) -> DataFrame:
    """Adds a 0/1 column: 1 when some ``child`` row has the parent's key. No fan-out."""
    keys = child.where(F.col(child_key).isNotNull()).select(F.col(child_key).alias("__key")).distinct()
    keys = keys.withColumn("__hit", F.lit(1))
    joined = parent.join(keys, parent[parent_key] == keys["__key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(0))).drop("__key", "__hit")


def with_share_of_total(df: DataFrame, value: str, name: str, scale: int = 1, precision: int = 4) -> DataFrame:
    """Adds ``value`` as a percentage of its column total, rounded half away from zero.

    The total is one global aggregate used as a scalar subquery, not a
    window over the whole input.
    """
    from loanlens.functions.exprs import ratio_pct

    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, ratio_pct(value, total, scale, precision))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """``ORDER BY … LIMIT k`` planned as a distributed partial top-k.

    ``order`` must end with a unique key so that ties never make the result
    depend on partitioning.
    """
    return df.orderBy(*order).limit(k)


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """``1 + number of rows with a larger value``; NULL values rank after all others.

    For grouped (small) results only: it is a window over the whole frame.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int"))
