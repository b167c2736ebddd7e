"""Deduplication: keep the first row per key, count surplus rows.

``keep_first`` is a ``row_number() == 1`` window. Spark plans it with a
``WindowGroupLimit`` before the shuffle, so each map task sends at most one row
per key: a key that holds a third of all rows (a test account) costs one row per
map task in the exchange, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """One row per key (NULL keys form one key): the first by ``order_by`` ascending.

    ``order_by`` must make rows unique within a key for a deterministic result,
    e.g. ``(source_file, line_number)`` for file order.
    """
    w = Window.partitionBy(*keys).orderBy(*[_asc(c) for c in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """One row per key: the last by ``order_by`` (the first by it descending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_first() if isinstance(c, str) else c
                                            for c in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``duplicate_rows``: rows beyond the first per key (three rows of a key count 2).

    NULL keys count as one key. Grouping is partial + final, so a hot key is
    summed map-side.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
