"""Neighbours and running counts along each key's ordered rows, safe for hot keys.

A plain ``lag``/``lead`` window puts every row of a key into one task; a test
account holding a third of a change feed would then be one task. Here each
key's rows are cut into chunks (a chunk column that grows with the order, e.g.
the day of the change), the window runs per (key, chunk), and a table with one
row per (key, chunk), aggregated from the rows inside each task, carries the
neighbour across chunk boundaries and the count of earlier rows. That table is
small per key (one row per chunk), and joining it back reuses the window's
partitioning, so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_K = "_walk_key"
_C = "_walk_chunk"


def ordered_walk(df: DataFrame, key: str, chunk: Column, order: Sequence[str], value: Column,
                 flag: Column | None = None) -> DataFrame:
    """Add ``_prev`` and ``_next`` (a struct ``v`` holding ``value`` of the key's previous /
    next row in ``order``, NULL at the ends) and, with ``flag``, ``_running`` (the number of
    the key's rows up to and including this one where ``flag`` is true).

    ``order`` names columns sorted ascending, NULL first; ``chunk`` must not decrease
    along that order within a key. NULL keys are one key. The per-chunk table is
    aggregated from the input rows (partially, inside each task), so the rows
    themselves are shuffled once, for the window.
    """
    d = df.withColumn(_K, F.struct(F.col(key).alias("k"))).withColumn(_C, chunk)
    d = d.withColumn("_walk_v", F.struct(value.alias("v")))
    d = d.withColumn("_walk_f", (flag if flag is not None else F.lit(False)).cast("int"))
    ranked = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col("_walk_v").alias("w"))
    groups = d.groupBy(_K, _C).agg(
        F.min(ranked).alias("_gmin"), F.max(ranked).alias("_gmax"), F.sum("_walk_f").alias("_gcount"))
    gw = Window.partitionBy(_K).orderBy(_C)
    groups = groups.select(
        _K, _C,
        F.lag(F.col("_gmax.w")).over(gw).alias("_prev_group"),
        F.lead(F.col("_gmin.w")).over(gw).alias("_next_group"),
        F.coalesce(F.sum("_gcount").over(gw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    w = Window.partitionBy(_K, _C).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    d = (d.withColumn("_p", F.lag("_walk_v").over(w))
         .withColumn("_n", F.lead("_walk_v").over(w))
         .withColumn("_cnt", F.sum("_walk_f").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    out = d.join(groups, [_K, _C], "left")
    out = (out.withColumn("_prev", F.coalesce("_p", "_prev_group"))
           .withColumn("_next", F.coalesce("_n", "_next_group")))
    if flag is not None:
        out = out.withColumn("_running", (F.col("_cnt") + F.col("_offset")).cast("bigint"))
    return out.drop(_K, _C, "_walk_v", "_walk_f", "_p", "_n", "_cnt", "_prev_group", "_next_group", "_offset")


def day_chunk(ts: Column, before: Column | None = None) -> Column:
    """Days since 1970 of ``ts``; rows where ``before`` holds get chunk -1 (ahead of all days)."""
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    return day if before is None else F.when(before, F.lit(-1).cast("bigint")).otherwise(day)
