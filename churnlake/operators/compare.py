"""Comparisons between two versions of the staging table.

Versions are matched on customer_id with NULL matching NULL (a null-safe equi
join, planned as a sort-merge or hash join on the key); values are compared
NULL-safely column by column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.operators.compact import compact, differing, restored
from churnlake.schema import SILVER_VALUE_COLUMNS, STAGED_VALUES


def _match(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Both versions of each customer side by side, in compact form, with the prefixes ``o_`` and ``n_``."""
    def side(staging: DataFrame, key: str, mark: str, prefix: str) -> DataFrame:
        rows = compact(staging.select("customer_id", *cols), STAGED_VALUES)
        return rows.select(F.col("customer_id").alias(key), F.lit(True).alias(mark),
                           *[F.col(c).alias(f"{prefix}{c}") for c in rows.columns if c != "customer_id"])

    o, n = side(old, "_ok", "_in_old", "o_"), side(new, "_nk", "_in_new", "n_")
    return o.join(n, o["_ok"].eqNullSafe(n["_nk"]), "full_outer")


def _changed_columns(cols: Sequence[str]):
    changed = differing(cols, STAGED_VALUES, "o_", "n_")
    return F.array_compact(F.array(*[F.when(differs, F.lit(c)) for c, differs in changed.items()]))


def _any_change(matched: DataFrame) -> Column:
    """Whether the two versions of a customer differ: equal rows have equal compact forms."""
    names = [c[2:] for c in matched.columns if c.startswith("o_")]
    return ~reduce(Column.__and__, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in names])


def silver_run_diff(old: DataFrame, new: DataFrame, cols: Sequence[str] = SILVER_VALUE_COLUMNS) -> DataFrame:
    """Keys added, removed or changed between two staging versions, with the changed
    columns in table order (empty for added and removed). Equal keys give no row."""
    m = _match(old, new, cols)
    changed = _changed_columns(cols)
    kind = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
            .when(_any_change(m), "changed"))
    out = m.select(
        F.coalesce(F.col("_ok"), F.col("_nk")).alias("customer_id"),
        kind.alias("change_kind"),
        F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>"))
        .cast("array<string>").alias("changed_columns"),
    )
    return out.where(F.col("change_kind").isNotNull())


def segment_migration(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers per (status, from_segment, to_segment): kept, added or removed."""
    segment = ["customer_segment"]
    m = _match(old, new, segment).select("_in_old", "_in_new", *restored(segment, STAGED_VALUES, "o_"),
                                         *restored(segment, STAGED_VALUES, "n_"))
    status = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
              .otherwise("kept"))
    return m.groupBy(
        status.alias("status"),
        F.col("o_customer_segment").alias("from_segment"),
        F.col("n_customer_segment").alias("to_segment"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def attribute_drift(old: DataFrame, new: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How the share of customers with each value of each attribute moved from ``old`` to ``new``.

    ``attribute_shift`` is the share of customers that would have to change their value to turn one
    make-up into the other: 0 for equal ones, 1 for ones with no value in common. Both measures are NULL if a table is empty.
    """
    def values(staging: DataFrame, is_new: bool) -> DataFrame:
        cells = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]
        return staging.select(F.explode(F.array(*cells)).alias("c")).select("c.*", F.lit(is_new).alias("is_new"))

    counts = values(old, False).unionAll(values(new, True)).groupBy("attribute", "value").agg(
        F.count_if(~F.col("is_new")).alias("old_customers"), F.count_if("is_new").alias("new_customers"))
    same = Window.partitionBy("attribute")
    share = lambda c: F.col(c) / F.nullif(F.sum(c).over(same), F.lit(0))
    return counts.withColumn("share_change", share("new_customers") - share("old_customers")) \
        .withColumn("attribute_shift", F.sum(F.abs("share_change")).over(same) / 2)


RECONCILE_STATUSES = ("same", "different", "only_merged", "only_extract")


def reconcile(spark: SparkSession, merged: DataFrame, rebuilt: DataFrame,
              cols: Sequence[str] = SILVER_VALUE_COLUMNS) -> DataFrame:
    """Keys per status between a change-maintained table and a rebuild: same,
    different, only_merged, only_extract. Every status gives a row."""
    m = _match(merged, rebuilt, cols)
    status = (F.when(F.col("_in_new").isNull(), "only_merged").when(F.col("_in_old").isNull(), "only_extract")
              .when(_any_change(m), "different").otherwise("same"))
    counts = m.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("_n"))
    labels = spark.createDataFrame([(s,) for s in RECONCILE_STATUSES], "status string")
    return labels.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("_n", F.lit(0)).cast("bigint").alias("customers"))
