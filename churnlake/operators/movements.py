"""Monthly recurring revenue and what moved it: customers won and lost, charges raised and lowered.

A customer's revenue changes only in months in which they have a change, and the
last change of such a month decides how they stand at its end. So one sweep over
the feed, with at most one row per customer and month in the shuffle, gives all
months at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.changes import ORDER, timed_changes
from churnlake.operators.dedup import keep_last
from churnlake.plans.silver import clean_change_rows
from churnlake.schema import CHANGE_ID, CHANGE_OP, CHANGED_AT, OP_UPSERT, RAW_KEY

REVENUE = "decimal(20,2)"
_USED = (CHANGE_ID, RAW_KEY, CHANGE_OP, CHANGED_AT)


def _revenue(present: Column | None = None) -> Column:
    """The monthly charge of a customer who has not left (a NULL charge is 0), NULL if they have."""
    active = ~F.coalesce(F.col("churned"), F.lit(False))
    return F.when(active if present is None else active & present, F.coalesce("monthly_charges", F.lit(0))).cast(REVENUE)


def _month_ends(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """Revenue of each customer before all changes (``month`` NULL) and after each month in which they changed."""
    before = staging.select("customer_id", F.lit(None).cast("date").alias("month"), _revenue().alias("revenue"))
    timed = timed_changes(changes).withColumn("month", F.trunc(CHANGED_AT, "month"))
    last = keep_last(timed, [RAW_KEY, "month"], list(ORDER))
    after = clean_change_rows(last.withColumn("_customer", F.col(RAW_KEY))).select(
        F.col("_customer").alias("customer_id"), "month", _revenue(F.col(CHANGE_OP) == OP_UPSERT).alias("revenue"))
    return before.unionByName(after)


def monthly_revenue_movements(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per month that has a change: revenue at its start and end, and what lies between.

    ``staging`` is how customers stood before all ``changes``. A customer counts
    while they have a row that is not marked as churned. Changes without a time are
    left out.
    """
    in_order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("month"))
    moved = _month_ends(staging, changes).withColumn("old", F.lag("revenue").over(in_order))
    new, old = F.col("revenue"), F.col("old")
    won, lost = new.isNotNull() & old.isNull(), new.isNull() & old.isNotNull()

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE).alias(name)

    months = moved.groupBy("month").agg(
        F.count_if(won).alias("new_customers"), total(F.when(won, new), "new_revenue"),
        total(F.when(new > old, new - old), "raised_revenue"), total(F.when(new < old, old - new), "lowered_revenue"),
        F.count_if(lost).alias("lost_customers"), total(F.when(lost, old), "lost_revenue"))
    # A handful of rows is left: the row without a month holds the revenue before all changes.
    change = F.col("new_revenue") + F.col("raised_revenue") - F.col("lowered_revenue") - F.col("lost_revenue")
    closing = F.sum(change).over(Window.orderBy(F.asc_nulls_first("month"))).cast(REVENUE)
    return months.withColumn("closing_revenue", closing) \
        .withColumn("opening_revenue", (F.col("closing_revenue") - change).cast(REVENUE)).where("month IS NOT NULL") \
        .select("month", "opening_revenue", "new_customers", "new_revenue", "raised_revenue", "lowered_revenue",
                "lost_customers", "lost_revenue", "closing_revenue")
