"""Whether customers leave after their monthly charge changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.parsing import parse_decimal
from churnlake.functions.rounding import percent
from churnlake.operators.quality import WELL_FORMED_KEY
from churnlake.operators.sequence import day_chunk, ordered_walk
from churnlake.schema import CHANGE_ID, CHANGE_OP, CHANGED_AT, OP_DELETE, OP_UPSERT, RAW_KEY


def churn_after_price_rise(staging: DataFrame, changes: DataFrame, days: int = 90) -> DataFrame:
    """Prices that were raised, lowered or kept, and how many of them the customer left within ``days``.

    A price is compared with the customer's one before, the first with the charge in
    ``staging``. A customer leaves by a delete or an upsert marked as churned. Prices so
    recent that the feed ends before the ``days`` are over are left out.

    Leaving events are numbered along each customer's changes, so the next one is
    found by an equality join, however many changes a customer has.
    """
    feed = changes.where(F.col(CHANGED_AT).isNotNull() & F.col(RAW_KEY).rlike(WELL_FORMED_KEY)).select(
        CHANGE_ID, F.col(RAW_KEY).alias("customer"), F.col(CHANGED_AT).alias("at"), F.col("Contract").alias("contract_type"),
        F.when(F.col(CHANGE_OP) == OP_UPSERT, parse_decimal("MonthlyCharges", 10, 2)).alias("price"),
        ((F.col(CHANGE_OP) == OP_DELETE) | F.coalesce(F.col("Churn") == "Yes", F.lit(False))).alias("leaves")).distinct()
    counted = ordered_walk(feed, "customer", day_chunk(F.col("at")), ["at", CHANGE_ID], F.col("price"), F.col("leaves")) \
        .drop("_prev", "_next").withColumnRenamed("_running", "left_before")
    first = staging.select(F.col("customer_id").alias("customer"), F.col("monthly_charges").alias("price"))
    prices = first.unionByName(counted, allowMissingColumns=True).where("price > 0")
    compared = ordered_walk(prices, "customer", day_chunk(F.col("at"), before=F.col("at").isNull()), ["at", CHANGE_ID], F.col("price")) \
        .where("at IS NOT NULL AND _prev IS NOT NULL AND NOT leaves") \
        .withColumn("change", F.signum(F.col("price") - F.col("_prev.v")))
    end = changes.agg(F.max(CHANGED_AT).alias("feed_end"))
    compared = compared.join(F.broadcast(end), F.expr(f"at <= feed_end - INTERVAL {days} DAYS"))
    exits = counted.where("leaves").select("customer", (F.col("left_before") - 1).alias("left_before"), F.col("at").alias("left_at"))
    followed = F.coalesce(F.expr(f"left_at <= at + INTERVAL {days} DAYS"), F.lit(False))
    direction = F.when(F.col("change") > 0, "raised").when(F.col("change") < 0, "lowered").otherwise("same")
    return compared.join(exits, ["customer", "left_before"], "left").groupBy("contract_type", direction.alias("direction")) \
        .agg(F.count("*").alias("prices"), F.count_if(followed).alias("followed_by_leaving")) \
        .withColumn("leaving_percent", percent("followed_by_leaving", "prices"))
