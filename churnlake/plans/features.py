"""Feature table for churn models: customers as known at a cutoff, and whether they left soon after.

Everything but the label comes from changes made up to the cutoff, so a model never
sees the future. Each cutoff has a partition of its own in the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.changes import subscriber_state_as_of, timed_changes
from churnlake.schema import CHANGE_ID, CHANGE_OP, CHANGED_AT, LABEL_TRUE, OP_DELETE, RAW_KEY, SILVER_COLUMNS

WINDOW_DAYS = 90
KNOWN = [c for c in SILVER_COLUMNS if c not in ("churned", "ingestion_timestamp")]


def churn_features(staging: DataFrame, changes: DataFrame, cutoff: str, days: int = WINDOW_DAYS) -> DataFrame:
    """One row per customer still subscribed at ``cutoff``.

    Beside the customer's columns: ``changes_before`` (changes in the ``days`` up to
    the cutoff), ``charge_change`` (monthly charge against the one in ``staging``) and
    the label ``left_after`` (removed or marked as left in the ``days`` after it).
    """
    moment = F.lit(cutoff).cast("timestamp_ntz")
    window = F.expr(f"INTERVAL {days} DAYS")
    at = F.col(CHANGED_AT)
    left = (F.col(CHANGE_OP) == OP_DELETE) | F.col("Churn").isin(*LABEL_TRUE)
    near = timed_changes(changes).where((at > moment - window) & (at <= moment + window)) \
        .select(CHANGE_ID, RAW_KEY, CHANGED_AT, CHANGE_OP, "Churn").distinct()
    behaviour = near.groupBy(F.col(RAW_KEY).alias("customer_id")).agg(
        F.count_if(at <= moment).alias("changes_before"),
        F.coalesce(F.bool_or((at > moment) & left), F.lit(False)).alias("left_after"))
    old = staging.select("customer_id", F.col("monthly_charges").alias("old_charge"))
    known = subscriber_state_as_of(staging, changes, cutoff).where(~F.col("churned")).select(*KNOWN)
    return known.join(behaviour, "customer_id", "left").join(old, "customer_id", "left").select(
        *KNOWN, F.coalesce("changes_before", F.lit(0)).cast("bigint").alias("changes_before"),
        (F.col("monthly_charges") - F.col("old_charge")).cast("decimal(12,2)").alias("charge_change"),
        F.coalesce("left_after", F.lit(False)).alias("left_after"))


def write_features(features: DataFrame, folder: str, cutoff: str) -> None:
    """Store the features of one cutoff, replacing what the table had for it."""
    features.withColumn("cutoff", F.lit(cutoff)).write.mode("overwrite").partitionBy("cutoff") \
        .option("partitionOverwriteMode", "dynamic").parquet(folder)


def read_features(spark: SparkSession, folder: str, cutoff: str) -> DataFrame:
    stored = spark.read.option("basePath", folder).parquet(folder)
    return stored.where(F.col("cutoff").cast("timestamp_ntz") == F.lit(cutoff).cast("timestamp_ntz")).drop("cutoff")
