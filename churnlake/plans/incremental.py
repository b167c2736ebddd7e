"""Delivery-by-delivery staging build, with the result of a full rebuild.

Each delivery (a set of new CSV files, in file-name order) is landed into a
bronze table partitioned by file; then the keys it brings that are not stored
yet are added to the staging table with their first row in file order. Stored
rows never change, so a delivery only appends: its new rows go to their own
partition ``delivery=<id>`` of the staging table, and the work per delivery is
proportional to the delivery (plus a key-only anti-join against stored keys),
not to the table. Earlier files are never read again. Re-running an
interrupted delivery overwrites that delivery's bronze and staging partitions
and nothing else, so rows are neither lost nor added twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.plans.silver import finish_silver, first_rows_standardized
from churnlake.schema import SILVER_COLUMNS
from churnlake.sources import files as fsu
from churnlake.sources.landing import append_bronze_paths

DELIVERY = "delivery"


def new_customers(stored_keys: DataFrame | None, batch_bronze: DataFrame, run_ts=None) -> DataFrame:
    """First row of every key the batch brings that is not among ``stored_keys``
    (a frame with column customer_id); keys match exactly, NULL matching NULL.

    Only the key column of the stored table is read; adaptive execution picks the join. The rows already lie
    by key after the staging build, and plain equality lets a shuffled join use that. So NULL keys have a join of their own.
    """
    fresh = finish_silver(first_rows_standardized(batch_bronze), run_ts).select(*SILVER_COLUMNS)
    if stored_keys is None:
        return fresh
    stored = stored_keys.select(F.col("customer_id").alias("_k"))
    stored_null = stored.where(F.col("_k").isNull()).limit(1)
    return (fresh.join(stored, F.col("customer_id") == F.col("_k"), "left_anti")
            .join(F.broadcast(stored_null), F.col("customer_id").isNull(), "left_anti"))


def add_new_customers(stored: DataFrame | None, batch_bronze: DataFrame, run_ts=None) -> DataFrame:
    """Stored rows plus the batch's new customers (the whole table, for small stores)."""
    new = new_customers(stored, batch_bronze, run_ts)
    return new if stored is None else stored.select(*SILVER_COLUMNS).unionByName(new)


def append_delivery(spark: SparkSession, delivery_id: str, batch_bronze: DataFrame, silver_path: str,
                    run_ts=None) -> DataFrame:
    """Append a delivery's new customers as partition ``delivery=<delivery_id>``.

    Stored keys are read from every other delivery's partition, so re-running the
    same delivery replaces its own partition with the same rows.
    """
    stored_keys = None
    if fsu.exists(spark, silver_path):
        stored_keys = (spark.read.parquet(silver_path)
                       .where(F.col(DELIVERY) != F.lit(delivery_id)).select("customer_id"))
    rows = new_customers(stored_keys, batch_bronze, run_ts).withColumn(DELIVERY, F.lit(delivery_id))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DELIVERY).parquet(silver_path))
    return read_staging(spark, silver_path)


def read_staging(spark: SparkSession, silver_path: str) -> DataFrame:
    """The staging rows of all deliveries, in staging column order."""
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS)


def add_delivery(spark: SparkSession, paths: Sequence[str], bronze_path: str, silver_path: str,
                 run_ts=None) -> DataFrame:
    """Land one delivery's files and append their new customers to the staging table.

    The delivery is named after its first file (deliveries arrive in file-name order).
    """
    batch = append_bronze_paths(spark, paths, bronze_path)
    delivery_id = min(fsu.base_name(p) for p in paths)
    return append_delivery(spark, delivery_id, batch, silver_path, run_ts)


def build_incrementally(spark: SparkSession, landing_dir: str, bronze_path: str, silver_path: str,
                        batches: Sequence[Sequence[str]], run_ts=None) -> DataFrame:
    """Apply deliveries (lists of file base names) in order; returns the final staging table."""
    out = None
    for names in batches:
        paths = [f"{landing_dir.rstrip('/')}/{n}" for n in names]
        out = add_delivery(spark, paths, bronze_path, silver_path, run_ts)
    return out
