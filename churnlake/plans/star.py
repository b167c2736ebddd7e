"""A dimensional model of staged customers: a fact table and three dimensions.

Each load adds the combinations that its dimensions do not have yet, and existing
ones keep their keys. Keys are given out by all tasks at once: each has a range of
its own above the keys of earlier loads. They are read back from the stored
dimension before facts use them, so a task that runs twice can't give a fact
another key than its dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources import files as fsu

DIMENSIONS = {
    "demographics": ["gender", "senior_citizen", "partner", "dependents"],
    "services": ["phone_service", "multiple_lines", "internet_service", "online_security", "online_backup",
                 "device_protection", "tech_support", "streaming_tv", "streaming_movies"],
    "contract": ["contract_type", "paperless_billing", "payment_method"],
}
MEASURES = ["tenure", "customer_segment", "monthly_charges", "total_charges", "churned"]
FACTS = "subscriptions"


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Equal in all columns, NULL being equal to NULL."""
    same = F.lit(True)
    for c in columns:
        same &= left[c].eqNullSafe(right[c])
    return same


def extend_dimension(staged: DataFrame, name: str, folder: str) -> DataFrame:
    """The stored dimension ``name``, after adding what ``staged`` has and it does not.

    Rows are only appended, all of a load or as many as were written before a
    crash; loading again adds the rest.
    """
    spark, columns, path = staged.sparkSession, DIMENSIONS[name], f"{folder}/{name}"
    key = f"{name}_key"
    new, start = staged.select(*columns).distinct(), 0
    if fsu.exists(spark, path):
        known = spark.read.parquet(path)
        new = new.join(known, _same(new, known, columns), "left_anti")
        start = (known.agg(F.max(key)).first()[0] or 0) + 1
    new.select((F.lit(start) + F.monotonically_increasing_id()).alias(key), *columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load(staged: DataFrame, number: int, folder: str) -> None:
    """Load the staged customers as load ``number`` into the model in ``folder``.

    Loading the same load again replaces its facts with the same ones and leaves
    dimensions and other loads as they are. ``staged`` must not change meanwhile; it
    is read once for each dimension and once for the facts.
    """
    facts = staged
    for name, columns in DIMENSIONS.items():
        dimension = extend_dimension(staged, name, folder)
        facts = facts.join(dimension, _same(facts, dimension, columns)).drop(*(dimension[c] for c in columns))
    facts.select("customer_id", *(f"{name}_key" for name in DIMENSIONS), *MEASURES, F.lit(number).alias("load")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(f"{folder}/{FACTS}")


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load and customer: a key for each dimension, and the customer's figures."""
    return spark.read.parquet(f"{folder}/{FACTS}").select(
        "load", "customer_id", *(f"{name}_key" for name in DIMENSIONS), *MEASURES)
