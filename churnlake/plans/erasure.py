"""Erasing customers whose account was removed, from every stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.schema import CHANGE_ID, CHANGE_OP, CHANGED_AT, OP_DELETE, RAW_KEY
from churnlake.sources.tables import replace_parquet

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def person_key(key: str) -> Column:
    """Who a customer key belongs to: outer white space and the case of a-z don't matter; a blank key is nobody's."""
    return F.nullif(F.translate(F.regexp_replace(key, r"(?U)^\s+|\s+$", ""), _LOWER, _UPPER), F.lit(""))


def removed_customers(changes: DataFrame) -> DataFrame:
    """``customer_key`` and ``deleted_at`` of everyone whose last change removed the account."""
    last = F.max(F.struct(F.col(CHANGED_AT).alias("at"), F.col(CHANGE_ID), F.col(CHANGE_OP).alias("op"))).alias("last")
    return changes.where(F.col(CHANGED_AT).isNotNull()).groupBy(person_key(RAW_KEY).alias("customer_key")).agg(last) \
        .where((F.col("last.op") == OP_DELETE) & F.col("customer_key").isNotNull()) \
        .select("customer_key", F.col("last.at").alias("deleted_at"))


def erase_removed_customers(spark: SparkSession, extract: str, staging: str, changes: str, log: str) -> DataFrame:
    """Rewrite three stored tables without the customers who were removed; returns what was erased.

    The first three arguments are the Parquet folders of the tables. Delete messages stay in the feed,
    so replaying it can't bring anyone back. The log is added to ``log`` before the first table
    is replaced: a run that breaks off has recorded what it set out to erase, and the next run
    erases what is left. No older copy of a table stays.
    """
    people = replace_parquet(removed_customers(spark.read.parquet(changes)), f"{log.rstrip('/')}.people")
    tables = {"extract_rows": (extract, RAW_KEY, F.lit(True)), "staging_rows": (staging, "customer_id", F.lit(True)),
              "change_rows": (changes, RAW_KEY, F.col(CHANGE_OP) != OP_DELETE)}

    def removed(count: str) -> DataFrame:
        path, key, goes = tables[count]
        rows = spark.read.parquet(path).where(goes).groupBy(person_key(key).alias("customer_key"))
        return rows.agg(F.count("*").alias(count))

    counts = reduce(lambda a, b: a.join(b, "customer_key", "left"), map(removed, tables), people)
    counts = counts.select("customer_key", "deleted_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in tables])
    run = f"{log.rstrip('/')}/run={spark.sql('SELECT uuid()').first()[0]}"
    counts.write.parquet(run)
    for path, key, goes in tables.values():
        rows = spark.read.parquet(path)
        names = rows.columns
        kept = rows.withColumn("_person", F.when(goes, person_key(key))) \
            .join(people.select(F.col("customer_key").alias("_person")), "_person", "left_anti")
        replace_parquet(kept.select(names), path)
    return spark.read.parquet(run)
