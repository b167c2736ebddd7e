"""Taking back a faulty delivered file.

The raw rows of a withdrawn file stay in the bronze table. A register beside it marks
the file, and staging builds read only the rows of the other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.timing import run_wall_clock
from churnlake.operators.cleaning import null_missing_tokens
from churnlake.plans.silver import build_silver
from churnlake.schema import LINE_NUMBER, RAW_KEY, SILVER_COLUMNS, SOURCE_FILE
from churnlake.sources import files as fsu
from churnlake.sources.tables import replace_parquet

REGISTER = T.StructType([T.StructField(SOURCE_FILE, T.StringType()), T.StructField("withdrawn_at", T.TimestampNTZType())])


def withdrawn_files(spark: SparkSession, register: str) -> DataFrame:
    """The files withdrawn so far, with the time; none if there is no register yet."""
    if not fsu.exists(spark, register):
        return spark.createDataFrame([], REGISTER)
    return spark.read.schema(REGISTER).parquet(register)


def mark_withdrawn(bronze: DataFrame, register: str) -> DataFrame:
    """All raw rows, with ``withdrawn_at`` (NULL unless their file was taken back)."""
    return bronze.join(withdrawn_files(bronze.sparkSession, register), SOURCE_FILE, "left").select(*bronze.columns, "withdrawn_at")


def valid_rows(bronze: DataFrame, register: str) -> DataFrame:
    """The raw rows that staging builds may read."""
    if not fsu.exists(bronze.sparkSession, register):
        return bronze
    return mark_withdrawn(bronze, register).where("withdrawn_at IS NULL").drop("withdrawn_at")


def fallen_customers(bronze: DataFrame, source_file: str) -> DataFrame:
    """Customers whose staging row came from ``source_file``, with the ``place`` of their first row in the other files.

    Each task first brings the places of a customer down to two, so one named in very many rows costs no more than others.
    """
    place = F.struct(SOURCE_FILE, LINE_NUMBER)
    keyed = null_missing_tokens(bronze.select(RAW_KEY, SOURCE_FILE, LINE_NUMBER), [RAW_KEY])
    places = keyed.groupBy(F.struct(F.col(RAW_KEY).alias("k")).alias("_key")).agg(
        F.min(place).alias("first"), F.min(F.when(F.col(SOURCE_FILE) != source_file, place)).alias("place"))
    return places.where(F.col("first")[SOURCE_FILE] == source_file).select("_key", "place")


def without_fallen(staging: DataFrame, bronze: DataFrame, fallen: DataFrame, run_ts=None) -> DataFrame:
    """The staging table with the rows of ``fallen`` customers built anew from their next place, or gone if there is none."""
    kept = staging.withColumn("_key", F.struct(F.col("customer_id").alias("k"))).join(fallen, "_key", "left_anti")
    next_rows = bronze.join(fallen.where("place IS NOT NULL").select("place.*"), [SOURCE_FILE, LINE_NUMBER], "left_semi")
    return kept.select(*SILVER_COLUMNS).unionByName(build_silver(next_rows, run_ts).select(*SILVER_COLUMNS))


def withdraw_delivery(spark: SparkSession, source_file: str, bronze: str, staging: str, register: str, run_ts=None) -> DataFrame:
    """Take ``source_file`` back: correct the stored staging table and mark the file in the register.

    ``bronze``, ``staging`` and ``register`` are Parquet folders. The file is marked last, so a run that broke off is
    simply repeated. Withdrawing a file again, or one that was never delivered, changes nothing. Gold models
    are to be published anew from the returned staging table.
    """
    rows = valid_rows(spark.read.parquet(bronze), register)
    stored = spark.read.parquet(staging)
    if rows.where(F.col(SOURCE_FILE) == source_file).isEmpty():
        return stored
    fallen = fallen_customers(rows, source_file).persist()
    try:
        # Counted first: once their size is known, few customers are sent to the stored rows instead of moving those.
        fallen.count()
        corrected = replace_parquet(without_fallen(stored, rows, fallen, run_ts), staging)
    finally:
        fallen.unpersist()
    spark.range(1).select(F.lit(source_file).alias(SOURCE_FILE), run_wall_clock(run_ts).alias("withdrawn_at")) \
        .write.mode("append").parquet(register)
    return corrected
