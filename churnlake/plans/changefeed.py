"""Stored-table jobs over the change feed.

The change-maintained staging table is stored partitioned by a hash bucket of
the customer key. Each row carries the position of the last change applied to
its customer (``_changed_at``, ``_change_id``), and a removed customer keeps a
tombstone row. A batch of changes rewrites only the buckets it touches, so its
cost follows the size of the batch, not of the table. Only changes newer than
the stored position apply: re-running a batch, or feeding batches in any order,
gives the same table, and a late older change never overwrites a newer one.
That also makes a batch safe to replay after a failure part-way through its
bucket writes. Per-bucket churn-summary sums are stored beside the table and
rewritten with the same buckets, so the running summary is a sum over a small
table. Readers use :func:`read_current` and :func:`read_summary`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.changes import (
    STORED_EXTRA, from_stored, merge_stored, newer_changes, subscriber_history, to_stored,
    timed_changes,
)
from churnlake.functions.rounding import exact_mean, percent
from churnlake.functions.timing import run_instant
from churnlake.operators.measures import sum_and_count
from churnlake.operators.quality import quarantine_cells
from churnlake.schema import RAW_KEY, SILVER_COLUMNS
from churnlake.sources import files as fsu
from churnlake.sources.landing import setting
from churnlake.sources.tables import replace_parquet

BUCKET = "_bucket"
DEFAULT_BUCKETS = 16  # size for about 256 MB per bucket on large tables
#: With more buckets than this in one task, Spark sorts the rest of its rows.
OPEN_BUCKETS = 16
SUMMARY_SUMS = ("_n", "_churned", "_retained", "_monthly_charges_sum", "_monthly_charges_n",
                "_total_charges_sum", "_total_charges_n", "_tenure_sum", "_tenure_n")


def bucket_of(key: Column, buckets: int) -> Column:
    """Hash bucket of a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _summary_parts(live: DataFrame) -> DataFrame:
    """Per (bucket, segment) counts and exact sums of live staging rows."""
    g = live.groupBy(BUCKET, "customer_segment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("churned")).alias("_churned"),
        F.count_if(~F.col("churned")).alias("_retained"),
        *sum_and_count("monthly_charges"), *sum_and_count("total_charges"), *sum_and_count("tenure"),
    )
    types = {"_monthly_charges_sum": "decimal(20,2)", "_total_charges_sum": "decimal(22,2)"}
    return g.select(BUCKET, "customer_segment", *[F.col(c).cast(types.get(c, "bigint")).alias(c)
                                                  for c in SUMMARY_SUMS])


def _write_buckets(df: DataFrame, path: str) -> None:
    """Replace the bucket partitions present in ``df`` (others stay as they are).

    ``df`` may read the partitions it replaces: Spark swaps them only once all new files are written.
    A task keeps the files of several buckets open, so it need not sort its rows by bucket first.
    """
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_BUCKETS)):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def init_table(staging: DataFrame, table_path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store a staging table in bucketed form, with its per-bucket summary sums."""
    _write_buckets(to_stored(staging).withColumn(BUCKET, bucket_of(F.col("_key"), buckets)), table_path)
    live = staging.sparkSession.read.parquet(table_path).where(~F.col("_deleted"))
    _write_buckets(_summary_parts(live), _summary_path(table_path))


def _summary_path(table_path: str) -> str:
    return table_path.rstrip("/") + ".summary"


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, buckets: int = DEFAULT_BUCKETS,
                run_ts=None) -> int:
    """Apply one batch of changes to the bucketed table; returns the number of buckets rewritten."""
    # One value per touched bucket: at most ``buckets`` values reach the driver.
    bucket = bucket_of(F.col(RAW_KEY), buckets).alias(BUCKET)
    touched = sorted(r[0] for r in timed_changes(batch).select(bucket).distinct().collect())
    if not touched:
        return 0
    part = spark.read.parquet(table_path).where(F.col(BUCKET).isin(touched))
    merged = merge_stored(part, newer_changes(part, batch), run_ts)
    _write_buckets(merged.withColumn(BUCKET, bucket_of(F.col("_key"), buckets)), table_path)
    live = spark.read.parquet(table_path).where(F.col(BUCKET).isin(touched) & ~F.col("_deleted"))
    parts = _summary_parts(live)
    # A touched bucket left without live rows still needs its old sums replaced: each gets a row that counts nobody.
    nobody = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").select(
        BUCKET, *[F.lit(0 if c == "_n" else None).cast(parts.schema[c].dataType).alias(c) for c in parts.columns[1:]])
    _write_buckets(parts.unionByName(nobody), _summary_path(table_path))
    return len(touched)


def merge_feed_into_table(spark: SparkSession, table_path: str, changes: DataFrame,
                          initial: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS,
                          run_ts=None) -> DataFrame:
    """Apply a batch of the change feed to the stored staging table and return its live rows.

    The table starts from ``initial`` (a staging table) when ``table_path`` does not
    exist yet.
    """
    if not fsu.exists(spark, table_path):
        if initial is None:
            raise FileNotFoundError(f"no staging table at {table_path}")
        init_table(initial, table_path, buckets)
    merge_batch(spark, table_path, changes, buckets, run_ts)
    return read_current(spark, table_path)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The live staging rows of a stored, change-maintained table."""
    stored = spark.read.parquet(table_path)
    return from_stored(stored.select(*SILVER_COLUMNS, *STORED_EXTRA))


def summary_from_state(state: DataFrame, run_ts=None) -> DataFrame:
    """Churn summary rows from per-segment counts and exact sums (rounded as the batch model)."""
    ts = run_instant(run_ts)
    return state.select(
        "customer_segment",
        F.col("_n").cast("bigint").alias("total_customers"),
        F.col("_churned").cast("bigint").alias("churned_customers"),
        F.col("_retained").cast("bigint").alias("retained_customers"),
        percent("_churned", "_n").alias("churn_rate_percent"),
        exact_mean("_monthly_charges_sum", "_monthly_charges_n", 2, 2, 12).alias("avg_monthly_charges"),
        exact_mean("_total_charges_sum", "_total_charges_n", 2, 2, 14).alias("avg_total_charges"),
        exact_mean("_tenure_sum", "_tenure_n", 0, 1, 10).alias("avg_tenure_months"),
        F.when(F.col("_monthly_charges_n") > 0, F.col("_monthly_charges_sum"))
        .cast("decimal(20,2)").alias("total_monthly_revenue"),
        ts.alias("calculated_at"),
    )


def read_summary(spark: SparkSession, table_path: str, run_ts=None) -> DataFrame:
    """The churn summary of the live rows, from the per-bucket sums."""
    parts = spark.read.parquet(_summary_path(table_path))
    state = parts.where(F.col("_n") > 0).groupBy("customer_segment").agg(
        *[F.sum(c).alias(c) for c in SUMMARY_SUMS])
    return summary_from_state(state.where(F.col("_n") > 0), run_ts)


def write_history(staging: DataFrame, changes: DataFrame, history_path: str) -> DataFrame:
    """Replace the stored version history; the same inputs give the same table."""
    return replace_parquet(subscriber_history(staging, changes), history_path)


def write_quarantine(bronze: DataFrame, quarantine_path: str) -> DataFrame:
    """Store the unparseable or unmapped raw cells; ``bronze`` itself is left as it is."""
    return replace_parquet(quarantine_cells(bronze), quarantine_path)
