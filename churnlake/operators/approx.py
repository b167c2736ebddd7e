"""Cheap estimates and reproducible samples for monitoring and analysis.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), quantiles
use Spark's Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches per task, so memory per group is fixed whatever the data size.

Samples are drawn by hashing the key with a seed instead of ``rand``: a row's
membership does not depend on how the input is split into partitions, so a rerun
on a re-partitioned or re-read table selects the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.rounding import percent
from churnlake.schema import RAW_COLUMNS, RAW_KEY

_UNIT = float(1 << 53)


def uniform_hash(seed: int, *cols) -> Column:
    """A deterministic value in [0, 1) per row, from a 64-bit hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _UNIT


def approx_unique_customers(extract: DataFrame, key: str = RAW_KEY, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL keys (HyperLogLog++, relative sd ``rsd``) and the exact row count."""
    return extract.agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_customers"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    )


def approx_distinct_per_column(extract: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                               rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-NULL values per column; exact for low-cardinality columns.

    The table is sketched in one pass; columns whose estimate
    is under ``exact_below`` are then counted exactly in a second pass, and those
    columns have few values, so their partial aggregates stay small.
    """
    def long(cols):
        # In-task unpivot to (column_name, value); NULL values never count.
        return extract.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())

    # One sketch per column group keeps each aggregation buffer small.
    sketch = long(columns).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
    estimates = {r["column_name"]: r["approx_distinct"] for r in sketch.collect()}
    rows = [(c, int(estimates.get(c, 0))) for c in columns]
    result = extract.sparkSession.createDataFrame(rows, "column_name string, approx_distinct bigint")
    small = [c for c, n in rows if n < exact_below]
    if not small:
        return result
    # Exact counts for the low-cardinality columns: distinct (column, value) pairs
    # with a partial aggregate per task, then a count per column.
    exact = long(small).distinct().groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("_exact"))
    return result.join(F.broadcast(exact), "column_name", "left").select(
        "column_name", F.coalesce("_exact", "approx_distinct").cast("bigint").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9),
                     names: Sequence[str] = ("p25", "p50", "p75", "p90"),
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact count and approximate quantiles (rank error about n / accuracy)."""
    src = df.where(F.col(col).isNotNull())
    g = src.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.percentile_approx(col, list(probs), accuracy).alias("_q"),
    )
    dtype = df.schema[col].dataType.simpleString()
    return g.select(*keys, "customers", *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])


def frequent_keys(df: DataFrame, key: str = RAW_KEY, min_share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL keys ignored), with exact counts.

    Each task counts its own keys first, so a very frequent key sends one row per task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(F.broadcast(total), F.col("approx_rows") >= min_share * F.col("_all")).select(
        F.col(key).alias("customer_id"), F.col("approx_rows").cast("bigint"))


def sampled_churn_summary(staging: DataFrame, fraction: float = 0.05, seed: int = 42,
                          key: str = "customer_id") -> DataFrame:
    """Churn per segment from a seeded Bernoulli sample of rows, with scaled-up counts."""
    sample = staging.where(uniform_hash(seed, key, "ingestion_timestamp") < fraction)
    g = sample.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("churned"), 1).otherwise(0)).alias("churned"),
    )
    return g.select(
        "customer_segment",
        F.col("n").cast("bigint").alias("sampled_customers"),
        F.round(F.col("n") / F.lit(fraction)).cast("bigint").alias("estimated_customers"),
        percent("churned", "n").alias("sample_churn_rate_percent"),
    )


DEFAULT_STRATA = {"Month-to-month": 0.01, "One year": 0.05, "Two year": 0.05}


def stratified_sample(staging: DataFrame, fractions: dict[str, float] = DEFAULT_STRATA,
                      stratum: str = "contract_type", seed: int = 7, key: str = "customer_id") -> DataFrame:
    """Rows drawn independently with their stratum's fraction (others 0), seeded."""
    frac = F.lit(0.0)
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == value, F.lit(float(f))).otherwise(frac)
    return staging.where(uniform_hash(seed, key, "ingestion_timestamp") < frac)
