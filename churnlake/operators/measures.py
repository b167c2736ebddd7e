"""Reusable churn measures for any key list, including none.

Each measure is split in two: aggregate expressions that Spark evaluates as a
partial + final hash aggregate (counts and exact decimal sums), and a final
projection that turns those sums into rates and means, rounded half away from
zero exactly once. A NULL label counts in the row total only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.rounding import exact_mean, percent


def _flag_sum(cond: Column) -> Column:
    # SUM(CASE WHEN cond THEN 1 ELSE 0 END): NULL on empty input, like SQL.
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def label_counts(label: str = "churned", total: str = "total", trues: str = "trues",
                 falses: str | None = "falses") -> list[Column]:
    """Total rows, label-true rows and label-false rows."""
    out = [F.count(F.lit(1)).alias(total), _flag_sum(F.col(label)).alias(trues)]
    if falses:
        out.append(_flag_sum(~F.col(label)).alias(falses))
    return out


def label_rate(trues: str, total: str, alias: str, scale: int = 2) -> Column:
    """Percentage of label-true rows to ``scale`` places; NULL labels stay in the denominator."""
    return percent(trues, total, scale).alias(alias)


def sum_and_count(col: str, prefix: str | None = None) -> list[Column]:
    """Exact sum and non-NULL count of a column, for a later exact mean."""
    p = prefix or col
    return [F.sum(col).alias(f"_{p}_sum"), F.count(col).alias(f"_{p}_n")]


def mean_of(col: str, value_scale: int, scale: int, precision: int, alias: str,
            prefix: str | None = None) -> Column:
    """Rounded mean from the :func:`sum_and_count` columns; NULL when all values are NULL."""
    p = prefix or col
    return exact_mean(f"_{p}_sum", f"_{p}_n", value_scale, scale, precision).alias(alias)


def conditional_sum(label: str, col: str, alias: str) -> Column:
    """Sum of ``col`` over label-true rows; rows with a false or NULL label add 0."""
    return F.sum(F.when(F.col(label), F.col(col)).otherwise(F.lit(0))).alias(alias)


def aggregate(df: DataFrame, keys: Sequence[str], aggs: list[Column], having: Column | None = None,
              where: Column | None = None) -> DataFrame:
    """``where`` -> group by ``keys`` (or the whole table) -> aggregate -> ``having``."""
    if where is not None:
        df = df.where(where)
    out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return out.where(having) if having is not None else out


def min_support(df: DataFrame, count_col: str, n: int = 10) -> DataFrame:
    """Keep groups with at least ``n`` rows (inclusive)."""
    return df.where(F.col(count_col) >= n)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Three-valued row filter: rows where ``predicate`` is true (NULL drops the row)."""
    return df.where(predicate)


def rounded_measures(df: DataFrame, keys: Sequence[str], sums: dict[str, tuple[int, int]] | None = None,
                     means: dict[str, tuple[int, int, int]] | None = None) -> DataFrame:
    """Exact sums and means per group, rounded half away from zero once.

    ``sums`` maps column -> (precision, scale) of the rounded sum; ``means`` maps
    column -> (value scale, result scale, precision). Output columns are
    ``sum_<col>`` and ``avg_<col>``.
    """
    sums, means = sums or {}, means or {}
    aggs = [F.sum(c).alias(f"_{c}_total") for c in sums]
    for c in means:
        aggs += sum_and_count(c)
    g = aggregate(df, keys, aggs or [F.count(F.lit(1)).alias("_rows")])
    return g.select(
        *keys,
        *[F.round(F.col(f"_{c}_total"), s).cast(f"decimal({p},{s})").alias(f"sum_{c}") for c, (p, s) in sums.items()],
        *[mean_of(c, vs, s, p, f"avg_{c}") for c, (vs, s, p) in means.items()],
    )
