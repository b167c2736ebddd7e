"""Staging (silver) layer: build, audit, validate and check the cleaned subscriber table.

``build_silver`` is one lazy plan: scan -> row rules -> exchange on the key ->
keep-first window -> repair -> typed projection. The row rules run before the
exchange so the shuffle carries typed values instead of raw text, in a compact form that
takes a third of the memory while tasks sort their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.rounding import percent
from churnlake.operators.cleaning import (
    apply_table_schema, null_missing_tokens, repair_subscribers, stamp_batch, standardize_subscribers,
)
from churnlake.operators.compact import compact, restore
from churnlake.operators.dedup import duplicate_rows, keep_first
from churnlake.operators.quality import invalid_counts, value_distribution
from churnlake.schema import (
    LINE_NUMBER, MAX_LENGTHS, NONNEGATIVE_COLUMNS, RAW_KEY, SILVER_COLUMNS, SILVER_FIELDS, SOURCE_FILE,
    STAGED_VALUES,
)

FILE_ORDER = (SOURCE_FILE, LINE_NUMBER)


def first_rows_standardized(bronze: DataFrame, key: str = RAW_KEY, order_by=FILE_ORDER) -> DataFrame:
    """Row rules applied, then the first row per key in file order, before the repair.

    A key that reads as a missing value is NULL. Keys compare exactly, and NULL keys count as one key. Output columns are
    the staging columns (without the timestamp) plus the ``order_by`` columns.
    """
    cleaned = standardize_subscribers(null_missing_tokens(bronze, [key]))
    first = keep_first(compact(cleaned, STAGED_VALUES), ["customer_id"], list(order_by))
    return restore(first, cleaned.columns, STAGED_VALUES)


def finish_silver(rows: DataFrame, run_ts=None) -> DataFrame:
    """Repair, stamp the batch time and give the declared staging types."""
    return (rows.transform(repair_subscribers)
            .transform(stamp_batch, "ingestion_timestamp", run_ts)
            .transform(apply_table_schema, SILVER_FIELDS))


def build_silver(bronze: DataFrame, run_ts=None) -> DataFrame:
    """The staging table from the landed extract, one row per customer.

    Keeps the first row per ``customerID`` by (source_file, line_number), parses
    and recodes it, derives revenue and segment, then sets negative tenure and
    monthly charges to 0. ``ingestion_timestamp`` is ``run_ts`` or the run time.
    """
    return finish_silver(first_rows_standardized(bronze), run_ts)


def clean_change_rows(changes: DataFrame, stamp_col: str | None = None, run_ts=None) -> DataFrame:
    """Staging rows from change-feed (or any raw-named) rows, one per input row.

    Applies the same row rules and repair as :func:`build_silver`; the timestamp is
    taken from column ``stamp_col`` when given, else ``run_ts`` / the run time.
    """
    rows = standardize_subscribers(changes).transform(repair_subscribers)
    if stamp_col is not None:
        rows = rows.withColumn("ingestion_timestamp", F.col(stamp_col).cast("timestamp_ntz"))
    else:
        rows = stamp_batch(rows, "ingestion_timestamp", run_ts)
    extra = [c for c in rows.columns if c not in SILVER_COLUMNS and c in changes.columns
             and c not in (RAW_KEY,)]
    typed = [F.col(n).cast(t).alias(n, metadata={"comment": d}) for n, t, d in SILVER_FIELDS]
    return rows.select(*typed, *extra)


def silver_validation(silver: DataFrame) -> DataFrame:
    """One row: total_records, unique_customers, churned_count, null_check,
    churn_rate_percent and segment_distribution (segment ascending, NULL last)."""
    seg = silver.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("churned")).alias("churned"),
        F.count_if(F.col("customer_id").isNull()).alias("null_keys"),
    )
    totals = seg.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("churned_count"),
        F.coalesce(F.sum("null_keys"), F.lit(0)).cast("bigint").alias("null_check"),
        F.sort_array(F.collect_list(F.struct(
            F.col("customer_segment").isNull().alias("k0"),
            F.col("customer_segment").alias("k1"),
            F.col("n").alias("k2"),
        ))).alias("_segments"),
    )
    distinct = silver.agg(F.count_distinct("customer_id").cast("bigint").alias("unique_customers"))
    return totals.crossJoin(distinct).select(
        "total_records", "unique_customers", "churned_count", "null_check",
        percent("churned_count", "total_records").alias("churn_rate_percent"),
        F.transform("_segments", lambda s: F.struct(
            s["k1"].alias("customer_segment"), s["k2"].cast("bigint").alias("count"))
        ).cast("array<struct<customer_segment:string,count:bigint>>").alias("segment_distribution"),
    )


def segment_distribution(silver: DataFrame) -> DataFrame:
    """Rows per customer_segment, as a table (segment, count), segment ascending."""
    return value_distribution(silver, "customer_segment")


def transform_audit(bronze: DataFrame, run_ts=None) -> DataFrame:
    """One row auditing a staging build of ``bronze``: rows in/out, duplicates removed,
    negatives repaired and NULL cells left."""
    kept = first_rows_standardized(bronze)
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in SILVER_COLUMNS
                      if c != "ingestion_timestamp"), F.lit(0).cast("bigint"))
    after = kept.agg(
        F.count(F.lit(1)).alias("final_rows"),
        F.count_if(F.col("tenure") < 0).alias("negative_tenure"),
        F.count_if(F.col("monthly_charges") < 0).alias("negative_monthly_charges"),
        F.coalesce(F.sum(null_cells), F.lit(0)).alias("remaining_null_cells"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")
         - F.max(F.col("customer_id").isNull().cast("int"))).alias("remaining_duplicates"),
    )
    before = bronze.agg(F.count(F.lit(1)).alias("initial_rows"))
    dups = duplicate_rows(bronze, [RAW_KEY])
    out = before.crossJoin(after).crossJoin(dups)
    return out.select(
        F.col("initial_rows").cast("bigint"),
        F.col("final_rows").cast("bigint"),
        (F.col("initial_rows") - F.col("final_rows")).cast("bigint").alias("rows_removed"),
        F.col("duplicate_rows").cast("bigint"),
        F.col("negative_tenure").cast("bigint"),
        F.col("negative_monthly_charges").cast("bigint"),
        F.col("remaining_null_cells").cast("bigint"),
        F.coalesce(F.col("remaining_duplicates"), F.lit(0)).cast("bigint").alias("remaining_duplicates"),
    )


CONSTRAINT_RULES = (
    ("customer_id_not_null", "not_null"),
    ("customer_id_unique", "unique"),
    *((f"{c}_nonnegative", "nonneg") for c in NONNEGATIVE_COLUMNS),
    *((f"length_{c}", "length") for c in MAX_LENGTHS),
)


def check_constraints(silver: DataFrame) -> DataFrame:
    """Violations of each declared staging rule, one row per rule (all 17 rules).

    NULL passes every rule except ``customer_id_not_null``; the uniqueness rule
    counts rows beyond the first per non-NULL key.
    """
    counts = silver.agg(
        F.count_if(F.col("customer_id").isNull()).alias("customer_id_not_null"),
        (F.count("customer_id") - F.count_distinct("customer_id")).alias("customer_id_unique"),
        *[F.count_if(F.col(c) < 0).alias(f"{c}_nonnegative") for c in NONNEGATIVE_COLUMNS],
        *[F.count_if(F.char_length(c) > n).alias(f"length_{c}") for c, n in MAX_LENGTHS.items()],
    )
    names = [r for r, _ in CONSTRAINT_RULES]
    counts = counts.select(*[F.col(n).cast("bigint").alias(n) for n in names])
    return counts.unpivot([], names, "rule_name", "violations")


class ConstraintViolation(Exception):
    """Raised when a rule marked strict has violations; nothing was written."""


def enforce_constraints(violations: DataFrame, strict: frozenset[str] | set[str] = frozenset()) -> None:
    """Fail before a write when any ``strict`` rule is violated (no rule is strict by default)."""
    if not strict:
        return
    bad = violations.where(F.col("rule_name").isin(*strict) & (F.col("violations") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r['rule_name']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"staging rules violated: {detail}")


def repairable_values(rows: DataFrame) -> DataFrame:
    """Rows the staging repair will change: negative tenure and negative monthly charges."""
    return invalid_counts(rows, {"negative_tenure": F.col("tenure") < 0,
                                 "negative_monthly_charges": F.col("monthly_charges") < 0})


def silver_preview(silver: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows by customer_id (code-point order, NULL last), with a rank.

    Sort + limit plans as a per-task top-n; the rank window spans ``n`` rows only.
    """
    top = silver.orderBy(F.col("customer_id").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("customer_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SILVER_COLUMNS)
