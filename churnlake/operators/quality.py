"""Profiling and data-quality checks on the raw extract and the staging table.

Checks that look at many columns do it in one pass: either one aggregate with a
counter per column, or an in-task unpivot to (column, value) followed by a
partial aggregate, so the exchange carries one row per distinct (column, value)
per task whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.parsing import PLAIN_DECIMAL
from churnlake.functions.timing import run_instant
from churnlake.operators.compact import compact
from churnlake.schema import (
    ALLOWED_VALUES, CATEGORICAL_RAW_COLUMNS, FALSE_TEXTS, LINE_NUMBER, MISSING_TOKENS, RAW_COLUMNS,
    RAW_KEY, SOURCE_FILE, TRUE_TEXTS,
)


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True for NULL or a missing-value token (a single space is not missing)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin(*tokens)


def _missing_counts(df: DataFrame, columns: Sequence[str], tokens) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, tokens)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )


def profile_table(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS, tokens=MISSING_TOKENS,
                  run_ts=None) -> DataFrame:
    """One row: row_count, column_count, columns, has_nulls, null_columns, validation_timestamp."""
    counts = _missing_counts(df, columns, tokens)
    flagged = F.array_compact(F.array(*[
        F.when(F.col(f"_m{i}") > 0, F.lit(c)) for i, c in enumerate(columns)
    ]))
    ts = run_instant(run_ts)
    return counts.select(
        F.col("_rows").cast("bigint").alias("row_count"),
        F.lit(len(columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("columns"),
        (F.size(flagged) > 0).alias("has_nulls"),
        flagged.cast("array<string>").alias("null_columns"),
        ts.alias("validation_timestamp"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS, tokens=MISSING_TOKENS) -> DataFrame:
    """Missing cells per column, one row per column that has any (column_name, null_count)."""
    counts = _missing_counts(df, columns, tokens)
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(columns)
    ])).alias("_c")).select("_c.*")
    return long.where(F.col("null_count") > 0)


def total_null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row, null_cells: NULL cells over the given columns (all by default)."""
    cols = list(columns or df.columns)
    cells = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    return df.agg(F.coalesce(F.sum(cells), F.lit(0)).cast("bigint").alias("null_cells"))


class MissingColumnsError(ValueError):
    """The frame lacks columns the subscriber schema requires."""


def check_required_columns(spark: SparkSession, df: DataFrame,
                           required: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per required name: present and 1-based position. Reads the schema only."""
    names = df.columns
    rows = [(c, c in names, (names.index(c) + 1) if c in names else None) for c in required]
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("position", T.IntegerType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def require_columns(df: DataFrame, required: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or fail before any work when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def _long_values(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """In-task unpivot to (column_name, value) plus ``extra`` columns; no shuffle."""
    kv = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")
    return df.select(*extra, kv).select(*extra, "_kv.column_name", "_kv.value")


def raw_category_counts(df: DataFrame, columns: Sequence[str] = CATEGORICAL_RAW_COLUMNS) -> DataFrame:
    """Rows per exact raw value of each categorical column; NULL is its own value."""
    return (_long_values(df, columns).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def domain_violations(df: DataFrame, allowed: dict[str, Sequence[str]] = ALLOWED_VALUES) -> DataFrame:
    """Non-NULL raw values outside each column's allowed set, with count and first position.

    Only cells outside their set leave the scan tasks, so the extract is read once
    and the aggregate sees few rows.
    """
    position = F.struct(F.col(SOURCE_FILE).alias("file"), F.col(LINE_NUMBER).cast("bigint").alias("line"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 (F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias("bad"))
        for c, vals in allowed.items()
    ])).alias("_kv")
    g = df.select(position.alias("_pos"), cells).where(F.col("_kv.bad")).groupBy(
        F.col("_kv.column_name").alias("column_name"), F.col("_kv.value").alias("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("_pos").alias("_first"))
    return g.select("column_name", "value", "rows", F.col("_first.file").alias("first_file"),
                    F.col("_first.line").alias("first_line"))


WELL_FORMED_KEY = r"^[0-9]{4}-[A-Z]{5}\z"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def key_format_violations(df: DataFrame, key: str = RAW_KEY, pattern: str = WELL_FORMED_KEY) -> DataFrame:
    """Raw keys that are NULL or malformed, with their row counts and the issue:
    missing, whitespace (fine once trimmed), case (fine once upper-cased) or other."""
    k = F.col(key)
    bad = df.select(k.alias("customer_id")).where(k.isNull() | ~k.rlike(pattern))
    g = bad.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    c = F.col("customer_id")
    issue = (F.when(c.isNull(), "missing")
             .when(F.regexp_replace(c, _EDGE_SPACE, "").rlike(pattern), "whitespace")
             .when(F.upper(c).rlike(pattern), "case")
             .otherwise("other"))
    return g.select("customer_id", "rows", issue.alias("issue"))


def _numeric_reason(c: Column, col_name: str) -> Column:
    plain = c.rlike(PLAIN_DECIMAL)
    negative = c.startswith("-") & ~c.rlike(r"^-0+(\.0+)?\z")
    reason = F.when(c.isNull(), F.lit(None).cast("string"))
    if col_name == "TotalCharges":
        reason = reason.when(c == " ", F.lit(None).cast("string"))
    reason = reason.when(~plain, "unparseable").when(negative, "negative")
    if col_name == "tenure":
        value = c.try_cast("decimal(38,6)")
        reason = (reason.when(c.rlike(r"\.[0-9]*[1-9]"), "fractional")
                  .when(value.isNull() | (value > 100), "out_of_range"))
    return reason


def quarantine_cells(df: DataFrame) -> DataFrame:
    """Every raw cell that cannot be parsed or mapped, with the first failing reason.

    One row per failing cell: source_file, line_number, column_name, raw_value,
    reason. The input is not changed; callers pass the same rows on to the build.
    """
    checks: list[tuple[str, Column]] = [
        (RAW_KEY, F.when(F.col(RAW_KEY).isNull(), "missing_key")),
    ]
    for c in ("tenure", "MonthlyCharges", "TotalCharges"):
        checks.append((c, _numeric_reason(F.col(c), c)))
    sc = F.col("SeniorCitizen")
    checks.append(("SeniorCitizen", F.when(
        sc.isNull() | ~sc.rlike(r"^\+?0*1(\.0+)?\z|^[+-]?0+(\.0+)?\z"), "unmapped")))
    for c in ("Partner", "Dependents", "PhoneService", "PaperlessBilling"):
        checks.append((c, F.when(~F.coalesce(F.col(c).isin(*TRUE_TEXTS, *FALSE_TEXTS), F.lit(False)),
                                 "unmapped")))
    checks.append(("Churn", F.when(~F.coalesce(F.col("Churn").isin("Yes", "No"), F.lit(False)), "unmapped")))
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), r.alias("reason"))
        for c, r in checks
    ])).alias("_q")
    return (df.select(SOURCE_FILE, LINE_NUMBER, cells).where(F.col("_q.reason").isNotNull())
            .select(SOURCE_FILE, F.col(LINE_NUMBER).cast("bigint"), "_q.column_name", "_q.raw_value", "_q.reason"))


def duplicate_key_report(df: DataFrame, key: str = RAW_KEY,
                         compare: Sequence[str] = RAW_COLUMNS[1:]) -> DataFrame:
    """Keys delivered more than once: copies, files, the kept copy and whether copies differ.

    Keys are counted first, so only the rows of repeated keys are compared. They are
    grouped by key, file and row content, which spreads a key that holds a third of
    the rows over many tasks; copies differ when a key has more than one content
    (NULL equal to NULL). Keys compare exactly, and NULL is one key. Contents are moved and compared in their compact form.
    """
    repeated = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    small = compact(df.select(key, SOURCE_FILE, LINE_NUMBER, *compare), ALLOWED_VALUES)
    content = [c for c in small.columns if c not in (key, SOURCE_FILE, LINE_NUMBER)]
    rows = small.join(repeated.select("_k"), F.col(key).eqNullSafe(F.col("_k")), "left_semi").select(
        F.col(key).alias("_k"), F.col(SOURCE_FILE).alias("_file"), F.col(LINE_NUMBER).cast("bigint").alias("_line"),
        F.struct(*content).alias("_row"))
    per_row = rows.groupBy("_k", "_file", "_row").agg(F.count(F.lit(1)).alias("_n"), F.min("_line").alias("_line"))
    per_key = per_row.groupBy("_k").agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("_file").alias("file_count"),
        F.count_distinct("_row").alias("_variants"),
        F.min(F.struct("_file", "_line")).alias("_kept"),
    )
    return per_key.select(
        F.col("_k").alias("customer_id"),
        F.col("row_count").cast("bigint"),
        F.col("file_count").cast("bigint"),
        F.col("_kept._file").alias("kept_file"), F.col("_kept._line").alias("kept_line"),
        (F.col("_variants") > 1).alias("conflicting"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one labelled count per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row with the number of rows breaking each rule (a NULL result is not counted)."""
    return df.agg(*[F.count_if(rule).cast("bigint").alias(name) for name, rule in rules.items()])


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of a column (NULL is its own value), ordered by value, NULL last."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .orderBy(F.col(col).asc_nulls_last()))
