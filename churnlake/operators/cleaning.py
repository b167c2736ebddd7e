"""Row-level cleaning operators: ``DataFrame -> DataFrame``, no action triggered.

Each operator is a projection, so a chain of them collapses into one codegen'd
Project. :func:`standardize_subscribers` composes them in the staging order:
rename, missing tokens, parse, recode, derive; the repair (:func:`clamp_min`)
runs later, after deduplication, because derived columns are computed from the
unrepaired values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions import parsing as P
from churnlake.functions.timing import run_instant, run_wall_clock
from churnlake.schema import (
    COLLAPSE_MAP, FALSE_TEXTS, FLAG_COLUMNS, LABEL_FALSE, LABEL_TRUE, MISSING_TOKENS,
    RAW_KEY, RENAME_MAP, SEGMENT_EDGES, SEGMENT_LABELS, SEGMENT_OTHER, SILVER_FIELDS, TRUE_TEXTS,
)


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAME_MAP) -> DataFrame:
    """Rename by explicit map; names absent from the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def null_missing_tokens(df: DataFrame, cols: Iterable[str], tokens=MISSING_TOKENS) -> DataFrame:
    """Cells equal to a missing-value token become NULL."""
    return df.withColumns({c: P.null_if_missing(c, tokens) for c in cols})


def replace_sentinel(df: DataFrame, col: str, sentinel: str = " ", value: str = "0") -> DataFrame:
    """Replace a whole-cell sentinel text (the blank total of a new subscriber)."""
    return df.withColumn(col, F.when(F.col(col) == sentinel, F.lit(value)).otherwise(F.col(col)))


def coerce_numeric(df: DataFrame, cols: dict[str, tuple[int, int]], default=0) -> DataFrame:
    """Parse text to decimal(p, s) per ``{col: (p, s)}``; missing or bad text gives ``default``."""
    return df.withColumns({c: P.parse_decimal(c, p, s, default) for c, (p, s) in cols.items()})


def coerce_integer(df: DataFrame, col: str, default=0) -> DataFrame:
    """Parse text to int, truncating toward zero; missing or bad text gives ``default``."""
    return df.withColumn(col, P.parse_truncated_int(col, default))


def flag_to_boolean(df: DataFrame, col: str) -> DataFrame:
    """A number equal to 1 is true, 0 false, anything else NULL."""
    return df.withColumn(col, P.number_flag(col))


def map_boolean(df: DataFrame, cols: Iterable[str], trues=TRUE_TEXTS, falses=FALSE_TEXTS) -> DataFrame:
    """Exact-text recoding to boolean; unmapped text becomes NULL."""
    return df.withColumns({c: P.map_to_boolean(c, trues, falses) for c in cols})


def derive_label(df: DataFrame, src: str = "churn", dest: str = "churned",
                 trues=LABEL_TRUE, falses=LABEL_FALSE) -> DataFrame:
    """Boolean label from a Yes/No column; the source column is dropped."""
    return df.withColumn(dest, P.map_to_boolean(src, trues, falses)).drop(src)


def title_case(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, P.title_case(col))


def collapse_categories(df: DataFrame, mapping: dict[str, dict[str, str]] = COLLAPSE_MAP) -> DataFrame:
    """Per-column whole-value replacement, e.g. 'No internet service' -> 'No'."""
    return df.withColumns({c: P.replace_values(c, m) for c, m in mapping.items()})


def guarded_ratio(df: DataFrame, num: str, den: str, fallback: str, dest: str,
                  precision: int = 10, scale: int = 2) -> DataFrame:
    """``num / den`` when ``den > 0``, else ``fallback``; rounded half away from zero.

    A result that does not fit decimal(precision, scale) is NULL.
    """
    ratio = F.round(F.col(num) / F.col(den), scale)
    value = F.when(F.col(den) > 0, ratio).otherwise(F.col(fallback))
    return df.withColumn(dest, value.try_cast(f"decimal({precision},{scale})"))


def bucketize(df: DataFrame, col: str, dest: str, edges=SEGMENT_EDGES,
              labels=SEGMENT_LABELS, other: str = SEGMENT_OTHER) -> DataFrame:
    """Closed-right bins with an inclusive first edge; outside values get ``other``."""
    return df.withColumn(dest, P.bucketize(col, edges, labels, other))


def clamp_min(df: DataFrame, cols: Iterable[str], floor=0) -> DataFrame:
    """Values below ``floor`` become ``floor``; the rows are kept, NULL stays NULL."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        out[c] = F.when(F.col(c) < floor, F.lit(floor).cast(dtype)).otherwise(F.col(c))
    return df.withColumns(out)


def stamp_batch(df: DataFrame, dest: str, run_ts=None, ntz: bool = True) -> DataFrame:
    """One timestamp for the whole batch: ``run_ts`` if given, else the query's start time."""
    return df.withColumn(dest, run_wall_clock(run_ts) if ntz else run_instant(run_ts))


def project_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select columns in a fixed order; a missing one is an error at analysis time."""
    return df.select(*cols)


def apply_table_schema(df: DataFrame, fields=SILVER_FIELDS) -> DataFrame:
    """Give each column its declared type and description, in declared order."""
    return df.select(*[F.col(n).cast(t).alias(n, metadata={"comment": d}) for n, t, d in fields])


def standardize_subscribers(df: DataFrame) -> DataFrame:
    """Raw subscriber text columns -> typed, recoded and derived staging columns.

    Runs every row rule of the staging build except the final repair: missing
    tokens to NULL (but in the key, which the staging build treats first), numbers parsed
    (bad text is 0, tenure truncated), flags and the churn label recoded, gender title-cased, service categories collapsed,
    then ``avg_monthly_revenue`` and ``customer_segment`` derived from the
    unrepaired tenure and charges. Other columns of ``df`` pass through.
    """
    raw = [c for c in RENAME_MAP if c in df.columns and c != RAW_KEY]
    return (
        df.transform(null_missing_tokens, raw)
        .transform(rename_columns)
        .transform(replace_sentinel, "total_charges")
        .transform(coerce_numeric, {"monthly_charges": (10, 2), "total_charges": (12, 2)})
        .transform(coerce_integer, "tenure")
        .transform(flag_to_boolean, "senior_citizen")
        .transform(map_boolean, FLAG_COLUMNS)
        .transform(derive_label)
        .transform(title_case, "gender")
        .transform(collapse_categories)
        .transform(guarded_ratio, "total_charges", "tenure", "monthly_charges", "avg_monthly_revenue")
        .transform(bucketize, "tenure", "customer_segment")
    )


def repair_subscribers(df: DataFrame) -> DataFrame:
    """The staging repair: negative tenure and monthly charges become 0 (total charges stay)."""
    return clamp_min(df, ["tenure", "monthly_charges"], 0)
