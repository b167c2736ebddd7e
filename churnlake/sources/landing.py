"""Bronze landing: delivered subscriber CSV files -> the raw bronze table.

Values are landed as delivered text: no trimming, no type inference; an empty
field is NULL. Each row keeps its file (base name) and 1-based data line.

Columns are bound by header name, file by file: files are grouped by their
header line and each group is read with its own all-text schema, so files with
reordered or extra columns land correctly.

Line numbers come from the row's position inside its file. Files are read whole
(``multiLine``, so quoted line breaks are kept) and the landing write plans one
file per task, so ``monotonically_increasing_id`` restarts at each file: the
line number is its low bits plus one. This needs no second pass and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.functions.rounding import scaled_ratio
from churnlake.functions.timing import run_instant
from churnlake.operators.quality import MissingColumnsError
from churnlake.schema import LINE_NUMBER, RAW_COLUMNS, SOURCE_FILE
from churnlake.sources import files as fsu

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}
HEADER_READERS = 16
# Row index inside a task: the low 33 bits of monotonically_increasing_id.
_ROW_BITS = (1 << 33) - 1


class NoDeliveredFiles(FileNotFoundError):
    """The landing folder holds no CSV file."""


def _split_header(line: str) -> list[str]:
    import csv
    return next(csv.reader([line])) if line else []


def _file_name() -> Column:
    """The base name of a row's file as delivered; Spark gives it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def scan_csv(spark: SparkSession, paths: Sequence[str], header: Sequence[str],
             required: Sequence[str] = RAW_COLUMNS, splittable: bool = False) -> DataFrame:
    """Read CSV files that share one ``header`` as text, with file name and line number.

    Whole-file reads give the line number directly (see the module notes). With
    ``splittable`` (files without quoted line breaks), large files are read in
    many splits and the frame carries the split start ``_block`` and a row id
    ``_id`` instead; :func:`number_split_rows` turns those into line numbers.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    opts = dict(CSV_OPTIONS, multiLine="false" if splittable else "true")
    df = spark.read.schema(schema).options(**opts).csv(list(paths))
    cols = [*[F.col(f"`{c}`") for c in required], _file_name().alias(SOURCE_FILE)]
    if splittable:
        return df.select(*cols, F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_id"))
    return df.select(
        *cols, ((F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))) + 1).cast("bigint").alias(LINE_NUMBER))


def read_files(spark: SparkSession, paths: Sequence[str], required: Sequence[str] = RAW_COLUMNS,
               splittable: bool = False) -> DataFrame:
    """Delivered CSV files as one raw frame, columns bound by each file's header names.

    Files are grouped by header line (one short read per file) and each group is
    scanned with its own schema. Fails when a file lacks a required column. The
    frame must be materialised under :func:`one_file_per_task` for correct line
    numbers.
    """
    if not paths:
        raise NoDeliveredFiles("no delivered file to read")
    ordered = sorted(paths, key=fsu.base_name)
    # One short read per file; a few in flight at once hide the storage latency.
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda p: tuple(_split_header(fsu.read_first_line(spark, p))), ordered))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(ordered, headers):
        if not header:
            continue  # an empty file delivers no header and no rows
        missing = [c for c in required if c not in header]
        if missing:
            raise MissingColumnsError(f"{fsu.base_name(path)} lacks required columns {missing}")
        groups.setdefault(header, []).append(path)
    if not groups:
        schema = ", ".join(f"`{c}` string" for c in required)
        tail = "_block bigint, _id bigint" if splittable else f"{LINE_NUMBER} bigint"
        return spark.createDataFrame([], f"{schema}, {SOURCE_FILE} string, {tail}")
    frames = [scan_csv(spark, group, header, required, splittable) for header, group in groups.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def delivered_paths(spark: SparkSession, landing_dir: str, glob: str = "*.csv") -> list[str]:
    """Paths of the delivered files in a landing folder; fails when there is none."""
    paths = [r["path"] for r in fsu.list_files(spark, landing_dir, glob).select("path").collect()]
    if not paths:
        raise NoDeliveredFiles(f"no {glob} file in {landing_dir}")
    return paths


def read_delivered(spark: SparkSession, landing_dir: str, required: Sequence[str] = RAW_COLUMNS,
                   glob: str = "*.csv") -> DataFrame:
    """All delivered CSV files of a folder as one raw frame (see :func:`read_files`)."""
    return read_files(spark, delivered_paths(spark, landing_dir, glob), required)


def one_file_per_task(spark: SparkSession):
    """Plan file scans with one file per task while the block runs (restored after)."""
    return setting(spark, "spark.sql.files.openCostInBytes", str(1 << 62))


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give a Spark setting another value while the block runs (restored after)."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def land_bronze(spark: SparkSession, landing_dir: str, bronze_path: str,
                required: Sequence[str] = RAW_COLUMNS, glob: str = "*.csv",
                quoted_line_breaks: bool = True) -> DataFrame:
    """Land every delivered CSV file of ``landing_dir`` as the bronze table at ``bronze_path``.

    Replaces the previous bronze copy; the landing folder is only read, and must
    differ from the bronze location. Returns the landed table. Files that may hold
    quoted line breaks are read whole, one task per file; with
    ``quoted_line_breaks=False`` large files are read in parallel splits instead.
    """
    if landing_dir.rstrip("/") == bronze_path.rstrip("/"):
        raise ValueError("landing and bronze folders must differ")
    if not quoted_line_breaks:
        return _land_in_splits(spark, delivered_paths(spark, landing_dir, glob), bronze_path, required)
    raw = read_delivered(spark, landing_dir, required, glob)
    with one_file_per_task(spark):
        raw.write.mode("overwrite").parquet(bronze_path)
    return spark.read.parquet(bronze_path)


def number_split_rows(rows: DataFrame) -> DataFrame:
    """Line numbers for rows read in splits: the rows of earlier splits of the same
    file, plus the row's position inside its split (ids run consecutively there).

    The per-split table has one row per input split (data size / split size); adaptive
    execution broadcasts it when it is small enough.
    """
    splits = rows.groupBy(SOURCE_FILE, "_block").agg(F.min("_id").alias("_min"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(SOURCE_FILE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(SOURCE_FILE, "_block", "_min",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, [SOURCE_FILE, "_block"])
    line = (F.col("_id") - F.col("_min") + F.col("_offset") + 1).cast("bigint")
    return numbered.withColumn(LINE_NUMBER, line).drop("_block", "_id", "_min", "_offset")


def _land_in_splits(spark: SparkSession, paths: Sequence[str], bronze_path: str,
                    required: Sequence[str]) -> DataFrame:
    # The row ids are written once so that both uses below see the same ids.
    side = bronze_path.rstrip("/") + ".splits"
    read_files(spark, paths, required, splittable=True).write.mode("overwrite").parquet(side)
    rows = spark.read.parquet(side)
    number_split_rows(rows).select(*required, SOURCE_FILE, LINE_NUMBER).write.mode("overwrite").parquet(bronze_path)
    fsu.delete_own(spark, side)
    return spark.read.parquet(bronze_path)


def append_bronze_paths(spark: SparkSession, paths: Sequence[str], bronze_path: str,
                        required: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Land only the given files, replacing any earlier landing of those same files.

    This bronze table is stored partitioned by file, so re-landing a file after an
    interrupted run overwrites that file's partition and nothing else. Returns
    the landed rows of these files.
    """
    raw = read_files(spark, paths, required)
    with one_file_per_task(spark):
        (raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SOURCE_FILE).parquet(bronze_path))
    names = [fsu.base_name(p) for p in paths]
    landed = spark.read.parquet(bronze_path).where(F.col(SOURCE_FILE).isin(*names))
    return landed.select(*required, SOURCE_FILE, LINE_NUMBER)


def source_manifest(spark: SparkSession, landing_dir: str, bronze: DataFrame | None = None,
                    dataset_source: str = "subscriber extract", run_ts=None,
                    glob: str = "*.csv") -> DataFrame:
    """One row per delivered file: name, size in bytes and MiB (2 places), data rows,
    source label and landing time. Files without data rows count 0."""
    listing = fsu.list_files(spark, landing_dir, glob)
    if bronze is None:
        paths = [r["path"] for r in listing.select("path").collect()]
        bronze = read_files(spark, paths) if paths else None
    if bronze is not None:
        counts = bronze.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("_rows"))
        listing = listing.join(counts, "file_name", "left")
    else:
        listing = listing.withColumn("_rows", F.lit(0))
    ts = run_instant(run_ts)
    return listing.select(
        "file_name",
        F.col("length").cast("bigint").alias("file_size_bytes"),
        scaled_ratio("length", F.lit(1048576), 2, precision=12).alias("file_size_mb"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(dataset_source).alias("dataset_source"),
        ts.alias("landed_at"),
    )


DELIVERY_DATE = "delivery_date"
#: With more dates than this in one task, Spark sorts the rest of its rows.
OPEN_DATES = 8


def with_delivery_date(bronze: DataFrame) -> DataFrame:
    """Add delivery_date from the YYYYMMDD part of the file name (subscribers_YYYYMMDD_N.csv)."""
    digits = F.regexp_extract(F.col(SOURCE_FILE), r"_([0-9]{8})_[^/]*$", 1)
    return bronze.withColumn(DELIVERY_DATE, F.to_date(F.nullif(digits, F.lit("")), "yyyyMMdd"))


def append_history(bronze: DataFrame, history_path: str) -> None:
    """Append a landing to the dated bronze history, replacing only the dates it holds.

    The history is partitioned by delivery_date and written with dynamic partition
    overwrite, so other dates are never touched and re-landing a date leaves one copy.
    A task keeps the files of several dates open, so it need not sort its rows by date first.
    """
    with setting(bronze.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DATES)):
        (with_delivery_date(bronze).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DELIVERY_DATE).parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The dated bronze history with the extract columns first, then delivery_date."""
    df = spark.read.parquet(history_path)
    cols = [c for c in df.columns if c != DELIVERY_DATE]
    return df.select(*cols, F.col(DELIVERY_DATE).cast("date"))
