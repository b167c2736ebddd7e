"""Continuous landing: subscriber CSV files processed as they arrive.

The stream source is the landing folder itself, read as a stream of new file
paths (a ``binaryFile`` stream with the file contents left unselected). Spark's
file-stream log in the checkpoint records which files each batch took, so after
a stop and restart every file is taken exactly once, and a file re-appearing
under a seen name is ignored. Each batch lands its files with a per-file
partition overwrite, so a batch replayed after a failure rewrites the same rows.

A batch takes all files that wait, oldest first, up to a volume: what a batch costs
besides its rows is paid per volume delivered, however many files bring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlake.plans.incremental import append_delivery, read_staging
from churnlake.sources import files as fsu
from churnlake.sources.landing import append_bronze_paths


# A file counts as new however long before the newest one it was written.
MAX_FILE_AGE = "36500d"
BATCH_VOLUME = 4 << 30


def file_arrivals(spark: SparkSession, landing_dir: str, glob: str = "*.csv",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of newly arrived file paths in ``landing_dir`` (contents are not read).

    A batch holds up to ``max_files_per_trigger`` files, or files of ``BATCH_VOLUME`` bytes if that is None.
    """
    reader = (spark.readStream.format("binaryFile").option("pathGlobFilter", glob)
              .option("maxFileAge", MAX_FILE_AGE)
              .schema("path string, modificationTime timestamp, length bigint, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_VOLUME))
    return reader.load(landing_dir).select("path")


def _paths(batch: DataFrame) -> list[str]:
    # One row per arrived file in this batch: a file listing, not data rows.
    return sorted({r["path"] for r in batch.collect()}, key=fsu.base_name)


def land_stream(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each arriving file's rows to the bronze table (partitioned by file) once."""
    def land(batch: DataFrame, epoch: int) -> None:
        paths = _paths(batch)
        if paths:
            append_bronze_paths(spark, paths, bronze_path)

    writer = (file_arrivals(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
              .writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def silver_stream(spark: SparkSession, landing_dir: str, bronze_path: str, silver_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the staging table current as files arrive: first-seen customers only.

    Files are to arrive in name order. Each batch lands its files, then appends the keys
    it brings that are not stored yet (first row by file and line), stamped with the batch time, as the
    staging partition of that batch. A batch replayed after a failure overwrites
    its own partitions with the same rows.
    """
    def build(batch: DataFrame, epoch: int) -> None:
        paths = _paths(batch)
        if paths:
            landed = append_bronze_paths(spark, paths, bronze_path)
            append_delivery(spark, f"{epoch:012d}", landed, silver_path)

    writer = (file_arrivals(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
              .writeStream.foreachBatch(build).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The staging table built so far."""
    return read_staging(spark, silver_path)
