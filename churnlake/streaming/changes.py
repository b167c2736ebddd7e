"""Structured Streaming jobs over the subscriber change feed.

The feed is read in arrival order (``received_at`` never decreases along the
stream), so ``received_at`` serves as the event-time column for state cleanup:

* deduplication keeps a change_id only while a copy can still arrive
  (``dropDuplicatesWithinWatermark`` with the redelivery window as delay);
* changes are counted per day in watermarked windows; a day closes when no message
  can count for it any more, and days still open at the end are read from the state;
* merges into the staging table rewrite only the touched key buckets and apply
  only changes newer than each customer's stored position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.plans.changefeed import DEFAULT_BUCKETS, init_table, merge_batch, read_current, read_summary
from churnlake.sources import files as fsu
from churnlake.schema import CHANGE_ID, CHANGE_OP, CHANGED_AT, RAW_KEY, RECEIVED_AT
from churnlake.streaming.landing import MAX_FILE_AGE

REDELIVERY_WINDOW = "2 days"
#: A message counts for its day until this long after the day began.
DAY_AND_LATENESS = "3 days"
#: Just above that, as watermarks are whole milliseconds.
STATE_KEPT = "3 days 1 minute"


def change_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The change feed as a stream of Parquet files in arrival order."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w


def dedup_changes_stream(changes: DataFrame, delay: str = REDELIVERY_WINDOW) -> DataFrame:
    """Drop redelivered copies; a change_id is forgotten ``delay`` after it was received.

    Watermarks need a zoned timestamp, so the wall-clock arrival time is read as
    one in the session time zone just for the state cleanup.
    """
    return (changes.withColumn("_arrival", F.col(RECEIVED_AT).cast("timestamp"))
            .withWatermark("_arrival", delay).dropDuplicatesWithinWatermark([CHANGE_ID])
            .drop("_arrival"))


def write_deduplicated(changes: DataFrame, path: str, checkpoint: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Append each change once to a deduplicated Parquet table."""
    return _start(dedup_changes_stream(changes).writeStream.format("parquet").outputMode("append"),
                  checkpoint, available_now).start(path)


def quarantine_split(changes: DataFrame, max_delay: str = "48 hours") -> tuple[DataFrame, DataFrame]:
    """(quarantined, passing) streams: a change without change time, or received more than
    ``max_delay`` after it, is quarantined with a reason; the rest pass on."""
    deduped = dedup_changes_stream(changes)
    reason = (F.when(F.col(CHANGED_AT).isNull(), "no_change_time")
              .when(F.col(RECEIVED_AT) > F.col(CHANGED_AT) + F.expr(f"INTERVAL {max_delay}"), "late"))
    tagged = deduped.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNotNull()), tagged.where(F.col("reason").isNull()).drop("reason")


def write_quarantine(changes: DataFrame, quarantine_path: str, passing_path: str, checkpoint: str,
                     available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Append quarantined changes to one table and the rest to another, from which the merge reads on."""
    def write(rows: DataFrame, path: str, name: str) -> StreamingQuery:
        return _start(rows.writeStream.format("parquet").outputMode("append"), f"{checkpoint}/{name}", available_now).start(path)

    quarantined, passing = quarantine_split(changes)
    return write(quarantined, quarantine_path, "quarantined"), write(passing, passing_path, "passing")


def count_days_stream(changes: DataFrame, keys: list[str], path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Count changes per day of change and ``keys``, appending each day to ``path`` once it is closed.

    A message counts only if received by its day's end + 2 days. Open days and the
    ids seen lie in Spark's own state, which forgets them when no message can count
    any more. A change dated ahead of its arrival can't close other days: time moves
    on by the earlier of the two.
    """
    deadline = F.date_trunc("day", CHANGED_AT).cast("timestamp_ntz") + F.expr(f"INTERVAL {DAY_AND_LATENESS}")
    since_epoch = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.least(CHANGED_AT, RECEIVED_AT))
    counted = (changes.where(F.col(CHANGED_AT).isNotNull() & (F.col(RECEIVED_AT) <= deadline))
               .withColumn("moment", F.timestamp_micros(since_epoch)).withColumn("change_date", F.to_date(CHANGED_AT))
               .withWatermark("moment", STATE_KEPT).dropDuplicatesWithinWatermark([CHANGE_ID])
               .groupBy(F.window("moment", "1 day"), "change_date", *keys)
               .agg(F.count(F.lit(1)).alias("changes")).select("change_date", *keys, "changes"))
    return _start(counted.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(path)


def open_days(spark: SparkSession, keys: list[str], checkpoint: str) -> DataFrame:
    """Counts of the days that are still open, read from the state of the stopped stream."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
    return state.select("key.change_date", *(F.col("key")[k].alias(k) for k in keys), F.col("value.count").alias("changes"))


def counted_days(spark: SparkSession, keys: list[str], path: str, checkpoint: str, feed_ended: bool = False) -> DataFrame:
    """Changes per day and ``keys``: the closed days, and once the feed has ended also those still open.

    Reading changes nothing, so the stream can go on afterwards if more messages come.
    """
    schema = "change_date date, " + "".join(f"{k} string, " for k in keys) + "changes bigint"
    days = spark.read.schema(schema).parquet(path)
    if feed_ended:
        days = days.unionByName(open_days(spark, keys, checkpoint))
    return days.groupBy("change_date", *keys).agg(F.sum("changes").alias("changes"))


def daily_counts(days: DataFrame) -> DataFrame:
    """Counted days as (window_start, window_end, op, changes)."""
    start = F.col("change_date").cast("timestamp_ntz")
    return days.select(start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"), CHANGE_OP, "changes")


def frequent_changers(days: DataFrame, min_changes: int = 5) -> DataFrame:
    """Days and customers with at least ``min_changes`` counted changes."""
    return days.where(F.col("changes") >= min_changes).select("change_date", F.col(RAW_KEY).alias("customer_id"), "changes")


# --- Merging the stream into the staging table ----------------------------------------

def upsert_stream(spark: SparkSession, changes: DataFrame, initial_staging: DataFrame, table_path: str,
                  checkpoint: str, buckets: int = DEFAULT_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of the change stream into the stored, bucketed staging table.

    The table starts from ``initial_staging``. Each batch rewrites only the buckets
    its customers fall in, together with their churn-summary sums, and applies only
    changes newer than a customer's stored position, so a batch replayed after a
    restart leaves the table as one application would (see
    :mod:`churnlake.plans.changefeed`).
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        if not fsu.exists(spark, table_path):
            init_table(initial_staging, table_path, buckets)
        merge_batch(spark, table_path, batch, buckets)

    return _start(changes.writeStream.foreachBatch(merge), checkpoint, available_now).start()


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path)


def read_running_summary(spark: SparkSession, table_path: str, run_ts=None) -> DataFrame:
    return read_summary(spark, table_path, run_ts)
