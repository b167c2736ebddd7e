"""The subscriber change feed: deduplicate, order, and apply it to the staging table.

A message is identified by ``change_id``; redelivered copies are identical rows.
The winning change of a customer is the one with the latest ``changed_at``, ties
going to the larger ``change_id``; a winning delete removes the customer, a
winning upsert replaces the row with the change cleaned by the staging row rules.

Per-customer "latest" uses a ``row_number() == 1`` window, which Spark limits
before the shuffle, so a customer changed very often (a test account) costs one
row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.compact import compact, restore
from churnlake.operators.dedup import keep_last
from churnlake.operators.sequence import day_chunk, ordered_walk
from churnlake.plans.silver import clean_change_rows
from churnlake.schema import (
    CHANGE_ID, CHANGE_OP, CHANGED_AT, OP_DELETE, OP_UPSERT, RAW_KEY, RECEIVED_AT, SILVER_COLUMNS,
    STAGED_VALUES,
)

ORDER = (CHANGED_AT, CHANGE_ID)


def dedup_change_feed(changes: DataFrame) -> DataFrame:
    """One row per change_id (copies are identical, so a row-level distinct is exact).

    ``distinct`` is a hash aggregate on all columns with a partial step per task,
    so a message delivered twice to the same task is dropped before the shuffle.
    """
    return changes.distinct()


def timed_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """Changes that carry a change time (optionally made up to ``as_of``), copies kept."""
    kept = changes.where(F.col(CHANGED_AT).isNotNull())
    if as_of is not None:
        kept = kept.where(F.col(CHANGED_AT) <= F.lit(as_of).cast("timestamp_ntz"))
    return kept


def usable_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """Deduplicated changes that carry a change time (optionally made up to ``as_of``)."""
    return dedup_change_feed(timed_changes(changes, as_of))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per customerID: latest changed_at, then the larger change_id.

    Redelivered copies are identical rows, so keeping one row per customer also
    drops them: no separate deduplication (and its shuffle) is needed here.
    """
    return keep_last(changes, [RAW_KEY], list(ORDER))


def apply_changes(staging: DataFrame, winners: DataFrame, stamp_col: str | None = None,
                  run_ts=None) -> DataFrame:
    """Staging rows of untouched customers plus the cleaned winning upserts.

    Customers with a winning change lose their staging row (deletes remove them).
    Matching is on exact key text; a NULL staging key never matches a change.
    """
    keys = winners.select(F.col(RAW_KEY).alias("_k"))
    untouched = staging.join(keys, staging["customer_id"] == keys["_k"], "left_anti")
    upserts = clean_change_rows(winners.where(F.col(CHANGE_OP) == OP_UPSERT), stamp_col, run_ts)
    return untouched.select(*SILVER_COLUMNS).unionByName(upserts.select(*SILVER_COLUMNS))


def merge_changes_into_silver(staging: DataFrame, changes: DataFrame, run_ts=None) -> DataFrame:
    """Upsert the whole change feed into the staging table (latest change per customer wins)."""
    return apply_changes(staging, latest_changes(timed_changes(changes)), run_ts=run_ts)


def subscriber_state_as_of(staging: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The subscriber table as it stood at ``as_of``: only changes made by then are applied,
    and an upserted row's ingestion_timestamp is its change time."""
    winners = latest_changes(timed_changes(changes, as_of))
    return apply_changes(staging, winners, stamp_col=CHANGED_AT)


# --- Incremental application to a stored table ------------------------------------
#
# The stored form of a change-maintained staging table carries, per customer, the
# position of the last change applied (``_changed_at``, ``_change_id``) and keeps a
# tombstone row (``_deleted``) for removed customers. A batch only applies changes
# newer than the stored position, so an older change arriving late never
# overwrites a newer one, and applying the same batch twice changes nothing.

STORED_EXTRA = ("_key", "_changed_at", "_change_id", "_deleted")


def to_stored(staging: DataFrame) -> DataFrame:
    """A staging table in stored form (no change applied yet, no tombstones)."""
    return staging.select(
        *SILVER_COLUMNS,
        F.col("customer_id").alias("_key"),
        F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(None).cast("bigint").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )


def from_stored(stored: DataFrame) -> DataFrame:
    """The live staging rows of a stored table."""
    return stored.where(~F.col("_deleted")).select(*SILVER_COLUMNS)


def newer_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's winning change per customer, kept only when newer than the stored position."""
    winners = latest_changes(timed_changes(batch))
    pos = stored.where(F.col("_changed_at").isNotNull()).select(
        F.col("_key").alias("_k"), F.col("_changed_at").alias("_at"), F.col("_change_id").alias("_id"))
    joined = winners.join(pos, winners[RAW_KEY] == pos["_k"], "left")
    return joined.where(
        pos["_k"].isNull()
        | (F.col(CHANGED_AT) > F.col("_at"))
        | ((F.col(CHANGED_AT) == F.col("_at")) & (F.col(CHANGE_ID) > F.col("_id")))
    ).drop("_k", "_at", "_id")


def merge_stored(stored: DataFrame, newer: DataFrame, run_ts=None) -> DataFrame:
    """Apply already-filtered winning changes to a stored table (see :func:`newer_changes`)."""
    keys = newer.select(F.col(RAW_KEY).alias("_k"))
    columns = [*SILVER_COLUMNS, *STORED_EXTRA]
    rows = compact(stored.select(*columns), STAGED_VALUES)
    untouched = restore(rows.join(keys, rows["_key"] == keys["_k"], "left_anti"), columns, STAGED_VALUES)
    cleaned = clean_change_rows(newer.select(*newer.columns, F.col(RAW_KEY).alias("_key")), run_ts=run_ts)
    deleted = F.col(CHANGE_OP) == OP_DELETE
    applied = cleaned.select(
        *[F.when(deleted, F.lit(None)).otherwise(F.col(c)).cast(untouched.schema[c].dataType).alias(c)
          for c in SILVER_COLUMNS],
        F.col("_key"), F.col(CHANGED_AT).alias("_changed_at"), F.col(CHANGE_ID).alias("_change_id"),
        deleted.alias("_deleted"),
    )
    return untouched.unionByName(applied)


def replaced_rows(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Live stored rows that a batch replaces or removes."""
    keys = newer.select(F.col(RAW_KEY).alias("_k"))
    return from_stored(stored.join(keys, stored["_key"] == keys["_k"], "left_semi"))


# --- History and transitions --------------------------------------------------------

HISTORY_VALUES = ("contract_type", "payment_method", "monthly_charges", "tenure", "customer_segment", "churned")


def _events(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """Staging rows and cleaned changes as one per-customer event stream."""
    base = staging.select(
        F.col("customer_id"), F.lit(0).alias("_seq"), F.lit("base").alias("_kind"),
        F.col("ingestion_timestamp").alias("_ts"), F.lit(None).cast("bigint").alias(CHANGE_ID),
        F.lit(None).cast("string").alias("_raw_contract"), *HISTORY_VALUES,
    )
    usable = usable_changes(changes)
    cleaned = clean_change_rows(usable.select(
        *usable.columns, F.col(RAW_KEY).alias("_key_text"), F.col("Contract").alias("_raw_contract")),
        stamp_col=CHANGED_AT)
    evs = cleaned.select(
        F.col("_key_text").alias("customer_id"), F.lit(1).alias("_seq"), F.col(CHANGE_OP).alias("_kind"),
        F.col("ingestion_timestamp").alias("_ts"), F.col(CHANGE_ID), F.col("_raw_contract"), *HISTORY_VALUES,
    )
    return base.unionByName(evs)


def subscriber_history(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of each subscriber with validity intervals.

    The staging row is version 1 (valid from its ingestion time); each later upsert
    starts a version at its change time; a version ends at the customer's next
    change of either kind; deletes start no version. Each customer's events are
    walked per day of change (see :func:`~churnlake.operators.sequence.ordered_walk`),
    so a customer changed very often is spread over many tasks.
    """
    ev = _events(staging, changes)
    walked = ordered_walk(
        ev, "customer_id",
        chunk=day_chunk(F.col("_ts"), before=F.col("_seq") == 0),
        order=["_seq", "_ts", CHANGE_ID],
        value=F.col("_ts"), flag=F.col("_kind") != OP_DELETE)
    versions = walked.where(F.col("_kind") != OP_DELETE)
    return versions.select(
        "customer_id",
        F.col("_running").cast("int").alias("version"),
        F.col(CHANGE_ID),
        F.col("_ts").cast("timestamp_ntz").alias("valid_from"),
        F.col("_next.v").cast("timestamp_ntz").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        *HISTORY_VALUES,
    )


def contract_transitions(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """Moves between contract types: each upsert compared with the customer's previous
    contract (staging value first, then the previous upsert's delivered text)."""
    usable = usable_changes(changes).where(F.col(CHANGE_OP) == OP_UPSERT)
    base = staging.select(F.col("customer_id").alias("_key"), F.lit(0).alias("_seq"),
                          F.lit(None).cast("timestamp_ntz").alias("_ts"),
                          F.lit(None).cast("bigint").alias("_id"), F.col("contract_type").alias("_contract"))
    ups = usable.select(F.col(RAW_KEY).alias("_key"), F.lit(1).alias("_seq"), F.col(CHANGED_AT).alias("_ts"),
                        F.col(CHANGE_ID).alias("_id"), F.col("Contract").alias("_contract"))
    walked = ordered_walk(
        base.unionByName(ups), "_key",
        chunk=day_chunk(F.col("_ts"), before=F.col("_seq") == 0),
        order=["_seq", "_ts", "_id"], value=F.col("_contract"))
    steps = walked.where((F.col("_seq") == 1) & F.col("_prev").isNotNull())
    moved = steps.where(~F.col("_prev.v").eqNullSafe(F.col("_contract")))
    return moved.groupBy(F.col("_prev.v").alias("from_contract"), F.col("_contract").alias("to_contract")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"))


# --- Feed health ----------------------------------------------------------------------

DAY_MICROS = 24 * 3600 * 1_000_000


def _delay_micros():
    return F.timestamp_diff("MICROSECOND", F.col(CHANGED_AT), F.col(RECEIVED_AT))


def late_change_report(changes: DataFrame, late_after_micros: int = DAY_MICROS) -> DataFrame:
    """Per day of change: messages, messages over a day late, and the largest delay in
    whole seconds (fraction dropped)."""
    usable = usable_changes(changes).select(F.to_date(CHANGED_AT).alias("change_date"),
                                            _delay_micros().alias("_delay"))
    g = usable.groupBy("change_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_delay") > late_after_micros).alias("late_changes"),
        F.max("_delay").alias("_max"),
    )
    # Integer division truncating toward zero (Spark's % keeps the dividend's sign).
    seconds = ((F.col("_max") - F.col("_max") % 1_000_000) / 1_000_000).cast("bigint")
    return g.select("change_date", F.col("changes").cast("bigint"), F.col("late_changes").cast("bigint"),
                    seconds.alias("max_delay_seconds"))


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Changes and distinct customers changed per (day of change, op)."""
    usable = usable_changes(changes).select(F.to_date(CHANGED_AT).alias("change_date"), CHANGE_OP, RAW_KEY)
    return usable.groupBy("change_date", CHANGE_OP).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_distinct(RAW_KEY).cast("bigint").alias("customers"),
    )
