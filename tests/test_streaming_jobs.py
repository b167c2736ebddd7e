"""Streaming jobs over made-up change batches, with a stop and restart between batches."""

import datetime as dt
import os

from churnlake.operators import changes as ch
from churnlake.plans.silver import clean_change_rows
from churnlake.schema import RAW_ATTRIBUTES
from churnlake.streaming import changes as sc

SCHEMA = ", ".join(
    ["change_id bigint", "customerID string", "op string", "changed_at timestamp_ntz", "received_at timestamp_ntz"]
    + [f"`{c}` string" for c in RAW_ATTRIBUTES])
T0 = dt.datetime(2026, 3, 1, 8, 0)


def change(cid, key, op, changed_h, received_h, contract="One year", monthly="50.00"):
    # Made-up change message: times in hours after T0.
    attrs = {c: None for c in RAW_ATTRIBUTES}
    if op == "upsert":
        attrs.update(gender="Female", SeniorCitizen="0", Partner="Yes", Dependents="No", tenure="10",
                     PhoneService="Yes", MultipleLines="No", InternetService="DSL", OnlineSecurity="No",
                     OnlineBackup="No", DeviceProtection="No", TechSupport="No", StreamingTV="No",
                     StreamingMovies="No", Contract=contract, PaperlessBilling="Yes",
                     PaymentMethod="Mailed check", MonthlyCharges=monthly, TotalCharges="500.00", Churn="No")
    changed = None if changed_h is None else T0 + dt.timedelta(hours=changed_h)
    return (cid, key, op, changed, T0 + dt.timedelta(hours=received_h), *[attrs[c] for c in RAW_ATTRIBUTES])


BATCHES = [
    [change(1, "K1", "upsert", 0, 1), change(2, "K2", "upsert", 1, 2), change(2, "K2", "upsert", 1, 2)],
    [change(2, "K2", "upsert", 1, 2), change(3, "K1", "upsert", 5, 80, contract="Two year"),
     change(4, "K3", "upsert", None, 81)],
    [change(5, "K2", "delete", 90, 91), change(6, "K1", "upsert", 3, 100, monthly="99.00")],
]


def _feed(spark, workdir, start, batches=BATCHES):
    feed = os.path.join(workdir, "feed")
    os.makedirs(feed)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(workdir, f"b{i}"))
        part = [p for p in os.listdir(os.path.join(workdir, f"b{i}")) if p.endswith(".parquet")][0]
        os.rename(os.path.join(workdir, f"b{i}", part), os.path.join(feed, f"batch_{i:03d}.parquet"))
        start(sc.change_stream(spark, feed, spark.createDataFrame([], SCHEMA).schema)).awaitTermination()


def test_dedup_and_quarantine_across_restarts(spark, workdir):
    out, qout, passing = (os.path.join(workdir, p) for p in ("dedup", "quarantine", "passing"))

    def start(stream):
        for q in sc.write_quarantine(stream, qout, passing, os.path.join(workdir, "ck_q")):
            q.awaitTermination()
        return sc.write_deduplicated(stream, out, os.path.join(workdir, "ck_d"))

    _feed(spark, workdir, start)
    ids = sorted(r.change_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5, 6]  # the copy of change 2 in the second batch is dropped
    reasons = {r.change_id: r.reason for r in spark.read.parquet(qout).collect()}
    assert reasons == {3: "late", 4: "no_change_time", 6: "late"}
    assert sorted(r.change_id for r in spark.read.parquet(passing).collect()) == [1, 2, 5]


def test_upsert_stream_equals_whole_feed_merge(spark, workdir):
    seed = clean_change_rows(spark.createDataFrame([change(0, "K9", "upsert", -10, -10)], SCHEMA))
    staging = seed.select(*ch.SILVER_COLUMNS)
    table = os.path.join(workdir, "staging")
    _feed(spark, workdir, lambda s: sc.upsert_stream(spark, s, staging, table, os.path.join(workdir, "ck"),
                                                     buckets=4))
    streamed = {r.customer_id: r for r in sc.read_upserted(spark, table).collect()}
    feed = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    whole = {r.customer_id: r for r in ch.merge_changes_into_silver(staging, feed).collect()}
    assert set(streamed) == set(whole) == {"K1", "K9"}  # K2 deleted, K3 has no change time
    assert streamed["K1"].contract_type == "Two year"  # the late older change 6 does not win
    assert str(streamed["K1"].monthly_charges) == "50.00"
    summary = sc.read_running_summary(spark, table).collect()
    assert sum(r.total_customers for r in summary) == 2


def test_days_close_and_state_stays_small(spark, workdir):
    """Ten batches of two days each, with copies, late messages and one dated a year ahead."""
    batches, expected = [], {}
    for i in range(10):
        at = 48 * i
        rows = [change(100 * i + j, f"K{j % 3}", "upsert", at + j, at + j + 1) for j in range(6)]
        rows += [rows[0], change(100 * i + 50, "K0", "upsert", at - 30, at + 7), change(100 * i + 51, "K0", "delete", at - 120, at + 7)]
        if i == 3:
            rows.append(change(352, "K1", "upsert", 24 * 365, at + 8))
        batches.append(rows)
        for cid in {r[0] for r in rows if r[0] % 100 != 51}:
            day = next(r[3] for r in rows if r[0] == cid).date()
            expected[day] = expected.get(day, 0) + 1
    days, checkpoint = os.path.join(workdir, "days"), os.path.join(workdir, "ck")
    held = []

    def start(stream):
        if held or os.path.exists(checkpoint):
            held.append(sc.open_days(spark, ["op"], checkpoint).count())
        return sc.count_days_stream(stream, ["op"], days, checkpoint)

    _feed(spark, workdir, start, batches)
    closed = {r.change_date: r.changes for r in sc.counted_days(spark, ["op"], days, checkpoint).collect()}
    counted = {r.change_date: r.changes for r in sc.counted_days(spark, ["op"], days, checkpoint, feed_ended=True).collect()}
    assert counted == expected
    assert closed.items() <= expected.items() and len(closed) > len(expected) / 2
    assert max(held) <= 7
