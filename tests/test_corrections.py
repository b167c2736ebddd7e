"""Corrections of stored tables: files taken back, people erased, refreshes that fail."""

import os

import pytest
from churnlake.plans import erasure, runlog, silver, withdrawal
from churnlake.schema import RAW_COLUMNS
from tests.rows import raw_frame, raw_row

TIME = "2026-07-01 00:00:00"


def _as_rows(df):
    return sorted(map(repr, df.collect()))


def test_a_customer_in_very_many_rows_is_summed_up_first(spark):
    """Raw rows are not moved by customer: a test account with a tenth of them would fill one task."""
    rows = [raw_row("A", "1", "10", "10", "No", n, f) for f in ("f1", "f2") for n in range(1, 50)] + [raw_row("B", "1", "10", "10", "No", 50, "f2")]
    fallen = withdrawal.fallen_customers(raw_frame(spark, rows), "f1")
    plan = fallen._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1 and "partial_min" in plan.split("Exchange")[1]
    assert [(r._key.k, tuple(r.place)) for r in fallen.collect()] == [("A", ("f2", 1))]


def test_person_keys(spark):
    keys = [(" 1234-abcde\t\n",), ("1234-ABCDE",), ("  ",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(keys, "k string").select(erasure.person_key("k")).collect()]
    assert got == ["1234-ABCDE"] * 2 + [None] * 3


def test_first_refresh_fails(spark, workdir):
    os.mkdir(f"{workdir}/landing")
    path = f"{workdir}/landing/a.csv"
    with open(path, "w") as f:
        f.write("customerID,gender\n1,Male\n")
    with pytest.raises(Exception):
        runlog.refresh_and_log(spark, f"{workdir}/landing", f"{workdir}/storage", TIME)
    with open(path, "w") as f:
        f.write(",".join(RAW_COLUMNS) + "\n" + ",".join(["A"] * len(RAW_COLUMNS)) + "\n")
    assert runlog.read_layer(spark, f"{workdir}/storage", "silver") is None
    assert runlog.refresh_and_log(spark, f"{workdir}/landing", f"{workdir}/storage", TIME) == 2
    assert runlog.read_layer(spark, f"{workdir}/storage", "silver").count() == 1
    assert [(r.run, r.stage, r.status, r.visible_rows) for r in runlog.read_log(spark, f"{workdir}/storage").orderBy("run", "started_at").collect()] \
        == [(1, "bronze", "failed", 0), (2, "bronze", "succeeded", 1), (2, "silver", "succeeded", 1), (2, "gold", "succeeded", 1)]
