"""CSV landing, manifest, dated history and the full refresh on hand-written files."""

import csv
import os

import pytest

from churnlake.operators.quality import MissingColumnsError
from churnlake.plans.refresh import refresh_layers
from churnlake.schema import RAW_COLUMNS
from churnlake.sources import landing
from churnlake.sources.landing import (
    NoDeliveredFiles, append_history, land_bronze, read_history, source_manifest,
)
from churnlake.streaming.landing import read_stream_silver, silver_stream
from tests.rows import EDGE_ROWS, raw_frame, raw_row


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def _rows(order):
    idx = [RAW_COLUMNS.index(c) for c in order]
    return [[r[i] for i in idx] for r in EDGE_ROWS]


def test_land_binds_by_header_and_numbers_lines(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "subscribers_20260101_000000.csv"), RAW_COLUMNS, _rows(RAW_COLUMNS)[:6])
    reordered = list(reversed(RAW_COLUMNS)) + ["extra"]
    _write(os.path.join(landing, "subscribers_20260102_000000.csv"), reordered,
           [r + ["x"] for r in _rows(reversed(RAW_COLUMNS))[6:]])
    bronze = land_bronze(spark, landing, os.path.join(workdir, "bronze"))
    got = {(r.source_file, r.line_number): r for r in bronze.collect()}
    assert len(got) == 13
    first = got[("subscribers_20260101_000000.csv", 1)]
    assert (first.customerID, first.TotalCharges, first.tenure) == ("A", " ", "0")
    moved = got[("subscribers_20260102_000000.csv", 1)]
    assert (moved.customerID, moved.tenure, moved.MonthlyCharges) == ("G", "101", "10.00")
    assert got[("subscribers_20260102_000000.csv", 6)].customerID is None
    assert bronze.columns == list(RAW_COLUMNS) + ["source_file", "line_number"]


def test_quoted_fields_keep_commas_quotes_and_line_breaks(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    row = list(EDGE_ROWS[0][:21])
    row[RAW_COLUMNS.index("PaymentMethod")] = 'Bank, "direct"\nsecond line'  # made-up broken value
    _write(os.path.join(landing, "subscribers_20260101_000000.csv"), RAW_COLUMNS, [row, list(EDGE_ROWS[1][:21])])
    out = land_bronze(spark, landing, os.path.join(workdir, "bronze")).orderBy("line_number").collect()
    assert out[0].PaymentMethod == 'Bank, "direct"\nsecond line'
    assert [r.line_number for r in out] == [1, 2]


def test_empty_folder_and_missing_column_fail(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    with pytest.raises(NoDeliveredFiles):
        land_bronze(spark, landing, os.path.join(workdir, "bronze"))
    _write(os.path.join(landing, "subscribers_20260101_000000.csv"), RAW_COLUMNS[:-1],
           [r[:-1] for r in _rows(RAW_COLUMNS)])
    with pytest.raises(MissingColumnsError):
        land_bronze(spark, landing, os.path.join(workdir, "bronze"))


def test_manifest_counts_rows_per_file(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "subscribers_20260101_000000.csv"), RAW_COLUMNS, _rows(RAW_COLUMNS))
    _write(os.path.join(landing, "subscribers_20260102_000000.csv"), RAW_COLUMNS, [])
    bronze = land_bronze(spark, landing, os.path.join(workdir, "bronze"))
    m = {r.file_name: r for r in source_manifest(spark, landing, bronze).collect()}
    assert m["subscribers_20260101_000000.csv"].row_count == 13
    assert m["subscribers_20260102_000000.csv"].row_count == 0
    size = os.path.getsize(os.path.join(landing, "subscribers_20260101_000000.csv"))
    assert m["subscribers_20260101_000000.csv"].file_size_bytes == size


def test_history_replaces_only_relanded_dates(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "subscribers_20260101_000000.csv"), RAW_COLUMNS, _rows(RAW_COLUMNS)[:5])
    _write(os.path.join(landing, "subscribers_20260102_000000.csv"), RAW_COLUMNS, _rows(RAW_COLUMNS)[5:])
    bronze = land_bronze(spark, landing, os.path.join(workdir, "bronze"))
    hist = os.path.join(workdir, "history")
    append_history(bronze, hist)
    append_history(bronze.where("source_file like '%20260102%'"), hist)
    h = read_history(spark, hist)
    assert h.count() == 13
    assert {str(r.delivery_date) for r in h.select("delivery_date").distinct().collect()} == {"2026-01-01", "2026-01-02"}


def test_history_is_written_without_sorting(spark, workdir, monkeypatch):
    """Dates are written side by side; the setting for it holds only during the write."""
    key, seen, dated = "spark.sql.maxConcurrentOutputFileWriters", [], landing.with_delivery_date
    before = spark.conf.get(key)
    monkeypatch.setattr(landing, "with_delivery_date", lambda rows: (seen.append(int(spark.conf.get(key))), dated(rows))[1])
    rows = [raw_row(f"C{n}", "1", "10", "10", "No", n, f"subscribers_202601{1 + n % 12:02d}_000000.csv") for n in range(60)]
    append_history(raw_frame(spark, rows).coalesce(1), f"{workdir}/history")
    assert seen == [landing.OPEN_DATES] and spark.conf.get(key) == before
    found = read_history(spark, f"{workdir}/history").groupBy("delivery_date").count().collect()
    assert [r["count"] for r in found] == [5] * 12


def test_refresh_twice_gives_same_counts_and_one_copy(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    rows = _rows(RAW_COLUMNS) * 2  # every key delivered twice
    _write(os.path.join(landing, "subscribers_20260101_000000.csv"), RAW_COLUMNS, rows)
    wh = os.path.join(workdir, "warehouse")
    first = refresh_layers(spark, landing, wh).counts
    second = refresh_layers(spark, landing, wh).counts
    assert first == second
    assert first["bronze"] == ("table", 26) and first["silver"] == ("table", 11)
    assert first["executive_summary"] == ("view", 1)
    assert spark.read.parquet(os.path.join(wh, "silver")).count() == 11
    assert not [p for p in os.listdir(wh) if p.endswith((".next", ".old", ".candidate"))]


def test_split_reads_number_lines_like_whole_file_reads(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    base = _rows(RAW_COLUMNS)
    for f in range(2):
        rows = []
        for i in range(3000):  # made-up rows whose key encodes file and line
            r = list(base[i % len(base)])
            r[0] = f"F{f}-{i + 1:05d}"
            rows.append(r)
        _write(os.path.join(landing, f"subscribers_2026010{f + 1}_000000.csv"), RAW_COLUMNS, rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        split = land_bronze(spark, landing, os.path.join(workdir, "bronze_split"), quoted_line_breaks=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = split.select("customerID", "source_file", "line_number").collect()
    assert len(got) == 6000
    for r in got:
        f, n = r.customerID[1:].split("-")
        assert r.source_file == f"subscribers_2026010{int(f) + 1}_000000.csv" and r.line_number == int(n)
    whole = land_bronze(spark, landing, os.path.join(workdir, "bronze_whole"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_waiting_files_are_taken_together_and_each_once(spark, workdir):
    """Many small files cost one batch; the first row in name order wins, and a restart takes only what is new."""
    landing, stored, log = (os.path.join(workdir, p) for p in ("landing", "stored", "log"))
    os.makedirs(landing)

    def deliver(number, *rows):
        with open(os.path.join(landing, f"subscribers_20260101_{number:06d}.csv"), "w") as f:
            csv.writer(f, lineterminator="\n").writerows([RAW_COLUMNS, *(r[:len(RAW_COLUMNS)] for r in rows)])

    def run():
        query = silver_stream(spark, landing, f"{stored}/bronze", f"{stored}/silver", log)
        query.awaitTermination()
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    for n in range(6):
        deliver(n, raw_row("A", str(10 + n), "20.00", "200.00", "No", 1), raw_row(f"B{n}", "5", "20.00", "100.00", "No", 2))
    assert run() == 1
    deliver(6, raw_row("A", "50", "20.00", "200.00", "No", 1), raw_row("C", "6", "20.00", "100.00", "No", 2))
    deliver(0, raw_row("D", "7", "20.00", "100.00", "No", 1))
    assert run() == 1
    found = {r.customer_id: r.tenure for r in read_stream_silver(spark, f"{stored}/silver").collect()}
    assert found == {"A": 10, "C": 6, **{f"B{n}": 5 for n in range(6)}}
    assert spark.read.parquet(f"{stored}/bronze").count() == 14
