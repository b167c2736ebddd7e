"""Keys, numbers and file names count exactly as delivered, and old files are not skipped."""

import os
import time

from churnlake.functions.parsing import is_plain_decimal, parse_truncated_int
from churnlake.operators.quality import duplicate_key_report, key_format_violations
from churnlake.plans.silver import build_silver, transform_audit
from churnlake.schema import LINE_NUMBER, RAW_COLUMNS, SOURCE_FILE
from churnlake.sources.landing import append_bronze_paths, land_bronze
from churnlake.streaming.landing import land_stream


def _extract(spark, keys):
    rows = [(key, *["1"] * (len(RAW_COLUMNS) - 1), "a.csv", i + 1) for i, key in enumerate(keys)]
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, f"{schema}, {SOURCE_FILE} string, {LINE_NUMBER} bigint")


def test_a_key_that_reads_as_missing_is_missing_in_staging(spark):
    extract = _extract(spark, ["NA", "NA", None, "0001-ABCDE"])
    assert sorted(repr(r.customer_id) for r in build_silver(extract).collect()) == ["'0001-ABCDE'", "None"]
    assert [(r.customer_id, r.row_count) for r in duplicate_key_report(extract).collect()] == [("NA", 2)]
    audit = transform_audit(extract).first()
    assert (audit.final_rows, audit.duplicate_rows) == (2, 1)  # duplicates count by the key as delivered


def test_a_closing_line_break_makes_text_malformed(spark):
    bad = key_format_violations(_extract(spark, ["0001-ABCDE\n", "0002-ABCDE"])).collect()
    assert [r.customer_id for r in bad] == ["0001-ABCDE\n"]
    row = spark.createDataFrame([("12\n",)], "t string").select(is_plain_decimal("t"), parse_truncated_int("t")).first()
    assert tuple(row) == (False, 0)


def test_file_names_and_old_files(spark, workdir):
    landing = os.path.join(workdir, "in")
    os.makedirs(landing)
    names = ["new subscribers.csv", "100%.csv", "a+b.csv"]
    for i, name in enumerate(names):
        path = os.path.join(landing, name)
        with open(path, "w") as f:
            f.write(",".join(RAW_COLUMNS) + "\n" + ",".join([f"k{i}"] * len(RAW_COLUMNS)) + "\n")
        os.utime(path, (time.time() - i * 30 * 86400,) * 2)
    landed = land_bronze(spark, landing, os.path.join(workdir, "bronze"))
    assert {r[SOURCE_FILE] for r in landed.collect()} == set(names)
    appended = append_bronze_paths(spark, [os.path.join(landing, names[0])], os.path.join(workdir, "appended"))
    assert appended.count() == 1
    query = land_stream(spark, landing, os.path.join(workdir, "stream"), os.path.join(workdir, "log"))
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert spark.read.parquet(os.path.join(workdir, "stream")).count() == len(names)
