"""The compact form of rows gives back every value and keeps different rows apart."""

import re

from churnlake.operators.compact import compact, restore
from churnlake.operators.compare import attribute_drift, reconcile, silver_run_diff
from churnlake.operators.quality import duplicate_key_report
from churnlake.plans import gold, propensity, silver
from churnlake.schema import ALLOWED_VALUES, STAGED_VALUES
from tests.rows import EDGE_ROWS, raw_frame, raw_row


def test_every_value_comes_back(spark):
    # Made-up values: known ones, NULL, empty, padded, in another case, and one outside ASCII.
    odd = [None, "", " Yes", "yes", "No", "Fiber optic", "Größe"]
    rows = EDGE_ROWS + [raw_row("K", "1", "1.00", "1.00", v, 20 + i, gender=v, InternetService=v, PaymentMethod=v, SeniorCitizen=v)
                        for i, v in enumerate(odd)]
    raw = raw_frame(spark, rows)
    small = compact(raw, ALLOWED_VALUES)
    assert restore(small, raw.columns, ALLOWED_VALUES).collect() == raw.collect()
    assert small.drop("line_number").distinct().count() == raw.drop("line_number").distinct().count()
    staged = silver.standardize_subscribers(raw)
    back = restore(compact(staged, STAGED_VALUES), staged.columns, STAGED_VALUES)
    assert back.collect() == staged.collect() and back.dtypes == staged.dtypes


def test_staging_build_sorts_compact_rows(spark):
    plan = silver.build_silver(raw_frame(spark, EDGE_ROWS))._jdf.queryExecution().executedPlan().toString()
    sorted_rows = re.search(r"Exchange hashpartitioning.*?\n.*?WindowGroupLimit.*?\n.*?Sort.*?\n.*?Project \[(.*?)\]\n", plan, re.S).group(1)
    fields = sorted_rows.split(", CASE")[0]
    assert "_codes" in fields and re.search(r"AS _others#\d+$", sorted_rows)
    assert not any(c in fields for c in STAGED_VALUES)


def test_differences_of_unusual_texts_are_found(spark):
    # Made-up texts outside the known values.
    rows = [("same", "X", None), ("other text", "X", "Yes"), ("to null", "X", "Yes"), ("from known", "Male", "Yes")]
    changed = [("same", "X", None), ("other text", "Y", "Yes"), ("to null", "X", None), ("from known", "X", "Yes")]
    old, new = (spark.createDataFrame(r, "customer_id string, gender string, tech_support string") for r in (rows, changed))
    found = silver_run_diff(old, new, ["gender", "tech_support"]).collect()
    assert {r.customer_id: r.changed_columns for r in found} == {
        "other text": ["gender"], "to null": ["tech_support"], "from known": ["gender"]}


def test_reconciling_tells_unusual_texts_apart(spark):
    # Made-up texts outside the known values.
    merged = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", None), (None, "Male")], "customer_id string, gender string")
    rebuilt = spark.createDataFrame([("a", "X"), ("b", "Y"), ("c", "X"), (None, "Male")], "customer_id string, gender string")
    plan = reconcile(spark, merged, rebuilt, ["gender"])
    assert dict(plan.collect()) == {"same": 2, "different": 2, "only_merged": 0, "only_extract": 0}
    assert "_codes" in plan._jdf.queryExecution().executedPlan().toString()


def test_copies_with_different_unusual_texts_conflict(spark):
    # Made-up keys and texts.
    rows = [raw_row(k, "1", "1.00", "1.00", "No", i, gender=g) for i, (k, g) in enumerate(
        [("same", "X"), ("same", "X"), ("texts", "X"), ("texts", "Y"), ("null", None), ("null", "X"), ("once", "X")], 1)]
    report = duplicate_key_report(raw_frame(spark, rows))
    assert {r.customer_id: r.conflicting for r in report.collect()} == {"same": False, "texts": True, "null": True}
    assert "_codes" in report._jdf.queryExecution().executedPlan().toString()


def test_training_rows_are_dealt_out_by_number(spark, monkeypatch):
    monkeypatch.setattr(propensity, "ROWS_PER_TASK", 3)
    staged = silver.build_silver(raw_frame(spark, EDGE_ROWS)).coalesce(1).localCheckpoint()
    known = staged.where("churned IS NOT NULL").count()
    rows = propensity.training_rows(staged)
    assert rows.rdd.getNumPartitions() == known // 3 + 1 and rows.count() == known


def test_every_customer_is_scored_after_dealing_out(spark, monkeypatch):
    monkeypatch.setattr(propensity, "ROWS_PER_TASK", 3)
    staged = silver.build_silver(raw_frame(spark, EDGE_ROWS)).localCheckpoint()
    scores = propensity.score(staged, propensity.train(staged)).collect()
    assert sorted(str(r.customer_id) for r in scores) == sorted(str(r.customer_id) for r in staged.collect())
    assert all(0 <= r.churn_probability <= 1 for r in scores)


def test_drift_counts_unusual_texts_of_a_build(spark):
    # Made-up genders.
    old, new = (silver.build_silver(raw_frame(spark, [raw_row(str(i), "1", "1.00", "1.00", "No", i, gender=g) for i, g in enumerate(genders)]))
                for genders in (("Male", "X", "X"), ("Male", "X", "Y", None)))
    counts = {r.value: (r.old_customers, r.new_customers) for r in attribute_drift(old, new, ["gender"]).collect()}
    assert counts == {"Male": (1, 1), "X": (2, 1), "Y": (0, 1), None: (0, 1)}


def test_gold_keeps_unusual_payment_methods_of_a_build(spark):
    # Made-up payment methods.
    rows = [raw_row(str(i), "1", "1.00", "1.00", "No", i, PaymentMethod=p) for i, p in enumerate(("Cheque", "Cheque", "Mailed check"))]
    revenue = gold.revenue_analysis(silver.build_silver(raw_frame(spark, rows))).collect()
    assert {r.payment_method: r.customer_count for r in revenue} == {"Cheque": 2, "Mailed check": 1}
