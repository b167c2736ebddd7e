"""Hand-made rows with worked-out results for the staging build and the gold models."""

from decimal import Decimal as D

import pytest

from pyspark.sql import functions as F

from churnlake.operators.quality import duplicate_key_report
from churnlake.plans import gold, insights, silver
from tests.rows import EDGE_ROWS, raw_frame, raw_row


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_staging_rows(spark):
    s = _by_key(silver.build_silver(raw_frame(spark, EDGE_ROWS)), "customer_id")
    assert len(s) == 11
    expect = {  # tenure, monthly, total, avg revenue, segment, churned
        "A": (0, D("20.00"), D("0.00"), D("20.00"), "New", False),
        "B": (12, D("50.00"), D("600.00"), D("50.00"), "New", True),
        "C": (13, D("30.00"), D("400.00"), D("30.77"), "Growing", False),
        "D": (36, D("70.00"), D("2520.18"), D("70.01"), "Growing", True),
        "E": (37, D("80.00"), D("0.00"), D("0.00"), "Loyal", False),
        "F": (100, D("90.00"), D("9000.00"), D("90.00"), "Loyal", None),
        "G": (101, D("10.00"), D("1010.00"), D("10.00"), "nan", False),
        "H": (0, D("0.00"), D("15.00"), D("-5.00"), "nan", True),
        "I": (0, D("0.00"), D("-7.00"), D("0.00"), "New", False),
        "J": (12, D("40.00"), D("480.00"), D("40.00"), "New", False),
        None: (5, D("25.00"), D("125.00"), D("25.00"), "New", True),
    }
    for k, (t, m, tot, avg, seg, ch) in expect.items():
        r = s[k]
        assert (r.tenure, r.monthly_charges, r.total_charges, r.avg_monthly_revenue,
                r.customer_segment, r.churned) == (t, m, tot, avg, seg, ch), k


def test_churn_summary_and_headline(spark):
    staged = silver.build_silver(raw_frame(spark, EDGE_ROWS))
    g1 = _by_key(gold.churn_summary(staged), "customer_segment")
    assert tuple(g1["Growing"][1:9]) == (2, 1, 1, D("50.00"), D("50.00"), D("1460.09"), D("24.5"), D("100.00"))
    assert tuple(g1["Loyal"][1:9]) == (2, 0, 1, D("0.00"), D("85.00"), D("4500.00"), D("68.5"), D("170.00"))
    assert tuple(g1["New"][1:9]) == (5, 2, 3, D("40.00"), D("27.00"), D("239.60"), D("5.8"), D("135.00"))
    assert tuple(g1["nan"][1:9]) == (2, 1, 1, D("50.00"), D("5.00"), D("512.50"), D("50.5"), D("10.00"))
    g4 = gold.executive_summary(staged).first()
    assert tuple(g4[:7]) == (11, 4, D("36.36"), D("415.00"), D("145.00"), D("37.73"), D("28.7"))
    risk = insights.revenue_risk(gold.executive_summary(staged)).first()
    assert (risk.at_risk_percent, risk.annual_impact) == (D("34.9"), D("1740.00"))
    top = insights.highest_churn_segment(gold.churn_summary(staged)).first()
    assert (top.customer_segment, top.churn_rate_percent) == ("Growing", D("50.00"))


def test_audit_counts(spark):
    audit = silver.transform_audit(raw_frame(spark, EDGE_ROWS)).first()
    assert (audit.initial_rows, audit.final_rows, audit.rows_removed, audit.duplicate_rows) == (13, 11, 2, 2)
    assert (audit.negative_tenure, audit.negative_monthly_charges, audit.remaining_duplicates) == (1, 1, 0)
    checks = {r.rule_name: r.violations for r in silver.check_constraints(
        silver.build_silver(raw_frame(spark, EDGE_ROWS))).collect()}
    assert len(checks) == 17
    assert checks["customer_id_not_null"] == 1 and checks["total_charges_nonnegative"] == 1
    assert checks["tenure_nonnegative"] == 0 and checks["customer_id_unique"] == 0
    dup = _by_key(duplicate_key_report(raw_frame(spark, EDGE_ROWS)), "customer_id")
    assert set(dup) == {"B", None}
    assert (dup["B"].row_count, dup["B"].kept_line, dup["B"].conflicting) == (2, 2, True)


def test_rate_rounds_half_away_from_zero_once(spark):
    # 5 churned of 11 is 45.4545...: 45.45, not 45.46 from rounding twice.
    rows = [raw_row(f"K{i:02d}", "5", "10.00", "50.00", "Yes" if i < 5 else "No", i) for i in range(11)]
    g1 = gold.churn_summary(silver.build_silver(raw_frame(spark, rows))).first()
    assert g1.churn_rate_percent == D("45.45")


def test_service_groups_need_ten_customers(spark):
    rows = [raw_row(f"S{i:02d}", "5", "10.00", "50.00", "No", i, TechSupport="Yes") for i in range(9)]
    rows += [raw_row(f"T{i:02d}", "5", "10.00", "50.00", "No", 100 + i, TechSupport=None) for i in range(10)]
    g3 = gold.service_churn_correlation(silver.build_silver(raw_frame(spark, rows))).collect()
    assert [(r.tech_support, r.customer_count) for r in g3] == [(None, 10)]


def test_empty_staging_gives_zero_and_nulls(spark):
    empty = silver.build_silver(raw_frame(spark, []))
    g4 = gold.executive_summary(empty).first()
    assert g4.total_customers == 0 and g4.total_churned is None and g4.overall_churn_rate is None
    assert gold.churn_summary(empty).count() == 0
    assert insights.highest_churn_segment(gold.churn_summary(empty)).count() == 0
    assert insights.revenue_risk(gold.executive_summary(empty)).first().at_risk_percent is None


def test_title_case_and_flags(spark):
    rows = [raw_row("G1", "1", "1", "1", "No", 1, gender="non-binary", SeniorCitizen="1.0"),
            raw_row("G2", "1", "1", "1", "No", 2, gender=" female", SeniorCitizen="Yes", Partner="yes"),
            raw_row("G3", "1", "1", "1", "No", 3, gender="FÉMININ", SeniorCitizen="2", Partner="No phone service")]
    s = _by_key(silver.build_silver(raw_frame(spark, rows)), "customer_id")
    assert (s["G1"].gender, s["G1"].senior_citizen) == ("Non-Binary", True)
    assert (s["G2"].gender, s["G2"].senior_citizen, s["G2"].partner) == (" Female", None, None)
    assert (s["G3"].gender, s["G3"].senior_citizen, s["G3"].partner) == ("Féminin", None, False)


def test_results_do_not_depend_on_partitioning(spark):
    df = raw_frame(spark, EDGE_ROWS)
    a = sorted(map(tuple, gold.churn_summary(silver.build_silver(df)).drop("calculated_at").collect()))
    b = sorted(map(tuple, gold.churn_summary(silver.build_silver(df.repartition(7, F.rand(3))))
                   .drop("calculated_at").collect()))
    assert a == b


def test_strict_rule_stops_the_write_and_keeps_the_old_table(spark, workdir):


    from churnlake.plans.refresh import build_and_check_silver
    from churnlake.plans.silver import ConstraintViolation
    path = f"{workdir}/silver"
    clean = [r for r in EDGE_ROWS if r[0] not in ("I",)]  # row I holds the negative total
    build_and_check_silver(spark, raw_frame(spark, clean), path, strict={"total_charges_nonnegative"})
    before = spark.read.parquet(path).count()
    with pytest.raises(ConstraintViolation):
        build_and_check_silver(spark, raw_frame(spark, EDGE_ROWS), path, strict={"total_charges_nonnegative"})
    assert spark.read.parquet(path).count() == before


def test_failed_layer_check_stops_the_run(spark):


    from churnlake.plans.refresh import LayerCheckFailed, assert_layers, validate_layers
    empty = raw_frame(spark, [])
    check = validate_layers(empty, silver.build_silver(empty))
    assert check.first().passed is False
    with pytest.raises(LayerCheckFailed):
        assert_layers(check)
    good = raw_frame(spark, EDGE_ROWS)
    assert assert_layers(validate_layers(good, silver.build_silver(good)))["passed"] is True


def test_ties_and_null_order_in_top_lists(spark):
    rows = [raw_row("Z1", "5", "70.00", "350.00", "Yes", 1, Contract=None),
            raw_row("A1", "5", "70.00", "350.00", "Yes", 2, Contract=None),
            raw_row(None, "5", "70.00", "350.00", "Yes", 3, Contract=None),
            raw_row("B1", "5", "90.00", "450.00", "Yes", 4, Contract="One year"),
            raw_row("C1", "5", "90.00", "450.00", "No", 5, Contract="Two year")]
    staged = silver.build_silver(raw_frame(spark, rows))
    lost = [(r.contract_type, r.rank, r.customer_id) for r in gold.top_lost_customers(staged).collect()]
    assert sorted(lost, key=lambda t: (t[0] is None, t[0] or "", t[1])) == [
        ("One year", 1, "B1"), (None, 1, "A1"), (None, 2, "Z1"), (None, 3, None)]
    top = [(r.rank, r.contract_type) for r in gold.top_revenue_segments(gold.revenue_analysis(staged)).collect()]
    # 210.00 for the NULL contract beats 90.00; the two 90.00 cells tie and go by name.
    assert sorted(top) == [(1, None), (2, "One year"), (3, "Two year")]
    best = insights.highest_value_segment(gold.revenue_analysis(staged)).first()
    assert best.contract_type is None and str(best.total_monthly_revenue) == "210.00"
    preview = [r.customer_id for r in silver.silver_preview(staged).orderBy("rank").collect()]
    assert preview == ["A1", "B1", "C1"]
