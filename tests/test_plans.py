"""Plan shapes that matter on large inputs, and invariants between the gold models."""

import re
from decimal import Decimal

import pytest

from churnlake import jobs
from churnlake.plans import gold, silver
from churnlake.plans.incremental import new_customers
from churnlake.sources.landing import setting
from tests.rows import raw_frame, raw_row


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _job_names():
    # These run actions (writes, sketches) before returning their result.
    skip = {"bronze_history_append", "silver_database_export", "approx_distinct_per_column",
            "frequent_customer_ids"}
    return [n for n in jobs.available() if n not in skip]


@pytest.mark.parametrize("name", _job_names())
def test_no_python_udf_in_plans(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_staging_build_has_one_exchange_limited_before_it(spark, sf_small):
    bronze = spark.read.parquet(f"{sf_small}/subscriber_extract.parquet")
    plan = _plan(silver.build_silver(bronze))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2  # partial before the exchange, final after


def test_new_customers_are_shuffled_once(spark):
    # Made-up keys.
    raw = raw_frame(spark, [raw_row(k, "1", "1.00", "1.00", "No", i) for i, k in enumerate(["A", None, "B", "B", "C", None], 1)])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for stored, new in ((["B", None, None], {"A", "C"}), (["B", "B"], {"A", "C", None}), ([], {"A", "B", "C", None})):
            keys = spark.createDataFrame([(k,) for k in stored], "customer_id string")
            rows = new_customers(keys, raw)
            # One exchange for the delivered rows, one for the stored keys.
            assert _plan(rows).count("Exchange hashpartitioning") == 2
            found = [r.customer_id for r in rows.collect()]
            assert set(found) == new and len(found) == len(new)


def test_gold_scans_read_only_needed_columns(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/subscriber_staging.parquet")
    for model in (gold.churn_summary, gold.revenue_analysis, gold.service_churn_correlation,
                  gold.executive_summary):
        text = _plan(model(staging))
        schema = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
        assert "customer_id" not in schema and "gender" not in schema and "ingestion_timestamp" not in schema


def test_service_filter_is_pushed_to_the_scan(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/subscriber_staging.parquet")
    text = _plan(gold.service_churn_correlation(staging))
    assert re.search(r"PushedFilters: \[IsNotNull\(internet_service\)\]", text)


def test_models_add_up_to_the_headline(spark, sf_mid):
    staging = spark.read.parquet(f"{sf_mid}/subscriber_staging.parquet")
    g4 = gold.executive_summary(staging).first()
    g1 = gold.churn_summary(staging).collect()
    g2 = gold.revenue_analysis(staging).collect()
    g3 = gold.service_churn_correlation(staging).collect()
    assert sum(r.total_customers for r in g1) == g4.total_customers
    assert sum(r.churned_customers for r in g1) == g4.total_churned
    assert sum(r.customer_count for r in g2) == g4.total_customers
    assert sum((r.total_monthly_revenue or Decimal(0)) for r in g2) == g4.total_monthly_revenue
    assert sum((r.at_risk_monthly_revenue or Decimal(0)) for r in g2) == g4.at_risk_revenue
    assert sum(r.customer_count for r in g3) <= g4.total_customers
    rollup = {r.level: r for r in gold.revenue_rollup(staging).collect() if r.level == "total"}
    assert rollup["total"].customers == g4.total_customers
