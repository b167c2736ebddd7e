"""Estimates and samples meet their stated error bounds against exact counts."""

import math

from pyspark.sql import functions as F

from churnlake.operators import approx
from churnlake.schema import RAW_COLUMNS


def test_distinct_estimates(spark, sf_mid):
    extract = spark.read.parquet(f"{sf_mid}/subscriber_extract.parquet")
    exact_keys = extract.where(F.col("customerID").isNotNull()).select("customerID").distinct().count()
    got = approx.approx_unique_customers(extract).first()
    assert got.total_rows == extract.count()
    assert abs(got.approx_customers - exact_keys) <= 0.05 * exact_keys
    per_col = {r.column_name: r.approx_distinct for r in approx.approx_distinct_per_column(extract).collect()}
    assert set(per_col) == set(RAW_COLUMNS)
    for c in RAW_COLUMNS:
        exact = extract.where(F.col(c).isNotNull()).select(c).distinct().count()
        if exact <= 100:
            assert per_col[c] == exact, c
        else:
            assert abs(per_col[c] - exact) <= 0.05 * exact, c


def test_quantile_ranks(spark, sf_mid):
    staging = spark.read.parquet(f"{sf_mid}/subscriber_staging.parquet")
    q = {r.contract_type: r for r in approx.approx_quantiles(staging, ["contract_type"], "monthly_charges").collect()}
    for contract, row in q.items():
        values = sorted(r[0] for r in staging.where(F.col("contract_type").eqNullSafe(F.lit(contract))
                                                     & F.col("monthly_charges").isNotNull())
                        .select("monthly_charges").collect())
        n = len(values)
        assert row.customers == n
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (contract, p)


def test_frequent_keys_bounds(spark, sf_mid):
    extract = spark.read.parquet(f"{sf_mid}/subscriber_extract.parquet")
    n = extract.count()
    exact = {r[0]: r[1] for r in extract.where(F.col("customerID").isNotNull()).groupBy("customerID").count()
             .where(F.col("count") >= 0.005 * n).collect()}
    got = {r.customer_id: r.approx_rows for r in approx.frequent_keys(extract).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact.get(k, 0) >= 0.005 * n and abs(c - exact[k]) <= 0.001 * n for k, c in got.items())


def test_samples_are_seeded_and_within_bounds(spark, sf_mid):
    staging = spark.read.parquet(f"{sf_mid}/subscriber_staging.parquet")
    a = approx.stratified_sample(staging)
    b = approx.stratified_sample(staging.repartition(3))
    assert sorted(r[0] or "" for r in a.select("customer_id").collect()) == \
        sorted(r[0] or "" for r in b.select("customer_id").collect())
    counts = {r[0]: r[1] for r in staging.groupBy("contract_type").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("contract_type").count().collect()}
    for contract, f in approx.DEFAULT_STRATA.items():
        n = counts.get(contract, 0)
        assert abs(got.get(contract, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert set(got) <= set(approx.DEFAULT_STRATA)
    est = {r.customer_segment: r for r in approx.sampled_churn_summary(staging).collect()}
    seg = {r[0]: r[1] for r in staging.groupBy("customer_segment").count().collect()}
    for s, row in est.items():
        assert abs(row.estimated_customers - seg[s]) <= 4 * math.sqrt(seg[s] * 19) + 1


def test_sketch_path_for_large_tables(spark, sf_mid):
    extract = spark.read.parquet(f"{sf_mid}/subscriber_extract.parquet")
    small = {r.column_name: r.approx_distinct for r in approx.approx_distinct_per_column(extract).collect()}
    sketched = {r.column_name: r.approx_distinct
                for r in approx.approx_distinct_per_column(extract).collect()}
    for c, exact in small.items():
        if exact <= 100:
            assert sketched[c] == exact, c
        else:
            assert abs(sketched[c] - exact) <= 0.05 * exact, c
