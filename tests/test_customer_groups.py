"""Clusters of customers, and what drives the churn model."""

from pyspark.sql import functions as F

from churnlake import jobs
from churnlake.plans import clusters, propensity, services


def test_clusters_cover_everyone_and_repeat(spark, sf_odd):
    staged = jobs.read_table(spark, sf_odd, jobs.STAGING)
    first, again = (clusters.customer_clusters(df).select("customer_id", "cluster") for df in (staged, staged.repartition(7)))
    assert first.count() == staged.count() and first.exceptAll(again).isEmpty()
    assert first.select("cluster").distinct().count() in clusters.CHOICES


def test_points_are_sorted_once(spark, sf_small):
    """One sort in one partition: merging sorted partitions would hold the memory of all their sorts at a time."""
    points = clusters._weighted_points(clusters._on_grid(jobs.read_table(spark, sf_small, jobs.STAGING)), F.array(F.lit(0.0)))
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert points.rdd.getNumPartitions() == 1 and "Coalesce" not in plan and plan.count("Sort [") == 1
    rows = [tuple((v is not None, v) for v in r) for r in points.select(*clusters.BEHAVIOUR).collect()]
    in_order = rows == sorted(rows)
    assert in_order


def test_clusters_of_separate_groups(spark, sf_small):
    # Made-up customers around four clearly different kinds of behaviour.
    kinds = spark.createDataFrame([(1, 20, "No"), (1, 110, "Yes"), (70, 20, "No"), (70, 110, "Yes")], "t int, m int, s string")
    staged = kinds.crossJoin(spark.range(5)).select(
        F.concat_ws("-", "t", "m", "id").alias("customer_id"), (F.col("t") + F.col("id")).cast("int").alias("tenure"),
        (F.col("m") + F.col("id")).cast("decimal(10,2)").alias("monthly_charges"), *[F.col("s").alias(c) for c in services.SERVICE_COLUMNS])
    groups = clusters.customer_clusters(staged).groupBy("cluster").agg(
        F.count("*").alias("n"), F.count_distinct(F.substring_index("customer_id", "-", 2)).alias("kinds")).collect()
    assert sorted((r.cluster, r.n, r.kinds) for r in groups) == [(i, 5, 1) for i in range(1, 5)]
    assert {r.cluster for r in clusters.customer_clusters(staged.limit(2)).collect()} == {1}
    assert clusters.customer_clusters(staged.limit(0)).isEmpty()


def test_the_attribute_that_decides_comes_first(spark, sf_small):
    # Made-up labels: only the payment method decides, and it does so nearly always.
    staged = jobs.read_table(spark, sf_small, jobs.STAGING).withColumn(
        "churned", F.expr("coalesce(payment_method = 'Mailed check', false) != (abs(xxhash64(customer_id)) % 20 = 0)"))
    top = propensity.churn_drivers(staged, propensity.train(staged)).first()
    assert (top.attribute, top.highest_risk) == ("payment_method", "Mailed check")
