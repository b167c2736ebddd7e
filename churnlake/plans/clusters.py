"""Behavioural clusters of customers by tenure, monthly charge and number of optional services.

Customers are first counted on a grid (whole months, whole units of charge, services), so
clustering works on a bounded number of weighted points, whatever the number of customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.schema import SERVICE_COLUMNS

BEHAVIOUR = ("tenure", "monthly_charges", "services")
CHOICES = range(3, 9)


def _on_grid(staging: DataFrame) -> DataFrame:
    services = reduce(Column.__add__, [(F.col(s).eqNullSafe("Yes")).cast("int") for s in SERVICE_COLUMNS])

    def within(name: str, top: int) -> Column:
        whole = F.round(F.col(name).cast("double"))
        return F.when(F.col(name).isNotNull(), F.greatest(F.least(whole, F.lit(float(top))), F.lit(0.0))).alias(name)

    return staging.select("customer_id", within("tenure", 100), within("monthly_charges", 1000),
                          services.cast("double").alias("services"))


def _weighted_points(customers: DataFrame, scaled: Column) -> DataFrame:
    """The grid's points that have customers, in one partition and a fixed order, so that every run clusters alike."""
    points = customers.groupBy(*BEHAVIOUR).agg(F.count("*").cast("double").alias("weight"))
    return points.withColumn("features", array_to_vector(scaled)).repartition(1).sortWithinPartitions(*BEHAVIOUR)


def customer_clusters(staging: DataFrame, choices=CHOICES, seed: int = 7) -> DataFrame:
    """The cluster of every customer, and what its customers have on average.

    Of the numbers of clusters in ``choices``, the one with the best mean silhouette is taken. Clusters are
    numbered from 1 by average tenure, so their numbers keep their meaning from run to run. An unknown
    tenure or charge counts as average. With fewer different customers than the
    smallest choice, all are in cluster 1.
    """
    customers = _on_grid(staging)
    stats = customers.agg(*[f(c).alias(f"{c}_{n}") for c in BEHAVIOUR for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    scaled = [F.coalesce((F.col(c) - (stats[f"{c}_mean"] or 0.0)) / (stats[f"{c}_sd"] or 1.0), F.lit(0.0)) for c in BEHAVIOUR]
    points = _weighted_points(customers, F.array(*scaled)).cache()
    try:
        choices = [k for k in choices if k < points.count()]
        if choices:
            placed = _best_model(points, choices, seed).transform(points)
        else:
            placed = points.withColumn("prediction", F.lit(0))
        mean = lambda c: (F.sum(F.col(c) * F.col("weight")) / F.sum(F.when(F.col(c).isNotNull(), F.col("weight")))).alias(f"mean_{c}")
        found = placed.groupBy("prediction").agg(*map(mean, BEHAVIOUR)).orderBy(*[f"mean_{c}" for c in BEHAVIOUR]).collect()
        numbers = staging.sparkSession.createDataFrame(
            [(r.prediction, i, *r[1:]) for i, r in enumerate(found, 1)],
            "prediction int, cluster int, " + ", ".join(f"mean_{c} double" for c in BEHAVIOUR))
        # The grid's clusters go to the driver and back, so the result doesn't depend on a second clustering run.
        grid = staging.sparkSession.createDataFrame(
            placed.select(*BEHAVIOUR, "prediction").toArrow()).join(F.broadcast(numbers), "prediction").drop("prediction")
    finally:
        points.unpersist()
    same = reduce(Column.__and__, [F.col(f"c.{c}").eqNullSafe(F.col(f"g.{c}")) for c in BEHAVIOUR])
    return customers.alias("c").join(F.broadcast(grid.alias("g")), same).select(
        "c.customer_id", "g.cluster", *[f"g.mean_{c}" for c in BEHAVIOUR])


def _best_model(points: DataFrame, choices: list[int], seed: int) -> KMeansModel:
    judge = ClusteringEvaluator(weightCol="weight")
    models = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=50).fit(points) for k in choices]
    return max(models, key=lambda m: judge.evaluate(m.transform(points)))
