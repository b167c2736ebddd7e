"""Features, survival look-ups and the churn model."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnlake import checksql, jobs
from churnlake.plans import features, gold, outlook, propensity
from tests.sqlcheck import duck


def test_later_changes_alter_only_the_label(spark, sf_small):
    staging, changes = (jobs.read_table(spark, sf_small, t) for t in (jobs.STAGING, jobs.CHANGES))
    rows = lambda c: sorted(map(repr, features.churn_features(staging, c, jobs.AS_OF).drop("left_after").collect()))
    assert rows(changes) == rows(changes.where(F.col("changed_at") <= F.lit(jobs.AS_OF).cast("timestamp_ntz")))


def test_a_cutoff_replaces_only_itself(spark, workdir):
    one, two = "2026-04-01 00:00:00", "2026-05-01 00:00:00"
    for cutoff, n in ((one, 3), (two, 4), (one, 5)):
        features.write_features(spark.range(n), workdir, cutoff)
    assert [features.read_features(spark, workdir, c).count() for c in (one, two)] == [5, 4]


def test_survival_by_hand(spark):
    # Made-up customers: of four on contract A one leaves at month 2, and of two left one at month 6.
    rows = [("a", "A", 2, True), ("b", "A", 4, False), ("c", "A", 6, True), ("d", "A", 9, False), ("e", None, 3, False)]
    staged = spark.createDataFrame([(*r, 10) for r in rows], "customer_id string, contract_type string, tenure int, churned boolean, m int") \
        .withColumn("monthly_charges", F.col("m").cast("decimal(10,2)"))
    got = {r.customer_id: (round(r.stay_probability, 9), round(r.expected_revenue, 9)) for r in outlook.expected_revenue(staged).collect()}
    assert got == {"b": (0.5, 10 * (1 + 11 * 0.5)), "d": (1.0, 120.0), "e": (1.0, 120.0)}


def test_expected_revenue_matches_statement(spark, sf_mid):
    columns, rows = duck(checksql.statement("expected_revenue_next_year"), sf_mid)
    expected = {r[0]: r[-2:] for r in rows}
    got = {r.customer_id: (r.stay_probability, r.expected_revenue) for r in jobs.expected_revenue_next_year(spark, sf_mid).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-11) for k in got)


def test_model_quality_and_storage(spark, sf_mid, sf_odd, workdir):
    staged = jobs.read_table(spark, sf_mid, jobs.STAGING)
    first, again = (propensity.train_and_test(staged, f"{workdir}/model").first() for _ in range(2))
    assert first.test_auc >= 0.72 and abs(first.test_auc - again.test_auc) < 1e-6
    assert first.train_rows + first.test_rows == staged.where("churned IS NOT NULL").count()
    odd = jobs.read_table(spark, sf_odd, jobs.STAGING).withColumn("payment_method", F.lit("never seen"))
    scores = propensity.score(odd, PipelineModel.load(f"{workdir}/model"))
    assert scores.where("churn_probability BETWEEN 0 AND 1").count() == odd.count()
    scores = propensity.score(staged, propensity.train(staged)).where("label IS NOT NULL")
    mean = scores.agg(F.avg("churn_probability"), F.avg("label")).first()
    assert abs(mean[0] - mean[1]) < 0.02
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(scores) >= 0.72


def test_total_of_an_empty_rollup(spark, sf_small):
    nothing = jobs.read_table(spark, sf_small, jobs.STAGING).limit(0)
    assert [tuple(r) for r in gold.revenue_rollup(nothing).select("level", "customers").collect()] == [("total", 0)]
