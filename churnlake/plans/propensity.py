"""Churn model over staged customers: training, held-out quality and scores.

The model is a Spark ML pipeline that holds its own feature encoding, so the stored
model scores raw staging rows. Columns are hashed: values never seen in training and
NULLs are accepted, and no pass over the data is needed to list categories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.compact import compact, restore
from churnlake.schema import SILVER_COLUMNS, STAGED_VALUES

NUMBERS = ["tenure", "monthly_charges", "total_charges"]
LEFT_OUT = {"customer_id", "churned", "ingestion_timestamp", "avg_monthly_revenue"}
INPUTS = [c for c in SILVER_COLUMNS if c not in LEFT_OUT]
TEST_SHARE = 5
HASHED_TO = 1 << 12
#: Encoded, so many rows take about 50 MB.
ROWS_PER_TASK = 200_000


def _encoded(staging: DataFrame) -> DataFrame:
    """Staging rows with the model's inputs as numbers and text; a missing number is told by a column of its own."""
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS]
    missing = [F.col(c).isNull().cast("double").alias(f"no_{c}") for c in NUMBERS]
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in INPUTS if c not in NUMBERS]
    # A step per half year lets the risk fall in another way than evenly.
    steps = F.concat(F.lit("half year "), F.floor(F.col("tenure") / 6).cast("string")).alias("tenure_step")
    return staging.select("customer_id", F.col("churned").cast("double").alias("label"), *numbers, *missing, *texts,
                          F.coalesce(steps, F.lit("missing")).alias("tenure_step"))


def training_rows(staging: DataFrame) -> DataFrame:
    """The encoded rows whose ``churned`` is known.

    Each pass of the fit reads them again. They take far more room than their files, so the rows are
    dealt out evenly first, whatever the files hold.
    """
    known = staging.where("churned IS NOT NULL").select(*INPUTS, "customer_id", "churned")
    tasks = known.count() // ROWS_PER_TASK + 1
    dealt = compact(known, STAGED_VALUES).repartition(tasks, "customer_id", "tenure", "total_charges")
    return _encoded(restore(dealt, known.columns, STAGED_VALUES))


def train(staging: DataFrame) -> PipelineModel:
    """Fit the model to the rows whose ``churned`` is known."""
    rows = training_rows(staging)
    inputs = [c for c in rows.columns if c not in ("customer_id", "label")]
    return Pipeline(stages=[
        FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=HASHED_TO),
        LogisticRegression(maxIter=50, regParam=1e-4),
    ]).fit(rows)


def score(staging: DataFrame, model: PipelineModel) -> DataFrame:
    """``customer_id`` and ``churn_probability`` of every row, whether its label is known or not."""
    return model.transform(_encoded(staging)).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"), "label")


def is_held_out(key: str = "customer_id"):
    """A fixed fifth of the customers, by a hash of the key; a NULL key is trained on."""
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(TEST_SHARE)) == 0, F.lit(False)) & F.col(key).isNotNull()


def train_and_test(staging: DataFrame, model_path: str) -> DataFrame:
    """Train without the held-out customers, store the model, and report its quality on them in one row."""
    known = staging.where("churned IS NOT NULL").withColumn("held_out", is_held_out())
    model = train(known.where("NOT held_out"))
    model.write().overwrite().save(model_path)
    scored = score(known.where("held_out"), PipelineModel.load(model_path))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", numBins=0).evaluate(scored)
    chance = F.when(F.col("label") == 1, F.col("churn_probability")).otherwise(1 - F.col("churn_probability"))
    sizes = known.agg(F.count_if(~F.col("held_out")).alias("train_rows"), F.count_if("held_out").alias("test_rows"))
    loss = scored.agg(F.avg(-F.log(F.greatest(chance, F.lit(1e-15)))).alias("test_log_loss"))
    return sizes.crossJoin(loss).select("train_rows", "test_rows", F.lit(float(auc)).alias("test_auc"), "test_log_loss")


#: What the drivers are counted by: a segment only restates the tenure.
_TOGETHER = {"tenure": ["tenure", "customer_segment"]}


def churn_drivers(staging: DataFrame, model: PipelineModel) -> DataFrame:
    """Attributes by how much they move the model's churn risk, the strongest first.

    ``log_odds_spread`` is the standard deviation, over all customers, of what the attribute adds to the log odds of churn.
    ``highest_risk`` and ``lowest_risk`` are the values that raise and lower it most. The model is
    asked once for each different value of an attribute, with all others left out.
    """
    units = {c: _TOGETHER.get(c, [c]) for c in INPUTS if c == "tenure" or c not in _TOGETHER["tenure"]}
    types = {f.name: f.dataType for f in staging.schema}
    cases = [F.struct(F.lit(unit).alias("attribute"), F.col(unit).cast("string").alias("value"),
                      *[(F.col(c) if c in members else F.lit(None).cast(types[c])).alias(c) for c in INPUTS])
             for unit, members in units.items()]
    values = staging.select(F.explode(F.array(*cases)).alias("case")).select("case.*") \
        .groupBy("attribute", "value", *INPUTS).agg(F.count("*").alias("n"))
    case = F.to_json(F.struct("attribute", "value", "n")).alias("customer_id")
    risk = model.transform(_encoded(values.select(case, F.lit(None).cast("boolean").alias("churned"), *INPUTS))) \
        .select(F.from_json("customer_id", "attribute string, value string, n long").alias("c"),
                vector_to_array("rawPrediction")[1].alias("log_odds")).select("c.*", "log_odds")
    mean = F.sum(F.col("n") * F.col("log_odds")) / F.sum("n")
    square = F.sum(F.col("n") * F.col("log_odds") * F.col("log_odds")) / F.sum("n")
    by_risk = F.struct("log_odds", "value")
    ranked = risk.groupBy("attribute").agg(F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("log_odds_spread"),
                                           F.max(by_risk)["value"].alias("highest_risk"), F.min(by_risk)["value"].alias("lowest_risk"))
    return ranked.orderBy(F.desc("log_odds_spread"), "attribute")
