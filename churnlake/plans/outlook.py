"""What current customers will still bring in, from how long customers on the same contract stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = "contract_type"
MONTHS = 12


def survival_by_group(silver: DataFrame, group: str = GROUP) -> DataFrame:
    """Share of customers still subscribed after each tenure that occurs in a group: (group, tenure, survival).

    Current customers count as at risk up to their tenure. The windows run over one
    row per group and tenure.
    """
    known = silver.where(F.col("churned").isNotNull() & (F.col("tenure") >= 0))
    months = known.groupBy(group, "tenure").agg(F.count("*").alias("n"), F.count_if("churned").alias("gone"))
    in_group = Window.partitionBy(group)
    at_risk = F.sum("n").over(in_group.orderBy(F.desc("tenure")))
    return months.withColumn("stay", 1 - F.col("gone") / at_risk) \
        .select(group, "tenure", F.product("stay").over(in_group.orderBy("tenure")).alias("survival"))


def expected_revenue(silver: DataFrame, group: str = GROUP, months: int = MONTHS) -> DataFrame:
    """Each current customer's chance to stay ``months`` more, and the monthly charges expected until then.

    Survival is a step function: between two tenures of a group the value of the
    lower one holds. The steps that customers need are sorted in between the known
    ones, so each takes the last value before it and no range join is needed.
    """
    current = silver.where(~F.col("churned") & (F.col("tenure") >= 0) & F.col("monthly_charges").isNotNull())
    steps = current.select(group, F.col("tenure").alias("start")).distinct() \
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months)))) \
        .select(group, (F.col("start").cast("long") + F.col("ahead")).alias("tenure"), "start", "ahead", F.lit(None).cast("double").alias("survival"))
    curve = survival_by_group(silver, group).select(
        group, F.col("tenure").cast("long").alias("tenure"), F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("ahead"), "survival")
    up_to = Window.partitionBy(group).orderBy("tenure").rangeBetween(Window.unboundedPreceding, 0)
    looked_up = steps.unionByName(curve).withColumn(
        "survival", F.coalesce(F.last("survival", ignorenulls=True).over(up_to), F.lit(1.0))).where("ahead IS NOT NULL")
    at = lambda step: F.max(F.when(F.col("ahead") == step, F.col("survival")))
    outlook = looked_up.groupBy(F.col(group).alias("_group"), "start").agg(
        (at(months) / at(0)).alias("stay_probability"),
        (F.sum(F.when(F.col("ahead") > 0, F.col("survival"))) / at(0)).alias("months_expected"))
    same = current[group].eqNullSafe(outlook["_group"]) & (current["tenure"] == outlook["start"])
    return current.join(outlook, same).select(
        "customer_id", group, "tenure", "monthly_charges", "stay_probability",
        (F.col("monthly_charges").cast("double") * F.col("months_expected")).alias("expected_revenue"))
