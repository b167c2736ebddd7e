"""Business insights and the gold report, built from the gold models as rows.

All inputs here are gold models (a handful of rows each), so these plans are
cheap; they still run as Spark plans over the models, so the same code works
whether the models come from storage or straight from the staging table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.rounding import half_up_quotient
from churnlake.operators.quality import table_counts as _table_counts
from churnlake.plans import gold

GOLD_MODELS = ("churn_summary", "revenue_analysis", "service_churn_correlation", "executive_summary")


def gold_models(silver: DataFrame, run_ts=None) -> dict[str, DataFrame]:
    """The four gold models over one staging table."""
    return {
        "churn_summary": gold.churn_summary(silver, run_ts),
        "revenue_analysis": gold.revenue_analysis(silver, run_ts),
        "service_churn_correlation": gold.service_churn_correlation(silver),
        "executive_summary": gold.executive_summary(silver, run_ts),
    }


def revenue_risk(g4: DataFrame) -> DataFrame:
    """Churned customers' share of monthly revenue (1 place) and its yearly amount.

    Uses the rounded headline values; the share is NULL when revenue is 0 or NULL.
    """
    at_risk_cents = (F.col("at_risk_revenue") * 100).cast("decimal(38,0)")
    total_cents = (F.col("total_monthly_revenue") * 100).cast("decimal(38,0)")
    tenths = half_up_quotient(at_risk_cents * 1000, total_cents)
    return g4.select(
        (tenths.cast("decimal(38,1)") / 10).cast("decimal(5,1)").alias("at_risk_percent"),
        (F.col("at_risk_revenue") * 12).cast("decimal(22,2)").alias("annual_impact"),
    )


def highest_churn_segment(g1: DataFrame) -> DataFrame:
    """The segment with the highest rounded churn rate; ties to the smallest name, NULL last."""
    return (g1.orderBy(F.col("churn_rate_percent").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
            .limit(1).select("customer_segment", "churn_rate_percent"))


def highest_value_segment(g2: DataFrame) -> DataFrame:
    """The contract x payment cell with the highest monthly revenue; ties by keys ascending."""
    return (g2.orderBy(F.col("total_monthly_revenue").desc_nulls_last(),
                       F.col("contract_type").asc_nulls_last(), F.col("payment_method").asc_nulls_last())
            .limit(1).select("contract_type", "payment_method", "total_monthly_revenue"))


def _metrics(df: DataFrame, section: str, subject, metrics) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"),
                 (F.lit(subject) if isinstance(subject, str) else subject).cast("string").alias("subject"),
                 F.lit(m).alias("metric"),
                 F.col(m).cast("decimal(22,2)").alias("value"))
        for m in metrics
    ])).alias("_m")).select("_m.*")


def insights_report(g1: DataFrame, g2: DataFrame, g4: DataFrame) -> DataFrame:
    """Insights as (section, subject, metric, value) rows: overall health, per-segment
    performance, revenue risk and recommended focus areas."""
    health = _metrics(g4, "overall_health", "all", [
        "total_customers", "total_churned", "overall_churn_rate", "total_monthly_revenue", "at_risk_revenue"])
    segments = _metrics(g1, "segment_performance", F.col("customer_segment"), [
        "total_customers", "churn_rate_percent", "total_monthly_revenue"])
    risk = _metrics(revenue_risk(g4), "revenue_risk", "all", ["at_risk_percent", "annual_impact"])
    churn_focus = highest_churn_segment(g1).select(
        F.lit("recommended_actions").alias("section"), F.col("customer_segment").alias("subject"),
        F.lit("highest_churn_rate").alias("metric"), F.col("churn_rate_percent").cast("decimal(22,2)").alias("value"))
    value_focus = highest_value_segment(g2).select(
        F.lit("recommended_actions").alias("section"), F.col("contract_type").alias("subject"),
        F.lit("highest_value_revenue").alias("metric"),
        F.col("total_monthly_revenue").cast("decimal(22,2)").alias("value"))
    return health.unionByName(segments).unionByName(risk).unionByName(churn_focus).unionByName(value_focus)


def table_counts(models: dict[str, DataFrame]) -> DataFrame:
    """Row count of each gold model (table_name, row_count)."""
    return _table_counts({name: models[name] for name in GOLD_MODELS})


def _ordered_rows(df: DataFrame, order, alias: str, drop=()) -> DataFrame:
    cols = [c for c in df.columns if c not in drop]
    # sort_array on (order key, row) structs keeps the order inside one array value.
    keyed = df.select(F.struct(*order, F.struct(*cols).alias("row")).alias("_k"))
    return keyed.agg(F.transform(F.sort_array(F.collect_list("_k")), lambda k: k["row"]).alias(alias))


def gold_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row: churn_summary, revenue_analysis_top10 and service_churn_top10 (ordered
    arrays), executive_summary (a struct) and table_counts (name -> rows)."""
    g1 = models["churn_summary"]
    cs = _ordered_rows(g1, [F.col("customer_segment").isNull().alias("n"), F.col("customer_segment").alias("s")],
                       "churn_summary")
    top2 = gold.top_revenue_segments(models["revenue_analysis"])
    r10 = _ordered_rows(top2, [F.col("rank").alias("r")], "revenue_analysis_top10")
    top3 = gold.top_churn_services(models["service_churn_correlation"])
    s10 = _ordered_rows(top3, [F.col("rank").alias("r")], "service_churn_top10")
    g4 = models["executive_summary"].select(F.struct(*models["executive_summary"].columns).alias("executive_summary"))
    counts = table_counts(models).agg(F.map_from_entries(F.collect_list(F.struct("table_name", "row_count")))
                                      .alias("table_counts"))
    return cs.crossJoin(r10).crossJoin(s10).crossJoin(g4).crossJoin(counts)
