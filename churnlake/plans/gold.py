"""Gold models over the staging table, and further churn and revenue analyses.

Every model reads one table and groups it on low-cardinality keys, so each is a
pruned Parquet scan, a partial aggregate per task, one small exchange and a
final aggregate. Sums are exact decimals; rates and means are rounded once at
the end (see :mod:`churnlake.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.rounding import percent, scaled_ratio
from churnlake.functions.timing import run_instant
from churnlake.operators.measures import (
    aggregate, conditional_sum, label_counts, mean_of, min_support, sum_and_count,
)

def _run_ts(run_ts):
    return run_instant(run_ts)


def churn_summary(silver: DataFrame, run_ts=None) -> DataFrame:
    """Per customer_segment: counts, churn rate, mean charges and tenure, monthly revenue."""
    g = aggregate(silver, ["customer_segment"], [
        *label_counts("churned", "total_customers", "churned_customers", "retained_customers"),
        *sum_and_count("monthly_charges"), *sum_and_count("total_charges"),
        *sum_and_count("tenure"),
    ])
    return g.select(
        "customer_segment",
        F.col("total_customers").cast("bigint"),
        F.coalesce("churned_customers", F.lit(0)).cast("bigint").alias("churned_customers"),
        F.coalesce("retained_customers", F.lit(0)).cast("bigint").alias("retained_customers"),
        percent("churned_customers", "total_customers").alias("churn_rate_percent"),
        mean_of("monthly_charges", 2, 2, 12, "avg_monthly_charges"),
        mean_of("total_charges", 2, 2, 14, "avg_total_charges"),
        mean_of("tenure", 0, 1, 10, "avg_tenure_months"),
        F.col("_monthly_charges_sum").cast("decimal(20,2)").alias("total_monthly_revenue"),
        _run_ts(run_ts).alias("calculated_at"),
    )


def revenue_analysis(silver: DataFrame, run_ts=None) -> DataFrame:
    """Per (contract_type, payment_method): customers, churn, monthly and lifetime revenue,
    and the revenue of churned customers ('at risk' monthly, 'lost' lifetime)."""
    g = aggregate(silver, ["contract_type", "payment_method"], [
        *label_counts("churned", "customer_count", "churned_count", None),
        *sum_and_count("monthly_charges"),
        F.sum("total_charges").alias("_total_sum"),
        conditional_sum("churned", "monthly_charges", "_at_risk"),
        conditional_sum("churned", "total_charges", "_lost"),
    ])
    return g.select(
        "contract_type", "payment_method",
        F.col("customer_count").cast("bigint"),
        F.col("churned_count").cast("bigint"),
        percent("churned_count", "customer_count").alias("churn_rate_percent"),
        F.col("_monthly_charges_sum").cast("decimal(20,2)").alias("total_monthly_revenue"),
        mean_of("monthly_charges", 2, 2, 12, "avg_revenue_per_customer"),
        F.col("_total_sum").cast("decimal(22,2)").alias("total_lifetime_revenue"),
        F.col("_at_risk").cast("decimal(20,2)").alias("at_risk_monthly_revenue"),
        F.col("_lost").cast("decimal(22,2)").alias("lost_lifetime_revenue"),
        _run_ts(run_ts).alias("calculated_at"),
    )


SERVICE_KEYS = ("internet_service", "online_security", "tech_support")


def service_churn_correlation(silver: DataFrame, min_customers: int = 10) -> DataFrame:
    """Churn per (internet_service, online_security, tech_support) bundle with at least
    ``min_customers`` rows; rows without internet_service are left out."""
    g = aggregate(silver, list(SERVICE_KEYS), [
        *label_counts("churned", "customer_count", "churned_count", None),
        *sum_and_count("monthly_charges"), *sum_and_count("tenure"),
    ], where=F.col("internet_service").isNotNull())
    g = min_support(g, "customer_count", min_customers)
    return g.select(
        *SERVICE_KEYS,
        F.col("customer_count").cast("bigint"),
        F.col("churned_count").cast("bigint"),
        percent("churned_count", "customer_count").alias("churn_rate_percent"),
        mean_of("monthly_charges", 2, 2, 12, "avg_monthly_charges"),
        mean_of("tenure", 0, 1, 10, "avg_tenure_months"),
    )


def executive_summary(silver: DataFrame, run_ts=None) -> DataFrame:
    """One headline row; an empty table gives total_customers 0 and NULL measures."""
    g = aggregate(silver, [], [
        *label_counts("churned", "total_customers", "total_churned", None),
        *sum_and_count("monthly_charges"), *sum_and_count("tenure"),
        conditional_sum("churned", "monthly_charges", "_at_risk"),
    ])
    return g.select(
        F.col("total_customers").cast("bigint"),
        F.col("total_churned").cast("bigint"),
        percent("total_churned", "total_customers").alias("overall_churn_rate"),
        F.col("_monthly_charges_sum").cast("decimal(20,2)").alias("total_monthly_revenue"),
        F.col("_at_risk").cast("decimal(20,2)").alias("at_risk_revenue"),
        mean_of("monthly_charges", 2, 2, 12, "avg_revenue_per_customer"),
        mean_of("tenure", 0, 1, 10, "avg_customer_tenure"),
        _run_ts(run_ts).alias("report_timestamp"),
    )


GOLD_ORDER = {
    "churn_summary": ("customer_segment", "asc"),
    "revenue_analysis": ("total_monthly_revenue", "desc"),
    "service_churn_correlation": ("churn_rate_percent", "desc"),
}


def order_model(df: DataFrame, name: str) -> DataFrame:
    """Presentation order of a gold model (PostgreSQL null order: last ascending,
    first descending), for reading back."""
    col, direction = GOLD_ORDER[name]
    c = F.col(col)
    return df.orderBy(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_first())


def _ranked_top(df: DataFrame, order, k: int, keep) -> DataFrame:
    # Sort + limit plans as TakeOrderedAndProject (top-k per task, then merge); the
    # rank window then runs over at most k rows.
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keep)


def top_revenue_segments(g2: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` contract x payment cells by monthly revenue; ties by the keys ascending."""
    order = [F.col("total_monthly_revenue").desc_nulls_last(),
             F.col("contract_type").asc_nulls_last(), F.col("payment_method").asc_nulls_last()]
    keep = [c for c in g2.columns if c != "calculated_at"]
    return _ranked_top(g2, order, k, keep)


def top_churn_services(g3: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` service bundles by rounded churn rate; ties by the keys ascending."""
    order = [F.col("churn_rate_percent").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in SERVICE_KEYS]]
    return _ranked_top(g3, order, k, g3.columns)


def preview(df: DataFrame, order_by, n: int = 3) -> DataFrame:
    """First ``n`` rows of a table in the given order."""
    return df.orderBy(*order_by).limit(n)


# --- Further churn analyses over the staging table ---------------------------------

ATTRIBUTES = (
    "gender", "senior_citizen", "partner", "dependents", "phone_service", "multiple_lines",
    "internet_service", "online_security", "online_backup", "device_protection", "tech_support",
    "streaming_tv", "streaming_movies", "contract_type", "paperless_billing", "payment_method",
    "customer_segment",
)


def churn_by_attribute(silver: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """Churn rate and monthly revenue for every value of every attribute.

    The table is unpivoted to (attribute, value) inside each task and aggregated
    partially before the exchange, so the shuffle carries one row per
    (attribute, value) per task.
    """
    long = silver.select(
        F.col("churned"), F.col("monthly_charges"),
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
            for a in attributes
        ])).alias("_kv"),
    ).select("_kv.attribute", "_kv.value", "churned", "monthly_charges")
    g = aggregate(long, ["attribute", "value"], [
        *label_counts("churned", "customers", "churned", None),
        F.sum("monthly_charges").alias("_rev"),
    ])
    return g.select(
        "attribute", "value", F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        percent("churned", "customers").alias("churn_rate_percent"),
        F.col("_rev").cast("decimal(20,2)").alias("total_monthly_revenue"),
    )


def churn_by_tenure_month(silver: DataFrame) -> DataFrame:
    """Customers, churned, retained and churn rate per tenure value."""
    g = aggregate(silver, ["tenure"], label_counts("churned", "customers", "churned", "retained"))
    return g.select(
        "tenure", F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        F.col("retained").cast("bigint"), percent("churned", "customers").alias("churn_rate_percent"),
    )


def retention_curve(silver: DataFrame) -> DataFrame:
    """Kaplan-Meier style survival by tenure month, treating current customers as censored.

    Rows are aggregated per tenure first; the running sums and product then run
    over one row per distinct tenure value.
    """
    per_t = aggregate(silver, ["tenure"], [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("churned")).alias("left_count"),
        F.count_if(~F.col("churned")).alias("still_subscribed"),
    ], where=F.col("churned").isNotNull() & F.col("tenure").isNotNull() & (F.col("tenure") >= 0))
    # The frame below spans one row per distinct tenure value (a month count).
    down = Window.orderBy(F.col("tenure").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.orderBy(F.col("tenure").asc()).rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_t.withColumn("at_risk", F.sum("n").over(down))
    factor = F.lit(1.0) - F.col("left_count").cast("double") / F.col("at_risk").cast("double")
    factors = F.collect_list(factor).over(up)
    survival = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    return with_risk.select(
        F.col("tenure").cast("int"), F.col("at_risk").cast("bigint"),
        F.col("left_count").cast("bigint"), F.col("still_subscribed").cast("bigint"),
        survival.alias("survival"),
    )


def churn_by_contract_and_segment(silver: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge per (contract_type, customer_segment)."""
    g = aggregate(silver, ["contract_type", "customer_segment"], [
        *label_counts("churned", "customers", "churned", None), *sum_and_count("monthly_charges"),
    ])
    return g.select(
        "contract_type", "customer_segment", F.col("customers").cast("bigint"),
        F.col("churned").cast("bigint"), percent("churned", "customers").alias("churn_rate_percent"),
        mean_of("monthly_charges", 2, 2, 12, "avg_monthly_charges"),
    )


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Cells per (contract, payment), contract subtotals and a grand total in one result.

    ``rollup`` expands each row to its three levels inside the task before the
    partial aggregate; ``grouping_id`` tells a subtotal from a NULL key in the data.
    """
    g = silver.rollup("contract_type", "payment_method").agg(
        F.grouping_id().alias("_gid"),
        *label_counts("churned", "customers", "churned", None),
        F.sum("monthly_charges").alias("_rev"),
        conditional_sum("churned", "monthly_charges", "_at_risk"),
    )
    level = F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "contract").otherwise("total")
    rows = g.select(
        level.alias("level"), "contract_type", "payment_method",
        F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        F.col("_rev").cast("decimal(20,2)").alias("total_monthly_revenue"),
        F.col("_at_risk").cast("decimal(20,2)").alias("at_risk_monthly_revenue"),
    )
    # An empty table has a grand total too.
    nothing = silver.limit(1).agg(F.count(F.lit(1)).alias("n")).where("n = 0").selectExpr(
        "'total'", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)", "0L", "0L", "CAST(NULL AS DECIMAL(20,2))", "CAST(0 AS DECIMAL(20,2))")
    return rows.union(nothing)


def top_lost_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per contract_type, the ``k`` churned customers with the highest monthly charge.

    ``row_number() <= k`` is planned with a WindowGroupLimit before the shuffle,
    so each task sends at most ``k`` rows per contract type.
    """
    w = Window.partitionBy("contract_type").orderBy(
        F.col("monthly_charges").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
    lost = silver.where(F.col("churned") & F.col("monthly_charges").isNotNull())
    ranked = lost.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("contract_type", F.col("rank").cast("int"), "customer_id",
                         "monthly_charges", "total_charges", "tenure")


OPTIONAL_SERVICES = ("online_security", "online_backup", "device_protection", "tech_support",
                     "streaming_tv", "streaming_movies")


def churn_by_service_count(silver: DataFrame, services=OPTIONAL_SERVICES) -> DataFrame:
    """Churn and revenue by how many optional services (text 'Yes') a customer takes."""
    taken = sum((F.when(F.col(c) == "Yes", 1).otherwise(0) for c in services), F.lit(0))
    g = aggregate(silver.withColumn("service_count", taken.cast("int")), ["service_count"], [
        *label_counts("churned", "customers", "churned", None), *sum_and_count("monthly_charges"),
    ])
    return g.select(
        "service_count", F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        percent("churned", "customers").alias("churn_rate_percent"),
        F.col("_monthly_charges_sum").cast("decimal(20,2)").alias("total_monthly_revenue"),
        mean_of("monthly_charges", 2, 2, 12, "avg_monthly_charges"),
    )


def charge_consistency(silver: DataFrame, tolerance_percent: int = 25) -> DataFrame:
    """Customers whose total charges stray from monthly charge x tenure by more than
    ``tolerance_percent`` percent of that product (tenure and charge above 0)."""
    expected = (F.col("monthly_charges") * F.col("tenure")).cast("decimal(20,2)")
    gap = F.col("total_charges") - expected
    rows = silver.where((F.col("tenure") > 0) & (F.col("monthly_charges") > 0))
    flagged = rows.where(F.abs(gap) * 100 > expected * tolerance_percent)
    return flagged.select(
        "customer_id", "tenure", "monthly_charges", "total_charges",
        expected.alias("expected_total"),
        scaled_ratio(gap * 100, expected * 100, 2, multiplier=100, precision=12).alias("deviation_percent"),
    )
