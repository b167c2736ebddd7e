"""Gold models published by name: described tables and a headline view that outlast the run.

The tables are Parquet folders registered in the catalog. Their files are replaced
underneath, so a dashboard keeps its table while a new version is written. The
headline view is a query over the stored staging folder and computes on every read.
With a persistent catalog (``spark.sql.catalogImplementation=hive``) all of them are
there for later applications.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.plans import gold
from churnlake.sources.tables import publish_sql_view, register_table, replace_parquet

DATABASE = "gold"
SUMMARY_VIEW = "executive_summary"
DESCRIPTIONS = {
    "churn_summary": "Aggregated churn metrics by customer lifecycle segment",
    "revenue_analysis": "Revenue breakdown by contract type and payment method with churn impact",
    "service_churn_correlation": "Churn rates by service bundle combinations",
    "executive_summary": "High-level KPIs for executive dashboard",
}
COLUMN_DESCRIPTIONS = {
    "churn_summary": {
        "customer_segment": "New (0-12 months), Growing (12-36 months), Loyal (36+ months)",
        "churn_rate_percent": "Percentage of customers who churned in this segment",
    },
    "revenue_analysis": {
        "at_risk_monthly_revenue": "Monthly revenue from customers who have churned",
        "lost_lifetime_revenue": "Total lifetime value lost to churn",
    },
    "service_churn_correlation": {
        "churn_rate_percent": "Churn rate for this specific service combination",
    },
}
CUSTOMERS = {"churn_summary": "total_customers", "revenue_analysis": "customer_count",
             "service_churn_correlation": "customer_count", "executive_summary": "total_customers"}
#: The headline figures as a query, since a stored view holds text. An empty table gives 0 customers and NULL for the rest.
SUMMARY_QUERY = """
SELECT n AS total_customers,
       churned AS total_churned,
       CAST(round(CAST(100 * churned AS DECIMAL(20, 0)) / nullif(n, 0), 2) AS DECIMAL(5, 2)) AS overall_churn_rate,
       CAST(revenue AS DECIMAL(20, 2)) AS total_monthly_revenue,
       CAST(at_risk AS DECIMAL(20, 2)) AS at_risk_revenue,
       CAST(round(CAST(revenue AS DECIMAL(20, 2)) / nullif(charged, 0), 2) AS DECIMAL(12, 2)) AS avg_revenue_per_customer,
       CAST(round(CAST(months AS DECIMAL(20, 0)) / nullif(with_tenure, 0), 1) AS DECIMAL(10, 1)) AS avg_customer_tenure,
       current_timestamp() AS report_timestamp
FROM (SELECT count(*) AS n, sum(CASE WHEN churned THEN 1L ELSE 0L END) AS churned,
             sum(monthly_charges) AS revenue, count(monthly_charges) AS charged,
             sum(CASE WHEN churned THEN monthly_charges ELSE 0 END) AS at_risk,
             sum(tenure) AS months, count(tenure) AS with_tenure
      FROM parquet.`{staging}`)
"""


def publish_gold(spark: SparkSession, staging_path: str, folder: str, database: str = DATABASE, run_ts=None) -> list[str]:
    """Build the gold tables from the staging table stored at ``staging_path`` and publish them with the headline view.

    Table files go to subfolders of ``folder``. Publishing again replaces every
    object and keeps its descriptions. Returns the names of the published objects.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    staging = spark.read.parquet(staging_path)
    models = {
        "churn_summary": gold.churn_summary(staging, run_ts),
        "revenue_analysis": gold.revenue_analysis(staging, run_ts),
        "service_churn_correlation": gold.service_churn_correlation(staging),
    }
    for name, model in models.items():
        path = f"{folder.rstrip('/')}/{name}"
        replace_parquet(gold.order_model(model, name), path)
        register_table(spark, f"`{database}`.`{name}`", path, DESCRIPTIONS[name], COLUMN_DESCRIPTIONS[name])
    publish_sql_view(spark, f"`{database}`.`{SUMMARY_VIEW}`", SUMMARY_QUERY.format(staging=staging_path),
                     DESCRIPTIONS[SUMMARY_VIEW])
    return [*models, SUMMARY_VIEW]


def read_gold(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """A published object by name; the tables come in their presentation order."""
    df = spark.table(f"`{database}`.`{name}`")
    return gold.order_model(df, name) if name in gold.GOLD_ORDER else df


def published_objects(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """One row per published object: its kind, the customers it counts and its description, as the catalog has them."""
    def described(name: str) -> DataFrame:
        entry = spark.catalog.getTable(f"`{database}`.`{name}`")
        kind = "view" if entry.tableType == "VIEW" else "table"
        total = F.coalesce(F.sum(CUSTOMERS[name]), F.lit(0)).cast("bigint")
        return spark.table(f"`{database}`.`{name}`").agg(total.alias("customers")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "customers", F.lit(entry.description).alias("description"))
    return reduce(DataFrame.unionAll, map(described, DESCRIPTIONS))
