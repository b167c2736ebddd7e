"""The full refresh job: delivered CSV files -> bronze -> staging -> gold and reports.

One Spark application runs every layer in order and stops at the first failure.
Each layer is written once and the next layer reads the written copy, which
cuts the lineage between layers: a lost executor recomputes from the last
written table, never from the CSV files.

Layout under ``warehouse``::

    bronze/                      landed extract (Parquet)
    silver/                      staging table
    gold/<model>/                churn_summary, revenue_analysis, service_churn_correlation,
                                 published by name beside the view executive_summary
    withdrawn/                   files taken back, which staging builds leave out
    reports/<name>/              manifest, bronze_profile, silver_validation, gold_report, insights_report
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.quality import profile_table, require_columns
from churnlake.plans import gold
from churnlake.plans.catalog import DATABASE, SUMMARY_VIEW, publish_gold, read_gold
from churnlake.plans.insights import gold_report, insights_report
from churnlake.plans.silver import build_silver, check_constraints, enforce_constraints, silver_validation
from churnlake.plans.withdrawal import valid_rows
from churnlake.sources import files as fsu
from churnlake.sources.landing import land_bronze, source_manifest
from churnlake.sources.reports import write_report
from churnlake.sources.tables import swap_in


class LayerCheckFailed(RuntimeError):
    """The cross-layer check did not pass."""


def validate_layers(bronze: DataFrame, silver: DataFrame, g4: DataFrame | None = None) -> DataFrame:
    """One row cross-checking the layers: bronze rows, silver rows and churned, the headline
    row's customers and churned, and ``passed``."""
    g4 = gold.executive_summary(silver) if g4 is None else g4
    b = bronze.agg(F.count(F.lit(1)).cast("bigint").alias("bronze_rows"))
    s = silver.agg(F.count(F.lit(1)).cast("bigint").alias("silver_rows"),
                   F.count_if(F.col("churned")).cast("bigint").alias("silver_churned"))
    g = g4.select(F.col("total_customers").alias("gold_total_customers"),
                  F.col("total_churned").alias("gold_total_churned"))
    out = b.crossJoin(s).crossJoin(g)
    passed = (F.col("silver_rows") == F.col("gold_total_customers")) \
        & F.col("silver_churned").eqNullSafe(F.coalesce("gold_total_churned", F.lit(0))) \
        & (F.col("silver_rows") > 0) & (F.col("silver_rows") <= F.col("bronze_rows"))
    return out.select("bronze_rows", "silver_rows", "silver_churned", "gold_total_customers",
                      "gold_total_churned", F.coalesce(passed, F.lit(False)).alias("passed"))


def assert_layers(check: DataFrame) -> dict:
    row = check.first().asDict()
    if not row["passed"]:
        raise LayerCheckFailed(f"layer check failed: {row}")
    return row


@dataclass
class RefreshResult:
    warehouse: str
    counts: dict[str, tuple[str, int]]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, kind, int(n)) for name, (kind, n) in self.counts.items()]
        return spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")


def build_and_check_silver(spark: SparkSession, bronze: DataFrame, silver_path: str, run_ts=None,
                           strict: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    """Write the staging build to a side folder, check its rules, then publish it.

    The rules run on the written copy, so the build is computed once; a strict
    violation removes the side copy and leaves the previous staging table as it was.
    """
    built = build_silver(require_columns(bronze), run_ts)
    side = silver_path.rstrip("/") + ".candidate"
    built.write.mode("overwrite").parquet(side)
    candidate = spark.read.parquet(side)
    try:
        enforce_constraints(check_constraints(candidate), strict)
    except Exception:
        fsu.delete_own(spark, side)
        raise
    return swap_in(spark, side, silver_path)


def refresh_layers(spark: SparkSession, landing_dir: str, warehouse: str, run_ts=None,
                   strict: frozenset[str] | set[str] = frozenset(), database: str = DATABASE) -> RefreshResult:
    """Rebuild every layer from the delivered files; a rerun replaces every layer.

    The gold models are published in the catalog database ``database``.
    """
    def p(*parts: str) -> str:
        return os.path.join(warehouse, *parts)

    counts: dict[str, tuple[str, int]] = {}

    bronze = land_bronze(spark, landing_dir, p("bronze"))
    write_report(source_manifest(spark, landing_dir, bronze, run_ts=run_ts), p("reports", "manifest"))
    profile = write_report(profile_table(bronze, run_ts=run_ts), p("reports", "bronze_profile"))
    counts["bronze"] = ("table", profile.first()["row_count"])

    silver = build_and_check_silver(spark, valid_rows(bronze, p("withdrawn")), p("silver"), run_ts, strict)
    validation = write_report(silver_validation(silver), p("reports", "silver_validation"))
    counts["silver"] = ("table", validation.first()["total_records"])

    names = publish_gold(spark, p("silver"), p("gold"), database, run_ts)
    models = {name: read_gold(spark, name, database) for name in names}
    for name, model in models.items():
        counts[name] = ("view" if name == SUMMARY_VIEW else "table", model.count())

    assert_layers(validate_layers(bronze, silver, models[SUMMARY_VIEW]))

    counts["bronze_profile"] = ("report", 1)
    counts["silver_validation"] = ("report", 1)
    report = write_report(gold_report(models), p("reports", "gold_report"))
    counts["gold_report"] = ("report", report.count())
    insights = write_report(insights_report(models["churn_summary"], models["revenue_analysis"],
                                            models[SUMMARY_VIEW]), p("reports", "insights_report"))
    counts["insights_report"] = ("report", insights.count())
    return RefreshResult(warehouse, counts)


def main(argv: list[str] | None = None) -> int:
    """``python -m churnlake.plans.refresh LANDING_DIR WAREHOUSE``; exit code 1 on failure."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m churnlake.plans.refresh LANDING_DIR WAREHOUSE", file=sys.stderr)
        return 2
    from churnlake.session import get_session
    spark = get_session("churnlake-refresh")
    try:
        result = refresh_layers(spark, args[0], args[1])
    except Exception as exc:
        print(f"refresh failed: {exc}", file=sys.stderr)
        return 1
    for name, (kind, n) in result.counts.items():
        print(f"{name}\t{kind}\t{n}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
