"""Ready-made jobs over a folder of subscriber tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``subscriber_extract`` (raw delivered rows with their file and
line), ``subscriber_staging`` (the staging table of the previous run) and
``subscriber_changes`` (the change feed), and returns the job's result as a
DataFrame. Jobs that keep state write it under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import approx, changes as ch, compare, movements, prices, quality
from churnlake.plans import (
    catalog, clusters, erasure, features, gold, insights, outlook, propensity, services, silver, star, withdrawal,
)
from churnlake.plans import refresh
from churnlake.schema import SILVER_FIELDS, SOURCE_FILE
from churnlake.session import ensure_checkpoint_dir
from churnlake.sources.landing import append_history, read_history
from churnlake.sources.tables import PART_COLUMN, database, replace_parquet, scan_table, write_database

EXTRACT = "subscriber_extract"
STAGING = "subscriber_staging"
CHANGES = "subscriber_changes"
AS_OF = "2026-04-01 00:00:00"
# Time that results record as their run time; None is the current time.
RUN_TS = None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _extract(spark, d):
    return read_table(spark, d, EXTRACT)


def _staging(spark, d):
    return read_table(spark, d, STAGING)


def _changes(spark, d):
    return read_table(spark, d, CHANGES)


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex}")


# --- Gold models and reports over the staging table --------------------------------

def churn_summary(spark, tables_dir):
    return gold.churn_summary(_staging(spark, tables_dir), RUN_TS)


def revenue_analysis(spark, tables_dir):
    return gold.revenue_analysis(_staging(spark, tables_dir), RUN_TS)


def service_churn_correlation(spark, tables_dir):
    return gold.service_churn_correlation(_staging(spark, tables_dir))


def executive_summary(spark, tables_dir):
    return gold.executive_summary(_staging(spark, tables_dir), RUN_TS)


def top_revenue_segments(spark, tables_dir):
    return gold.top_revenue_segments(gold.revenue_analysis(_staging(spark, tables_dir), RUN_TS))


def top_churn_services(spark, tables_dir):
    return gold.top_churn_services(gold.service_churn_correlation(_staging(spark, tables_dir)))


def table_counts(spark, tables_dir):
    return insights.table_counts(insights.gold_models(_staging(spark, tables_dir), RUN_TS))


def revenue_risk(spark, tables_dir):
    return insights.revenue_risk(gold.executive_summary(_staging(spark, tables_dir), RUN_TS))


def highest_churn_segment(spark, tables_dir):
    return insights.highest_churn_segment(gold.churn_summary(_staging(spark, tables_dir), RUN_TS))


def highest_value_segment(spark, tables_dir):
    return insights.highest_value_segment(gold.revenue_analysis(_staging(spark, tables_dir), RUN_TS))


def insights_report(spark, tables_dir):
    s = _staging(spark, tables_dir)
    return insights.insights_report(gold.churn_summary(s, RUN_TS), gold.revenue_analysis(s, RUN_TS),
                                    gold.executive_summary(s, RUN_TS))


def silver_validation(spark, tables_dir):
    return silver.silver_validation(_staging(spark, tables_dir))


def silver_preview(spark, tables_dir):
    return silver.silver_preview(_staging(spark, tables_dir))


def churn_by_attribute(spark, tables_dir):
    return gold.churn_by_attribute(_staging(spark, tables_dir))


def churn_by_tenure_month(spark, tables_dir):
    return gold.churn_by_tenure_month(_staging(spark, tables_dir))


def retention_curve(spark, tables_dir):
    return gold.retention_curve(_staging(spark, tables_dir))


def churn_by_contract_and_segment(spark, tables_dir):
    return gold.churn_by_contract_and_segment(_staging(spark, tables_dir))


def revenue_rollup(spark, tables_dir):
    return gold.revenue_rollup(_staging(spark, tables_dir))


def top_lost_customers(spark, tables_dir):
    return gold.top_lost_customers(_staging(spark, tables_dir))


def churn_by_service_count(spark, tables_dir):
    return gold.churn_by_service_count(_staging(spark, tables_dir))


def charge_consistency(spark, tables_dir):
    return gold.charge_consistency(_staging(spark, tables_dir))


def service_effect_on_churn(spark, tables_dir):
    return services.service_effect_on_churn(_staging(spark, tables_dir))


def next_service_offer(spark, tables_dir):
    return services.next_service_offer(_staging(spark, tables_dir))


def customer_kmeans_segments(spark, tables_dir):
    return clusters.customer_clusters(_staging(spark, tables_dir))


def approx_charge_quantiles(spark, tables_dir):
    return approx.approx_quantiles(_staging(spark, tables_dir), ["contract_type"], "monthly_charges")


def sampled_churn_summary(spark, tables_dir):
    return approx.sampled_churn_summary(_staging(spark, tables_dir))


def stratified_sample(spark, tables_dir):
    return approx.stratified_sample(_staging(spark, tables_dir))


# --- Staging build and checks over the raw extract ----------------------------------

def build_silver(spark, tables_dir):
    return silver.build_silver(_extract(spark, tables_dir), RUN_TS)


def transform_audit(spark, tables_dir):
    return silver.transform_audit(_extract(spark, tables_dir))


def check_constraints(spark, tables_dir):
    return silver.check_constraints(silver.build_silver(_extract(spark, tables_dir), RUN_TS))


def validate_layers(spark, tables_dir):
    bronze = _extract(spark, tables_dir)
    staged = silver.build_silver(bronze, RUN_TS)
    return refresh.validate_layers(bronze, staged, gold.executive_summary(staged, RUN_TS))


def bronze_profile(spark, tables_dir):
    return quality.profile_table(_extract(spark, tables_dir), run_ts=RUN_TS)


def raw_null_counts(spark, tables_dir):
    return quality.null_counts(_extract(spark, tables_dir))


def check_required_columns(spark, tables_dir):
    return quality.check_required_columns(spark, _extract(spark, tables_dir))


def raw_category_counts(spark, tables_dir):
    return quality.raw_category_counts(_extract(spark, tables_dir))


def domain_violations(spark, tables_dir):
    return quality.domain_violations(_extract(spark, tables_dir))


def quarantine_bad_rows(spark, tables_dir):
    return quality.quarantine_cells(_extract(spark, tables_dir))


def key_format_violations(spark, tables_dir):
    return quality.key_format_violations(_extract(spark, tables_dir))


def duplicate_key_report(spark, tables_dir):
    return quality.duplicate_key_report(_extract(spark, tables_dir))


def approx_unique_customers(spark, tables_dir):
    return approx.approx_unique_customers(_extract(spark, tables_dir))


def approx_distinct_per_column(spark, tables_dir):
    return approx.approx_distinct_per_column(_extract(spark, tables_dir))


def frequent_customer_ids(spark, tables_dir):
    return approx.frequent_keys(_extract(spark, tables_dir))


def bronze_history_append(spark, tables_dir):
    """Land the whole extract into an empty dated history twice; the history keeps one copy."""
    path = _scratch(spark, "bronze_history")
    extract = _extract(spark, tables_dir)
    append_history(extract, path)
    append_history(extract, path)
    return read_history(spark, path)


def silver_database_export(spark, tables_dir, jdbc: dict | None = None):
    """Replace a database table with the staging build twice and read it back in parallel.

    ``jdbc`` comes from :func:`~churnlake.sources.tables.database`. Without it the
    database is an in-memory Derby database inside this Spark process (a local
    stand-in for a real relational database).
    """
    jdbc = jdbc or database(f"jdbc:derby:memory:churnlake_{uuid.uuid4().hex};create=true",
                            "org.apache.derby.jdbc.EmbeddedDriver")
    extract = _extract(spark, tables_dir)
    for _ in range(2):
        write_database(silver.build_silver(extract, RUN_TS), "CUSTOMERS_STAGING", jdbc, key="customer_id")
    back = scan_table(spark, "CUSTOMERS_STAGING", jdbc, part_column=PART_COLUMN)
    return back.select(*[F.col(n.upper()).cast(t).alias(n) for n, t, _ in SILVER_FIELDS])


def publish_gold_catalog(spark, tables_dir):
    """Publish gold from the staging table, then replace that table with a fresh build.

    Read back by name afterwards, the tables still count the old rows and the view the new ones.
    """
    folder, name = _scratch(spark, "gold_catalog"), f"gold_{uuid.uuid4().hex}"
    stored = f"{folder}/silver"
    replace_parquet(_staging(spark, tables_dir), stored)
    catalog.publish_gold(spark, stored, f"{folder}/gold", name, RUN_TS)
    replace_parquet(silver.build_silver(_extract(spark, tables_dir), RUN_TS), stored)
    return catalog.published_objects(spark, name)


# --- The change feed ---------------------------------------------------------------

def dedup_change_feed(spark, tables_dir):
    return ch.dedup_change_feed(_changes(spark, tables_dir))


def merge_changes_into_silver(spark, tables_dir):
    return ch.merge_changes_into_silver(_staging(spark, tables_dir), _changes(spark, tables_dir), RUN_TS)


def subscriber_state_as_of(spark, tables_dir, as_of: str = AS_OF):
    return ch.subscriber_state_as_of(_staging(spark, tables_dir), _changes(spark, tables_dir), as_of)


def subscriber_history(spark, tables_dir):
    return ch.subscriber_history(_staging(spark, tables_dir), _changes(spark, tables_dir))


def contract_transitions(spark, tables_dir):
    return ch.contract_transitions(_staging(spark, tables_dir), _changes(spark, tables_dir))


def late_change_report(spark, tables_dir):
    return ch.late_change_report(_changes(spark, tables_dir))


def daily_change_counts(spark, tables_dir):
    return ch.daily_change_counts(_changes(spark, tables_dir))


def monthly_revenue_movements(spark, tables_dir):
    return movements.monthly_revenue_movements(_staging(spark, tables_dir), _changes(spark, tables_dir))


def churn_after_price_rise(spark, tables_dir):
    return prices.churn_after_price_rise(_staging(spark, tables_dir), _changes(spark, tables_dir))


def churn_feature_table(spark, tables_dir, cutoff: str = AS_OF):
    """Build, store and read back the features of one cutoff."""
    folder = _scratch(spark, "features")
    features.write_features(features.churn_features(_staging(spark, tables_dir), _changes(spark, tables_dir), cutoff), folder, cutoff)
    return features.read_features(spark, folder, cutoff)


# --- Forecasts -------------------------------------------------------------------------

def expected_revenue_next_year(spark, tables_dir):
    return outlook.expected_revenue(_staging(spark, tables_dir))


def churn_model_training(spark, tables_dir):
    """Train and store a churn model; returns its quality on held-out customers."""
    return propensity.train_and_test(_staging(spark, tables_dir), _scratch(spark, "churn_model"))


def churn_propensity_scores(spark, tables_dir):
    """Score every staged customer with a model trained on all known labels, and store the scores."""
    staged = _staging(spark, tables_dir)
    return replace_parquet(propensity.score(staged, propensity.train(staged)).drop("label"), _scratch(spark, "churn_scores"))


def churn_drivers(spark, tables_dir):
    staged = _staging(spark, tables_dir)
    return propensity.churn_drivers(staged, propensity.train(staged))


# --- Corrections of stored tables ------------------------------------------------------

def withdraw_delivery(spark, tables_dir, source_file: str | None = None):
    """Store the extract and its staging build, take back one file (the first by name unless given), and publish gold anew."""
    folder, extract = _scratch(spark, "withdrawal"), _extract(spark, tables_dir)
    bronze, staged = f"{folder}/bronze", f"{folder}/silver"
    replace_parquet(silver.build_silver(replace_parquet(extract, bronze), RUN_TS), staged)
    source_file = source_file or extract.agg({SOURCE_FILE: "min"}).first()[0] or ""
    corrected = withdrawal.withdraw_delivery(spark, source_file, bronze, staged, f"{folder}/withdrawn", RUN_TS)
    catalog.publish_gold(spark, staged, f"{folder}/gold", f"gold_{uuid.uuid4().hex}", RUN_TS)
    return corrected


def erase_deleted_customers(spark, tables_dir):
    """Store the three tables, erase everyone whose account was removed from them, and return the erasure log."""
    folder = _scratch(spark, "erasure")
    paths = [f"{folder}/{t}" for t in (EXTRACT, STAGING, CHANGES)]
    for name, path in zip((EXTRACT, STAGING, CHANGES), paths):
        replace_parquet(read_table(spark, tables_dir, name), path)
    return erasure.erase_removed_customers(spark, *paths, f"{folder}/log")


# --- The dimensional model -----------------------------------------------------------

def build_star_schema(spark, tables_dir):
    """Load the previous staging table, then a fresh build, into an empty model; returns the fact table."""
    folder = _scratch(spark, "star")
    star.load(_staging(spark, tables_dir), 1, folder)
    star.load(silver.build_silver(_extract(spark, tables_dir), RUN_TS), 2, folder)
    return star.read_facts(spark, folder)


# --- Comparing staging versions ------------------------------------------------------

def silver_run_diff(spark, tables_dir):
    return compare.silver_run_diff(_staging(spark, tables_dir), silver.build_silver(_extract(spark, tables_dir), RUN_TS))


def segment_migration(spark, tables_dir):
    return compare.segment_migration(_staging(spark, tables_dir),
                                     silver.build_silver(_extract(spark, tables_dir), RUN_TS))


def attribute_drift(spark, tables_dir):
    return compare.attribute_drift(_staging(spark, tables_dir), silver.build_silver(_extract(spark, tables_dir), RUN_TS), gold.ATTRIBUTES)


def reconcile_changes_with_extract(spark, tables_dir):
    merged = ch.merge_changes_into_silver(_staging(spark, tables_dir), _changes(spark, tables_dir), RUN_TS)
    return compare.reconcile(spark, merged, silver.build_silver(_extract(spark, tables_dir), RUN_TS))


def available() -> list[str]:
    """Names of the jobs in this module."""
    skip = {"read_table", "available", "main"}
    return sorted(n for n, f in globals().items()
                  if callable(f) and getattr(f, "__module__", None) == __name__
                  and not n.startswith("_") and n not in skip and not isinstance(f, type))


def main(argv: list[str] | None = None) -> int:
    """``python -m churnlake.jobs NAME TABLES_DIR [OUT_DIR]``: run one job; print it or
    write it as Parquet to OUT_DIR. Exit code 1 on failure."""
    import sys
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3) or args[0] not in available():
        print("usage: python -m churnlake.jobs NAME TABLES_DIR [OUT_DIR]\njobs: " + ", ".join(available()),
              file=sys.stderr)
        return 2
    from churnlake.session import get_session
    spark = get_session(f"churnlake-{args[0]}")
    try:
        df = globals()[args[0]](spark, args[1])
        if len(args) == 3:
            df.write.mode("overwrite").parquet(args[2])
        else:
            df.show(50, truncate=False)
    except Exception as exc:
        print(f"{args[0]} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
