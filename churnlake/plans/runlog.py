"""Refreshes that become visible as a whole, and a log of every run.

Each run writes its layers to a folder of its own. Readers follow the log: they see
the layers of the last run of which every stage succeeded. The log rows of a run are one
file, so writing it is what publishes all layers at the same moment.

Layout under ``storage``: ``log/run=<n>/`` and ``runs/<n>/{bronze,silver,gold/<model>}``. Earlier runs stay until
they are removed by whoever looks after the storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.plans.insights import gold_models
from churnlake.plans.silver import build_silver
from churnlake.sources import files as fsu
from churnlake.sources.landing import land_bronze

STAGES = ("bronze", "silver", "gold")
ENTRY = "stage string, status string, visible_rows bigint, started_at timestamp, ended_at timestamp, error string"


def read_log(spark: SparkSession, storage: str) -> DataFrame:
    """One row per run and stage that was started."""
    path = f"{storage.rstrip('/')}/log"
    if not fsu.exists(spark, path):
        return spark.createDataFrame([], f"run int, {ENTRY}")
    return spark.read.schema(f"{ENTRY}, run int").parquet(path).select("run", *[c.split()[0] for c in ENTRY.split(", ")])


def visible_run(spark: SparkSession, storage: str) -> int | None:
    """The run whose layers readers see."""
    whole = read_log(spark, storage).groupBy("run").agg(F.count_if(F.col("status") == "succeeded").alias("n"))
    return whole.where(F.col("n") == len(STAGES)).agg(F.max("run")).first()[0]


def read_layer(spark: SparkSession, storage: str, layer: str) -> DataFrame | None:
    """A layer (``bronze``, ``silver`` or ``gold/<model>``) as the last successful run left it; None before the first."""
    run = visible_run(spark, storage)
    return None if run is None else spark.read.parquet(f"{storage.rstrip('/')}/runs/{run}/{layer}")


def refresh_and_log(spark: SparkSession, landing: str, storage: str, run_ts=None,
                    models: Callable[..., dict[str, DataFrame]] = gold_models) -> int:
    """Rebuild all layers from the delivered files, publish them together and log the run; returns its number.

    If a stage fails, the run is logged as failed, readers keep what they had, and the error is
    raised. ``visible_rows`` of the log counts what readers find in the layer after the run: raw rows, staged customers,
    and for gold the customers that the churn summary adds up to. One refresh runs at a time.
    """
    # A run that was killed has a folder but no log entry; its number isn't used again.
    used = [int(fsu.base_name(p)) for p in fsu.list_paths(spark, f"{storage.rstrip('/')}/runs")]
    run = max([read_log(spark, storage).agg(F.max("run")).first()[0] or 0, *used]) + 1
    folder = f"{storage.rstrip('/')}/runs/{run}"
    read = lambda layer: spark.read.parquet(f"{folder}/{layer}")

    def build_gold() -> None:
        for name, model in models(read("silver"), run_ts).items():
            model.write.parquet(f"{folder}/gold/{name}")

    steps = {"bronze": lambda: land_bronze(spark, landing, f"{folder}/bronze"),
             "silver": lambda: build_silver(read("bronze"), run_ts).write.parquet(f"{folder}/silver"),
             "gold": build_gold}
    entries, failure = [], None
    for stage in STAGES:
        started = dt.datetime.now(dt.timezone.utc)
        try:
            steps[stage]()
        except Exception as error:
            failure = error
        message = None if failure is None else str(failure) or type(failure).__name__
        entries.append((stage, "failed" if failure else "succeeded", started, dt.datetime.now(dt.timezone.utc), message))
        if failure:
            break
    shown = run if failure is None else visible_run(spark, storage)
    rows = _visible_rows(spark, None if shown is None else f"{storage.rstrip('/')}/runs/{shown}")
    log = [(stage, status, rows[stage], started, ended, message) for stage, status, started, ended, message in entries]
    spark.createDataFrame(log, ENTRY).coalesce(1).write.parquet(f"{storage.rstrip('/')}/log/run={run}")
    if failure:
        fsu.delete_own(spark, folder)
        raise failure
    return run


def _visible_rows(spark: SparkSession, folder: str | None) -> dict[str, int]:
    if folder is None:
        return dict.fromkeys(STAGES, 0)
    summary = spark.read.parquet(f"{folder}/gold/churn_summary").agg(F.sum("total_customers")).first()[0]
    return {"bronze": spark.read.parquet(f"{folder}/bronze").count(),
            "silver": spark.read.parquet(f"{folder}/silver").count(), "gold": summary or 0}
