"""JSON reports: small result frames saved as documents.

Reports are one row (or a few rows) of aggregates, so they are written as a
single JSON-lines file; NULL fields are kept so every report has all its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report (replacing the previous one) and return it as stored."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
