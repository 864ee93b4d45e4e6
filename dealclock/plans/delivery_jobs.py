"""Audit of the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealclock.operators.delivery import DELIVERED, undeliverable_columns
from dealclock.plans import anomaly_jobs, extraction, feature_jobs, mart_jobs, model_jobs, profitability_jobs

MODULES = (extraction, feature_jobs, model_jobs, anomaly_jobs, mart_jobs, profitability_jobs)


def forbidden_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden columns and verdict of each delivered table, judged by the columns it is delivered with."""
    rows = []
    for table in DELIVERED:
        job = next(getattr(m, table) for m in MODULES if hasattr(m, table))
        found = undeliverable_columns(table, job(spark, data_dir).schema)
        rows.append((table, found, "fail" if found else "pass"))
    return spark.createDataFrame(rows, "table_name string, forbidden_columns array<string>, verdict string")
