"""Readers for the operational source tables.

A data directory holds one Parquet dataset per table (``<dir>/<table>.parquet``).
`Sources` reads each table once per job with its explicit schema; the scans
stay lazy, so Catalyst prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealclock.sources.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema (Parquet, or CSV with a header)."""
    schema = SOURCE_SCHEMAS[name]
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(f"{data_dir.rstrip('/')}/{name}.csv")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Sources:
    """Lazily opened source tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
