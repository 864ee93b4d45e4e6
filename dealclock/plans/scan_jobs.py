"""Privacy and contract checks: secret scans of comments, forbidden columns, schema contracts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealclock.functions.text import SECRET_PATTERNS, excerpt, first_secret_hit, line_of
from dealclock.operators import extract
from dealclock.operators.delivery import FORBIDDEN_COLUMN_PATTERNS, column_paths
from dealclock.plans.context import context
from dealclock.sources.schemas import SOURCE_SCHEMAS
from dealclock.sources.tables import table_path


def scan_comments(entries: DataFrame) -> DataFrame:
    """First sensitive hit per distinct entry with a comment: kind, line, 40-char excerpt."""
    e = extract.distinct_entries(entries.filter(F.col("comment_text").isNotNull()),
                                 ["entry_id", "comment_text", "logged_at"])
    hit = e.withColumn("_h", first_secret_hit("comment_text")).filter(F.col("_h").isNotNull())
    return hit.select(
        "entry_id", F.col("_h.kind").alias("kind"), line_of("comment_text", F.col("_h.pos")).alias("line"),
        excerpt("comment_text", F.col("_h.pos")).alias("excerpt"), "logged_at",
    )


def comment_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-entry comments holding an IP address, an inline credential or a database name."""
    return scan_comments(context(spark, data_dir).src.time_entries).drop("logged_at")


def comment_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of every pattern in every comment line, as distinct findings with counts."""
    e = extract.distinct_entries(context(spark, data_dir).src.time_entries.filter(
        F.col("comment_text").isNotNull()), ["entry_id", "comment_text"])
    lines = e.select("entry_id", F.posexplode(F.split("comment_text", "\n")).alias("line_no", "line"))
    found = lines.select("entry_id", "line_no", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("line", F.lit(p), 0).alias("m"))
        for kind, p in SECRET_PATTERNS
    ])).alias("k")).select("entry_id", "line_no", "k.kind", F.explode("k.m").alias("finding"))
    return found.groupBy("kind", "finding").agg(
        F.count_distinct("entry_id", "line_no").alias("n_lines"),
        F.count_distinct("entry_id").alias("n_entries"),
    )


def forbidden_columns(tables: dict[str, T.StructType], patterns: list[str] = FORBIDDEN_COLUMN_PATTERNS):
    """(table, column_path, first matching pattern) for every forbidden column name."""
    rows = []
    for name, schema in tables.items():
        for path in column_paths(schema):
            leaf = path
            for p in patterns:
                if re.search(p, leaf, re.IGNORECASE):
                    rows.append((name, path, p))
                    break
    return rows


def forbidden_column_scan(spark: SparkSession, data_dir: str,
                          tables: tuple[str, ...] = ("companies", "crm_deals", "time_entries"),
                          patterns: list[str] = FORBIDDEN_COLUMN_PATTERNS) -> DataFrame:
    """Columns of the given tables whose names match a forbidden pattern."""
    schemas = {t: spark.read.parquet(table_path(data_dir, t)).schema for t in tables}
    return spark.createDataFrame(forbidden_columns(schemas, patterns),
                                 "table_name string, column_path string, pattern string")


def schema_differences(table: str, actual: T.StructType, expected: T.StructType):
    a = {f.name.lower(): f.dataType.simpleString() for f in actual.fields}
    e = {f.name.lower(): f.dataType.simpleString() for f in expected.fields}
    rows = []
    for c, t in e.items():
        if c not in a:
            rows.append((table, c, "missing", t, None))
        elif a[c] != t:
            rows.append((table, c, "type", t, a[c]))
    for c, t in a.items():
        if c not in e:
            rows.append((table, c, "unexpected", None, t))
    return rows


def schema_contract_check(spark: SparkSession, data_dir: str,
                          tables: tuple[str, ...] = ("crm_deals", "time_entries", "task_links", "deal_fields")
                          ) -> DataFrame:
    """Differences between each stored table schema and its declared contract."""
    rows = []
    for t in tables:
        actual = spark.read.parquet(table_path(data_dir, t)).schema
        rows += schema_differences(t, actual, SOURCE_SCHEMAS[t])
    return spark.createDataFrame(
        rows, "table_name string, column_name string, issue string, expected_type string, actual_type string")
