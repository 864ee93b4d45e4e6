"""Session-level helpers: the shared checkpoint folder and bounded broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting (a test run) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="dealclock-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast `df` only when its row count is proven to be under `max_rows`.

    Meant for dimension tables (pipelines, stages, enum labels, rates).  Beyond
    the bound the frame is returned as is and the join stays a shuffle join,
    which AQE may still turn into a broadcast from runtime statistics.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def assert_unique(df: DataFrame, keys: list[str], name: str) -> None:
    """Fail when a dimension key repeats, before a join could fan out."""
    dup = df.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{name}: key {keys} is not unique, e.g. {dup[0].asDict()}")


def audit_dimensions(dims: list[tuple[DataFrame, list[str], str]]) -> dict[str, int]:
    """Row counts of dimension tables, failing on any repeated key -- one job for all.

    Each entry is (frame, key columns, name).  The counts then serve as the
    proven size bound for broadcasting (see `broadcast_within`).
    """
    parts = []
    for df, keys, name in dims:
        per_key = df.groupBy(*keys).agg(F.count("*").alias("_c"))
        parts.append(per_key.agg(
            F.lit(name).alias("name"), F.sum("_c").alias("n_rows"),
            F.count_if(F.col("_c") > 1).alias("n_dup_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()
    dup = [(r["name"], r["n_dup_keys"]) for r in rows if r["n_dup_keys"]]
    if dup:
        raise ValueError(f"dimension keys are not unique: {dup}")
    return {r["name"]: int(r["n_rows"] or 0) for r in rows}


def broadcast_within(df: DataFrame, n_rows: int, max_rows: int = 100_000) -> DataFrame:
    """Broadcast `df` when its audited row count is within `max_rows`."""
    return F.broadcast(df) if n_rows <= max_rows else df
