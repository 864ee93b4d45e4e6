"""Written intermediate tables shared by the jobs of one data directory.

Phase outputs (deal facts, feature table, model predictions, anomaly scores)
are written once as Parquet under the shared checkpoint folder and read back
by every later job.  Writing cuts the lineage, so a lost executor re-runs one
stage instead of the whole chain, and the costly model fits run once per
input, not once per report.  The folder name fingerprints the input files,
the parameters and the library code, so a change to any of them starts fresh.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.operators.delivery import DELIVERED, require_deliverable
from dealclock.session import checkpoint_root
from dealclock.sources.schemas import SOURCE_TABLES
from dealclock.sources.tables import table_path

_CODE_HASH: str | None = None


def _code_hash() -> str:
    global _CODE_HASH
    if _CODE_HASH is None:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        for base, _dirs, files in sorted(os.walk(pkg)):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    with open(os.path.join(base, f), "rb") as fh:
                        h.update(f.encode())
                        h.update(fh.read())
        _CODE_HASH = h.hexdigest()[:12]
    return _CODE_HASH


def input_stamp(spark: SparkSession, data_dir: str) -> list:
    """Fingerprint of the path, length and modification time of every file of the source tables.

    Spark combines the files' hashes whatever their order, so one row comes back for any number of files.
    """
    def fingerprint(names: list[str]) -> list:
        listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                  .load([table_path(data_dir, n) for n in names]))
        one, other = (F.xxhash64(F.lit(salt), "path", "length", "modificationTime") for salt in (0, 1))
        row = listed.agg(F.count("*"), F.bit_xor(one), F.sum(other.cast("decimal(20,0)"))).first()
        return [row[0], row[1], str(row[2])]

    try:
        return fingerprint(list(SOURCE_TABLES))
    except AnalysisException:  # a table is missing: take the others one by one
        stamp = []
        for name in SOURCE_TABLES:
            try:
                stamp.append([name, *fingerprint([name])])
            except AnalysisException:
                stamp.append([name, None])
        return stamp


class Workspace:
    """Keyed folder of written tables for one (data directory, parameters)."""

    def __init__(self, spark: SparkSession, data_dir: str, stamp: list | None = None, **params):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        key = json.dumps(
            {"dir": os.path.abspath(data_dir) if "://" not in data_dir else data_dir,
             "inputs": stamp or input_stamp(spark, data_dir), "params": params, "code": _code_hash()},
            sort_keys=True, default=str,
        )
        digest = hashlib.sha1(key.encode()).hexdigest()[:16]
        self.root = f"{checkpoint_root(spark)}/dealclock/{digest}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        try:
            self.spark.read.text(f"{self.path(name)}/_SUCCESS")
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` (overwriting any earlier copy) and return the written table.

        A delivered table with a forbidden column stops the run before anything is written.
        """
        if name in DELIVERED:
            require_deliverable(name, df)
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a delivered output table, optionally partitioned; returns its path."""
        if name in DELIVERED:
            require_deliverable(name, df)
        path = f"{self.root}/out/{name}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def materialize(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read `name` if it was written for this input, else build and write it."""
        if self.done(name):
            return self.read(name)
        return self.write(name, build())
