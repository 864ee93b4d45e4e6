"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dealclock.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of repeating the work before them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
