"""Error metrics of duration predictions, as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["n", "mae", "medae", "within_5", "within_15", "within_30", "rmse", "mape"]


def error_metrics(pred: str | Column, real: str | Column) -> list[Column]:
    """n, MAE, MedAE, % within 5/15/30 (inclusive), RMSE and MAPE over real > 0."""
    p = F.col(pred) if isinstance(pred, str) else pred
    y = F.col(real) if isinstance(real, str) else real
    e = F.abs(p - y)
    return [
        F.count(e).alias("n"),
        F.avg(e).alias("mae"),
        F.median(e).alias("medae"),
        (F.avg((e <= 5).cast("double")) * 100).alias("within_5"),
        (F.avg((e <= 15).cast("double")) * 100).alias("within_15"),
        (F.avg((e <= 30).cast("double")) * 100).alias("within_30"),
        F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
        (F.avg(F.when(y > 0, e / y)) * 100).alias("mape"),
    ]


def scoreboard(long: DataFrame, model_col: str, pred: str, real: str, reference: str) -> DataFrame:
    """Metrics per model from rows (model_col, pred, real) plus improvement over `reference`."""
    m = long.groupBy(model_col).agg(*error_metrics(pred, real))
    ref = m.filter(F.col(model_col) == reference).select(F.col("mae").alias("_ref_mae"))
    return m.crossJoin(F.broadcast(ref)).withColumn(
        "improvement_pct", F.try_divide((F.col("_ref_mae") - F.col("mae")) * 100.0, F.col("_ref_mae"))
    ).drop("_ref_mae")
