"""Boosted trees for a quantile, and ranges that are calibrated on recent rows.

Spark's own boosting knows no quantile loss.  Here each round fits a Spark
regression tree to the direction in which rows miss their prediction, sets each
leaf to the quantile of the errors in it, and adds a share of that.  A fitted
model is a `PipelineModel` of standard stages, saved and applied like any other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.session import checkpoint_root

#: Rounds after which the rows are written, so that plans stay short.
WRITTEN_EVERY = 5
#: Error quantiles come from a sketch with this relative rank accuracy (one over it).
ACCURACY = 10_000


def fit_quantile(rows: DataFrame, quantile: float, label: str, max_bins: int = 32, rounds: int = 20, step: float = 0.3,
                 depth: int = 4, min_rows: int = 20, seed: int = 42) -> list:
    """Stages that turn the column `features` into `margin`, the conditional `quantile` of `label`."""
    checkpoint_root(rows.sparkSession)  # sets the shared folder for checkpoints
    start = rows.agg(F.percentile_approx(label, quantile, ACCURACY)).first()[0]
    stages = [SQLTransformer(statement=f"SELECT *, {start!r}D AS margin FROM __THIS__")]
    rows = stages[0].transform(rows.select("features", label)).checkpoint()
    for i in range(rounds):
        missed = rows.withColumn("direction", F.when(F.col(label) > F.col("margin"), quantile).otherwise(quantile - 1))
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="direction", predictionCol="side", leafCol="leaf",
                                     maxDepth=depth, minInstancesPerNode=min_rows, maxBins=max_bins, seed=seed).fit(missed)
        placed = tree.transform(rows)
        errors = placed.groupBy("leaf").agg(F.percentile_approx(F.col(label) - F.col("margin"), quantile, ACCURACY)).collect()
        values = {int(leaf): float(error) * step for leaf, error in errors}  # at most 2 ** depth leaves
        moves = ", ".join(f"{values.get(n, 0.0)!r}D" for n in range(max(values) + 1))
        stages += [tree, SQLTransformer(statement=(
            f"SELECT * EXCEPT (side, leaf, margin), margin + element_at(array({moves}), cast(leaf AS int) + 1) AS margin FROM __THIS__"))]
        rows = stages[-1].transform(placed)
        if i % WRITTEN_EVERY == WRITTEN_EVERY - 1:
            rows = rows.checkpoint()
    return stages


def fit_quantiles(prepared: PipelineModel, train: DataFrame, quantiles: list[float], label: str, max_bins: int = 32,
                  **params) -> dict[float, PipelineModel]:
    """A model of each quantile; `prepared` makes the column `features`.  Fits run side by side."""
    rows = prepared.transform(train)
    with ThreadPoolExecutor(max_workers=len(quantiles)) as pool:
        fits = pool.map(lambda q: fit_quantile(rows, q, label, max_bins, **params), quantiles)
        return {q: PipelineModel([*prepared.stages, *stages]) for q, stages in zip(quantiles, fits, strict=True)}


def predict_quantiles(fitted: dict[str, PipelineModel], rows: DataFrame, key: str) -> DataFrame:
    """`key` and a column for each named model, in ascending order from the first name to the last."""
    out = None
    for name, model in fitted.items():
        one = model.transform(rows).select(key, F.col("margin").alias(name))
        out = one if out is None else out.join(one, key)
    ordered = F.array_sort(F.array(*fitted))
    return out.select(key, *(ordered[i].alias(name) for i, name in enumerate(fitted)))


def conformal_margin(ranged: DataFrame, low: str, high: str, label: str, coverage: float) -> float:
    """How far ranges must be widened (below 0: narrowed) on both sides to hold a share `coverage` of these rows.

    Infinite if there are too few rows to promise that much.
    """
    n = ranged.count()
    rank = coverage * (n + 1) / n if n else 2.0
    if rank > 1:
        return float("inf")
    outside = F.greatest(F.col(low) - F.col(label), F.col(label) - F.col(high))
    return ranged.agg(F.percentile_approx(outside, rank, ACCURACY)).first()[0]
