"""Quantile boosting and calibration on data whose quantiles are known."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dealclock.operators.quantile_boosting import conformal_margin, fit_quantiles, predict_quantiles


@pytest.fixture(scope="module")
def rows(spark):
    """y is uniform on [0, 10 x], so its q quantile is 10 q x."""
    rng = np.random.default_rng(0)
    x = rng.integers(1, 5, 4000)
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, 10 * x * rng.random(4000), strict=True))],
                                 "id long, x double, y double").cache()


def test_models_find_known_quantiles_and_can_be_saved(spark, rows, tmp_path):
    prepared = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features")]).fit(rows)
    fitted = fit_quantiles(prepared, rows, [0.1, 0.9], "y", rounds=20, step=0.3, depth=2)
    for q, model in fitted.items():
        model.write().overwrite().save(str(tmp_path / str(q)))
    loaded = {name: PipelineModel.load(str(tmp_path / str(q))) for name, q in (("low", 0.1), ("high", 0.9))}
    found = predict_quantiles(loaded, rows, "id").join(rows, "id")
    for r in found.groupBy("x").agg(F.avg("low").alias("low"), F.avg("high").alias("high")).collect():
        assert r.low == pytest.approx(r.x, abs=0.15 * r.x + 0.3) and r.high == pytest.approx(9 * r.x, rel=0.06)
    inside = found.filter("y between low and high").count() / found.count()
    assert 0.77 < inside < 0.83


def test_conformal_margin_reaches_the_coverage(rows):
    for low, high in ((4, 6), (-50, 90)):  # too narrow, too wide
        ranged = rows.withColumns({"low": F.lit(float(low)), "high": F.lit(float(high))})
        m = conformal_margin(ranged, "low", "high", "y", 0.8)
        held = ranged.filter((F.col("y") >= low - m) & (F.col("y") <= high + m)).count()
        assert (m > 0) == (low == 4) and held / 4000 == pytest.approx(0.8, abs=0.002)
    assert conformal_margin(ranged.limit(3), "low", "high", "y", 0.8) == float("inf")
    assert conformal_margin(ranged.limit(0), "low", "high", "y", 0.8) == float("inf")
