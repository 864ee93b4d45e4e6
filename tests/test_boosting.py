"""Boosted models that are fitted together."""

import random

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from dealclock.operators.boosting import Boosting, fit_boosted

PARAMS = dict(maxIter=4, stepSize=0.1, maxDepth=3, minInstancesPerNode=5, maxBins=16)


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(8)
    made = [(i, rnd.choice("abcdef"), rnd.random() * 10, float(rnd.randint(0, 3))) for i in range(600)]
    df = spark.createDataFrame([(*r, "abcdef".index(r[1]) % 3 + r[2] * r[3] / 7 + rnd.random()) for r in made],
                               "id long, kind string, size double, level double, y double")
    indexed = StringIndexer(inputCol="kind", outputCol="kind_i", handleInvalid="keep").fit(df).transform(df)
    return VectorAssembler(inputCols=["kind_i", "size", "level"], outputCol="features").transform(indexed).cache()


def predictions(model, rows):
    return {r.id: r.prediction for r in model.transform(rows).select("id", "prediction").collect()}


def test_the_trees_are_those_of_spark(rows):
    expected = predictions(GBTRegressor(labelCol="y", **PARAMS).fit(rows), rows)
    assert len(set(expected.values())) > 8
    for partitions in (1, 5):
        got = predictions(fit_boosted([Boosting(rows.repartition(partitions), "y", (7,), **PARAMS)])[0], rows)
        assert got == pytest.approx(expected)


def test_counts_of_many_partitions_meet(rows, monkeypatch):
    from dealclock.operators import boosting
    whole = predictions(fit_boosted([Boosting(rows, "y", (7,), **PARAMS)])[0], rows)
    monkeypatch.setattr(boosting, "FEW_ROWS", 50)
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    assert predictions(fit_boosted([Boosting(rows, "y", (7,), **PARAMS)])[0], rows) == whole


def test_more_models_need_no_more_jobs(spark, rows):
    def jobs(name, fits):
        spark.sparkContext.setJobGroup(name, name)
        fitted = fit_boosted(fits)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), fitted

    folds = [Boosting(rows.filter(F.col("id") % 4 != k), "y", (7,), **PARAMS) for k in range(4)]
    one, _ = jobs("one model", folds[:1])
    four, fitted = jobs("four models", folds)
    assert one and four < 2 * one
    alone = fit_boosted(folds[2:3])[0]
    assert predictions(fitted[2], rows) == predictions(alone, rows)


def test_more_trees_on_few_rows_need_no_more_jobs(spark, rows):
    def jobs(trees):
        name = f"{trees} trees"
        spark.sparkContext.setJobGroup(name, name)
        fit_boosted([Boosting(rows, "y", (7,), **{**PARAMS, "maxIter": trees})])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(12) == jobs(2)
