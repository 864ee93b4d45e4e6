"""Permutation importance on a model whose answer is known."""

import pytest
from pyspark.ml.feature import SQLTransformer
from dealclock.plans.model_jobs import feature_importance


def test_only_the_used_feature_matters(spark):
    test = spark.range(200).selectExpr("id AS deal_id", "double(id % 50) AS used", "double(id % 7) AS unused",
                                       "double(id % 50) AS y_log")
    model = SQLTransformer(statement="SELECT *, used AS prediction FROM __THIS__")
    rows = {r.feature: r for r in feature_importance(model, test, ["used", "unused"], repeats=3).collect()}
    assert rows["unused"].mean_drop == 0 and rows["unused"].rank == 2
    # two random values from 0 to 49 lie 16.7 apart on average
    assert 13 < rows["used"].mean_drop < 20 and rows["used"].rank == 1
