"""Does the duration study carry over to other pipelines?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.operators.features import is_train
from dealclock.plans.anomaly_jobs import anomaly_scores
from dealclock.plans.baseline_jobs import baseline_predictions
from dealclock.plans.context import context
from dealclock.plans.feature_jobs import feature_table
from dealclock.plans.model_jobs import boosted_duration_model, predictions_table

ACCOUNTING_PIPELINES = ("Bookkeeping", "Annual accounts")


def study_row(spark: SparkSession, data_dir: str, pipeline: str, start: str | None, seed: int) -> tuple:
    """All phases for one pipeline, and their headline numbers."""
    args = (spark, data_dir, start, seed, pipeline)
    n_train, n_test = feature_table(*args).agg(F.count_if(is_train()), F.count_if(~is_train())).first()
    error = lambda rows, column: rows.agg(F.avg(F.abs(F.col(column) - F.col("minutes_total")))).first()[0]
    b1 = error(baseline_predictions(*args).filter("split = 'test'"), "b1") if n_train and n_test else None
    # out-of-fold predictions need customers in two folds at least
    if b1 is None or context(*args).folds().select("fold").distinct().count() < 2:
        return pipeline, n_train, n_test, b1, None, None, None
    predictions_table(*args)
    boosted = error(boosted_duration_model(*args), "prediction_min")
    flagged = anomaly_scores(*args).filter("flagged").count()
    return (pipeline, n_train, n_test, b1, boosted, 100.0 * (b1 - boosted) / b1 if b1 else None, 100.0 * flagged / n_test)


def accounting_transfer_study(spark: SparkSession, data_dir: str, pipelines: tuple[str, ...] = ACCOUNTING_PIPELINES,
                              start: str | None = None, seed: int = 42) -> DataFrame:
    """The duration study on each of `pipelines`: errors of the process median and the boosted model, and flagged deals.

    Every phase runs by its own rules with that pipeline in place of tax filings,
    and its predictions are written.  A pipeline without training or test deals
    keeps its row; what it can't give is null.
    """
    context(spark, data_dir, start, seed).deal_facts()
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda p: study_row(spark, data_dir, p, start, seed), pipelines))
    return spark.createDataFrame(rows, "pipeline string, n_train long, n_test long, mae_b1 double, mae_boosted double, "
                                       "improvement_pct double, flagged_pct double")
