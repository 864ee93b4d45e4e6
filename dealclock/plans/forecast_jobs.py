"""Forecasts for deals still in progress, and duration ranges that are renewed each quarter."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealclock.operators import models
from dealclock.operators.baselines import apply_baselines, fit_baselines
from dealclock.operators.extract import TARGET_PIPELINE
from dealclock.operators.features import PLANNING_FEATURES, declared_campaign, with_history
from dealclock.operators.quantile_boosting import conformal_margin
from dealclock.plans.context import context

#: Ranges of fewer earlier deals are plain percentiles.
MIN_MODEL_ROWS = 200
#: The deals closed last that calibrate the others' ranges, and the most a range is widened, in log minutes.
CALIBRATION_SHARE, MAX_MARGIN = 0.3, 5.0


def open_deal_features(facts: DataFrame, past: DataFrame) -> DataFrame:
    """Planning features of the deals in progress; their history comes from the finished deals in `past`."""
    in_progress = facts.filter(
        (F.col("pipeline") == TARGET_PIPELINE) & (F.col("closed") == "N") & F.col("semantics").isNull())
    deals = declared_campaign(in_progress.select(
        "deal_id", "company_id", "process", "fiscal_year", "created_on", "closed_on", "minutes_total",
        "customer_age_days"))
    return with_history(deals, past).withColumn(  # the deal itself belongs to its campaign
        "campaign_count", F.coalesce("campaign_count", F.lit(0)) + 1)


def open_deal_forecast(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """Expected minutes of every deal in progress, with a 10-90 % range, from what is known at its creation."""
    ctx = context(spark, data_dir, start, seed)

    def build() -> DataFrame:
        rows = ctx.ws.materialize("open_deal_features", lambda: open_deal_features(ctx.deal_facts(), ctx.feature_table()))
        ctx.ensure_models(("pred_boosted", "pred_quantile"))
        given = rows.select("deal_id", *PLANNING_FEATURES)
        expected = models.predict_minutes(ctx.load_model("boosted"), given, ["deal_id"])
        ranges = models.predict_duration_quantiles({c: ctx.load_model(c) for c in models.QUANTILE_COLUMNS}, given)
        medians = apply_baselines(rows, fit_baselines(ctx.train())).withColumnsRenamed(
            {"b1": "median_min", "minutes_total": "minutes_logged"})
        return medians.join(expected, "deal_id").join(ranges, "deal_id").select(
            "deal_id", "process", "fiscal_year", "fiscal_quarter", "created_on", "prediction_min", "q10_min",
            "q90_min", "median_min", "minutes_logged")

    return ctx.ws.materialize("open_deal_forecast", build)


def campaign_workload(forecast: DataFrame) -> DataFrame:
    """Hours that the deals in progress of each campaign are expected to take, and hours already logged."""
    def hours(minutes):
        return F.sum(minutes) / 60.0

    return forecast.groupBy("process", "fiscal_year", "fiscal_quarter").agg(
        F.count("*").alias("n_deals"),
        hours(F.greatest("prediction_min", F.lit(0.0))).alias("hours_expected"),
        hours(F.col("median_min")).alias("hours_by_median"),
        hours(F.col("minutes_logged")).alias("hours_logged"))


def campaign_workload_forecast(spark: SparkSession, data_dir: str, start: str | None = None,
                               seed: int = 42) -> DataFrame:
    """Expected load per process, fiscal year and filing quarter, before the work is done."""
    return campaign_workload(open_deal_forecast(spark, data_dir, start, seed))


def calibrated_ranges(earlier: DataFrame, rows: DataFrame, coverage: float = 0.8, seed: int = 42) -> DataFrame:
    """`deal_id`, `q10_min` and `q90_min` of `rows`, from the finished deals in `earlier`.

    Boosted quantile models learn from the deals that closed first; the ranges are
    then widened or narrowed so that they hold `coverage` of those closed last.
    With fewer than `MIN_MODEL_ROWS` deals all get the percentiles of all, without any, null.
    """
    day = F.unix_date("closed_on")
    n, last_day, *plain = earlier.agg(F.count("*"), F.percentile_approx(day, 1 - CALIBRATION_SHARE),
                                      *(F.percentile_approx("minutes_total", q) for q in (0.1, 0.9))).first()
    if n < MIN_MODEL_ROWS:
        return rows.select("deal_id", *(F.lit(v).cast("double").alias(c) for c, v in zip(("q10_min", "q90_min"), plain, strict=True)))
    fitted = models.fit_duration_quantiles(earlier.filter(day <= last_day), {"q10_min": 0.1, "q90_min": 0.9}, seed)
    recent = earlier.filter(day > last_day)
    margin = conformal_margin(models.predict_quantiles(fitted, recent, "deal_id").join(recent, "deal_id"),
                              "q10_min", "q90_min", "y_log", coverage)
    low, high = F.col("q10_min") - min(margin, MAX_MARGIN), F.col("q90_min") + min(margin, MAX_MARGIN)
    return models.predict_quantiles(fitted, rows, "deal_id").select(
        "deal_id", F.greatest(F.expm1(F.least(low, high)), F.lit(0.0)).alias("q10_min"),
        F.expm1(F.greatest(low, high)).alias("q90_min"))


def interval_recalibration(spark: SparkSession, data_dir: str, start: str | None = None, seed: int = 42) -> DataFrame:
    """10-90 % duration range of each test deal, estimated anew for the quarter in which it was created.

    A quarter's ranges come from the deals closed before its first day (see
    `calibrated_ranges`).  The quarters, four a year, are fitted side by side.
    """
    ctx = context(spark, data_dir, start, seed)
    first_day = F.trunc("created_on", "quarter")

    def build() -> DataFrame:
        finished, test = ctx.feature_table(), ctx.test()
        days = [r[0] for r in test.select(first_day).distinct().collect()]
        with ThreadPoolExecutor(max_workers=4) as pool:
            parts = list(pool.map(lambda d: calibrated_ranges(finished.filter(F.col("closed_on") < F.lit(d)),
                                                              test.filter(first_day == F.lit(d)), seed=seed), days))
        return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], "deal_id long, q10_min double, q90_min double"))

    ranged = ctx.test().select("deal_id", "minutes_total", F.concat(F.year("created_on"), F.lit("Q"), F.quarter("created_on"))
                               .alias("campaign")).join(ctx.ws.materialize("recalibrated_ranges", build), "deal_id").withColumn(
        "inside", F.col("minutes_total").between(F.col("q10_min"), F.col("q90_min")))
    coverage = ranged.groupBy("campaign").agg((F.avg(F.col("inside").cast("double")) * 100.0).alias("coverage_pct"))
    return ranged.join(F.broadcast(coverage), "campaign").select(  # four rows a year
        "deal_id", "campaign", "minutes_total", "q10_min", "q90_min", "inside", "coverage_pct")
