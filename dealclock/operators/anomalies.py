"""Anomaly flags as standardised residuals of the duration model.

sigma per process is the sample standard deviation of out-of-fold training
residuals when the process has at least `min_rows` of them, else the global
training sigma (also for processes unseen in training).  The sigma table has
one row per process, so it is joined, never recomputed per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_THRESHOLD = 3.0
MIN_SIGMA_ROWS = 20


def sigma_table(train_resid: DataFrame, key: str, resid: str, min_rows: int = MIN_SIGMA_ROWS) -> DataFrame:
    """key, sigma_key, n_key and the global sigma (one row per key plus global columns)."""
    per_key = train_resid.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.stddev_samp(resid).alias("_sk"), F.count(resid).alias("_nk"))
    glob = train_resid.agg(F.stddev_samp(resid).alias("_sg"))
    return per_key.crossJoin(glob)


def attach_sigma(rows: DataFrame, sigmas: DataFrame, train_resid: DataFrame, key: str, resid: str,
                 min_rows: int = MIN_SIGMA_ROWS) -> DataFrame:
    """rows + sigma + sigma_is_global."""
    glob = train_resid.agg(F.stddev_samp(resid).alias("_sg2"))
    j = rows.join(sigmas.select(key, "_sk", "_nk"), key, "left").crossJoin(F.broadcast(glob))
    use_key = F.col("_nk").isNotNull() & (F.col("_nk") >= min_rows)
    return j.withColumn("sigma", F.when(use_key, F.col("_sk")).otherwise(F.col("_sg2"))).withColumn(
        "sigma_is_global", ~use_key).drop("_sk", "_nk", "_sg2")


def z_flags(resid: Column, sigma: Column, threshold: float = Z_THRESHOLD) -> tuple[Column, Column, Column]:
    """z (NULL when sigma is 0 or NULL), flagged (|z| > t, or sigma 0 with a residual), kind."""
    z = F.when(sigma != 0, resid / sigma)
    flagged = F.coalesce(F.abs(z) > threshold, F.lit(False)) | F.coalesce((sigma == 0) & (resid != 0), F.lit(False))
    kind = F.when(flagged & (resid > 0), "excess").when(flagged & (resid < 0), "deficit").otherwise("normal")
    return z, flagged, kind


def scores(pred: DataFrame, min_rows: int = MIN_SIGMA_ROWS, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Minute-scale flags for the test rows of a predictions table."""
    p = pred.withColumn("residual", F.col("minutes_total") - F.col("prediction_min"))
    train = p.filter(F.col("split") == "train")
    sig = sigma_table(train, "process", "residual", min_rows)
    test = attach_sigma(p.filter(F.col("split") == "test"), sig, train, "process", "residual", min_rows)
    z, flagged, kind = z_flags(F.col("residual"), F.col("sigma"), threshold)
    return test.select(
        "deal_id", "process", "minutes_total", "prediction_min", "residual", "sigma", "sigma_is_global",
        z.alias("z"), flagged.alias("flagged"), kind.alias("kind"),
        F.try_divide(-F.col("prediction_min"), F.col("sigma")).alias("z_floor"),
    )


def log_scores(pred: DataFrame, min_rows: int = MIN_SIGMA_ROWS, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Log-scale flags: ln(1+y) - ln(1+max(pred, 0)) against a per-process sigma of log residuals."""
    p = pred.withColumn(
        "residual_log", F.log1p("minutes_total") - F.log1p(F.greatest(F.col("prediction_min"), F.lit(0.0))))
    train = p.filter(F.col("split") == "train")
    sig = sigma_table(train, "process", "residual_log", min_rows)
    test = attach_sigma(p.filter(F.col("split") == "test"), sig, train, "process", "residual_log", min_rows)
    z, flagged, kind = z_flags(F.col("residual_log"), F.col("sigma"), threshold)
    return test.select("deal_id", "residual_log", F.col("sigma").alias("sigma_log"), z.alias("z_log"),
                       flagged.alias("flagged_log"), kind.alias("kind_log"))


def interval_flags(pred: DataFrame) -> DataFrame:
    """Strictly outside [q10, q90]; a NULL bound never flags."""
    t = pred.filter(F.col("split") == "test")
    below = F.coalesce(F.col("minutes_total") < F.col("q10_min"), F.lit(False))
    above = F.coalesce(F.col("minutes_total") > F.col("q90_min"), F.lit(False))
    return t.select("deal_id", (below | above).alias("outside"),
                    F.when(below, "below").when(above, "above").otherwise("inside").alias("side"))
