import pytest
from pyspark.sql import functions as F

from dealclock.operators.anomalies import interval_flags, log_scores, scores

SCHEMA = ("deal_id long, company_id long, process string, fiscal_year double, close_year int, minutes_total double, "
          "split string, prediction_min double, q10_min double, q90_min double")


def predictions(spark):
    # made-up predictions: process 'a' has 20 train residuals, 'b' only 19, 'c' constant residuals, 'z' none
    rows = []
    i = 0
    for k in range(20):
        i += 1
        rows.append((i, 1, "a", None, 2025, 100.0 + (k % 5) * 10, "train", 100.0, None, None))
    for k in range(19):
        i += 1
        rows.append((i, 1, "b", None, 2025, 100.0 + k * 50, "train", 100.0, None, None))
    for k in range(25):
        i += 1
        rows.append((i, 1, "c", None, 2025, 110.0, "train", 100.0, None, None))
    test = [
        (1001, 1, "a", None, 2026, 1000.0, "test", 100.0, 50.0, 150.0),  # far above: flagged excess
        (1002, 1, "b", None, 2026, 120.0, "test", 100.0, 120.0, 200.0),  # global sigma; equal to q10: inside
        (1003, 1, "c", None, 2026, 110.0, "test", 100.0, None, None),  # sigma 0, residual 10: flagged
        (1004, 1, "c", None, 2026, 100.0, "test", 100.0, 90.0, 99.0),  # sigma 0, no residual: not flagged
        (1005, 1, "z", None, 2026, 90.0, "test", -0.2, 0.0, 80.0),  # unseen process, negative prediction
    ]
    return spark.createDataFrame(rows + test, SCHEMA)


def test_scores_sigma_rules(spark):
    p = predictions(spark)
    got = {r.deal_id: r for r in scores(p).collect()}
    train = p.filter("split = 'train'").withColumn("r", F.col("minutes_total") - F.col("prediction_min"))
    sd_a = train.filter("process = 'a'").agg(F.stddev_samp("r")).collect()[0][0]
    sd_all = train.agg(F.stddev_samp("r")).collect()[0][0]
    assert got[1001].sigma == pytest.approx(sd_a) and not got[1001].sigma_is_global
    assert got[1001].flagged and got[1001].kind == "excess"
    assert got[1002].sigma == pytest.approx(sd_all) and got[1002].sigma_is_global
    assert got[1003].sigma == 0 and got[1003].z is None and got[1003].flagged and got[1003].kind == "excess"
    assert got[1004].z is None and not got[1004].flagged and got[1004].kind == "normal"
    assert got[1005].sigma_is_global and got[1005].z_floor == pytest.approx(0.2 / sd_all)


def test_log_scores_clip_negative_predictions(spark):
    got = {r.deal_id: r for r in log_scores(predictions(spark)).collect()}
    import math
    assert got[1005].residual_log == pytest.approx(math.log1p(90.0) - 0.0)


def test_interval_is_strict(spark):
    got = {r.deal_id: (r.outside, r.side) for r in interval_flags(predictions(spark)).collect()}
    assert got[1001] == (True, "above")
    assert got[1002] == (False, "inside")  # equal to q10 is inside
    assert got[1003] == (False, "inside")  # null bounds never flag
    assert got[1004] == (True, "above")
    assert got[1005] == (True, "above")
