import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealclock.operators import models
from dealclock.operators.anomalies import z_flags
from dealclock.operators.folds import assign_folds
from dealclock.operators.metrics import error_metrics


def test_z_flags_boundaries(spark):
    # made-up residual/sigma pairs at the edges of the rule
    rows = [(3.0, 1.0), (-3.0, 1.0), (3.0001, 1.0), (5.0, 0.0), (0.0, 0.0), (1.0, None)]
    df = spark.createDataFrame(rows, "r double, s double")
    z, flagged, kind = z_flags(F.col("r"), F.col("s"))
    got = [(x.z, x.f, x.k) for x in df.select(z.alias("z"), flagged.alias("f"), kind.alias("k")).collect()]
    assert got[0] == (3.0, False, "normal")
    assert got[1] == (-3.0, False, "normal")
    assert got[2][1] is True and got[2][2] == "excess"
    assert got[3] == (None, True, "excess")  # sigma 0 with a residual
    assert got[4] == (None, False, "normal")
    assert got[5] == (None, False, "normal")


def test_error_metrics_inclusive_and_mape(spark):
    rows = [(10.0, 5.0), (0.0, 15.0), (100.0, 130.0), (50.0, 50.0)]
    df = spark.createDataFrame(rows, "y double, p double")
    m = df.agg(*error_metrics("p", "y")).collect()[0]
    assert m.mae == pytest.approx((5 + 15 + 30 + 0) / 4)
    assert m.within_5 == pytest.approx(50.0)
    assert m.within_15 == pytest.approx(75.0)
    assert m.within_30 == pytest.approx(100.0)
    assert m.mape == pytest.approx(100 * (0.5 + 0.3 + 0.0) / 3)


def test_folds_keep_customers_together_and_balance(spark):
    rows = [(i, (i % 23) if i % 11 else None) for i in range(400)]
    rows += [(1000 + i, 999) for i in range(40)]  # one large customer
    df = spark.createDataFrame(rows, "deal_id long, company_id long")
    f = assign_folds(df, "company_id", 4).cache()
    assert f.count() == df.count()
    per_cust = f.groupBy("company_id").agg(F.count_distinct("fold").alias("n")).filter("n > 1").count()
    assert per_cust == 0
    sizes = [r["count"] for r in f.groupBy("fold").count().collect()]
    largest = df.groupBy("company_id").count().agg(F.max("count")).collect()[0][0]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= largest


def test_rollup_dates(spark):
    from dealclock.operators.extract import deal_time_rollup
    rows = [(1, 7, 70, 1, 60, dt.date(2025, 1, 2)), (2, 7, 70, 2, 120, dt.date(2025, 1, 1)),
            (3, 7, 71, 1, 30, dt.date(2025, 1, 9))]
    df = spark.createDataFrame(rows, "entry_id long, deal_id long, task_id long, user_id long, seconds long, "
                                     "work_date date")
    r = deal_time_rollup(df).collect()[0]
    assert (r.n_tasks, r.n_entries, r.n_employees) == (2, 3, 2)
    assert r.minutes_total == pytest.approx(3.5) and r.minutes_max_entry == pytest.approx(2.0)
    assert (r.first_entry_on, r.last_entry_on) == (dt.date(2025, 1, 1), dt.date(2025, 1, 9))


def test_a_feature_without_training_values_is_left_out(spark):
    rows = [(i, "a", None, float(i % 5), float(i % 5)) for i in range(60)]
    train = spark.createDataFrame(rows, "deal_id long, process string, customer_median_hist double, campaign_count double, y_log double")
    spec = models.ModelSpec("tiny", "linear", features=("process", "customer_median_hist", "campaign_count"), params={"regParam": 1e-6})
    got = models.predict_minutes(models.fit(spec, train), train, ["y_log"]).collect()
    assert all(abs(r.prediction_log - r.y_log) < 0.01 for r in got)
