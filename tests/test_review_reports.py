"""Reports over hand-made predictions; the expected values are worked out by hand.

All deals, verdicts and predictions here are made up for the test.
"""

import datetime as dt
import math
from statistics import stdev

import pytest
from dealclock.plans import model_jobs

TS = dt.datetime(2026, 5, 1, 12)
SIGMA = stdev([10, -10] * 10)
# deal, process, company, owner group, minutes; every prediction is 100
TEST_DEALS = [
    (1, "a", 7, "5", 100.0),
    (2, "a", 7, "5", 140.0),
    (3, "a", 7, "5", 60.0),
    (4, "a", 7, "5", 115.0),
    (5, "b", 7, "OTROS", 100.0),  # a process without training rows
    (6, "b", None, "OTROS", 130.0),
]
TRAIN_DEALS = [(100 + i, "a", 50 + i // 2, "5", 110.0 if i % 2 else 90.0) for i in range(20)]
VERDICTS = [
    (1, 1, "razonable", TS), (2, 1, "anomalo", TS + dt.timedelta(days=1)),  # the later one counts
    (3, 2, " Anomalo ", TS), (4, 3, "razonable", TS), (5, 4, "razonable", TS), (6, 5, "no_se", TS),
    (7, 999, "anomalo", TS),  # no such deal
]


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_levels_leave_out_the_own_target(spark):
    rows = [(1, 7, 0, 1.0), (2, 7, 1, 2.0), (3, None, 1, 6.0), (4, None, 2, 9.0), (5, 8, 2, 4.0)]
    train = spark.createDataFrame(rows, "deal_id long, company_id long, fold int, y_log double")
    level = {(r.fold, r.deal_id): (r.role, r.customer_te) for r in model_jobs.customer_levels(train, leave_one_out=True).collect()}
    # without a customer: the mean of the other fitted rows, 2, 9 and 4
    assert level[0, 3] == ("fit", 5.0) and level[1, 3] == ("eval", None) and level[1, 1] == ("fit", None)
    assert level[0, 1] == ("eval", 2.0) and level[3, 1] == ("fit", 2.0)
    plain = {(r.fold, r.deal_id): r.customer_te for r in model_jobs.customer_levels(train).collect()}
    assert plain[0, 3] == 21 / 4 and plain[3, 1] == 1.5


def test_trials_stop_at_the_first_that_reaches_the_target():
    mae = {"one": 95.0, "two": 98.0, "three": 90.0, "four": 50.0}
    tried = []
    log = model_jobs.run_trials(mae, lambda name: tried.append(name) or mae[name], reference=100.0, target_pct=10.0)
    assert tried == ["one", "two", "three"]  # the fourth never runs
    assert [(r[1], r[5], r[6]) for r in log] == [("one", False, False), ("two", False, False), ("three", True, True)]
    missed = model_jobs.run_trials(["one", "two"], mae.get, reference=100.0, target_pct=10.0)
    assert [r[6] for r in missed] == [True, False]  # none reaches it: the best is chosen
