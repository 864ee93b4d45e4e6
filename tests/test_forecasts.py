"""Forecasts and billing outliers on hand-made rows; all deals and customers are made up for the test."""

import datetime as dt

import pytest

from dealclock.plans.forecast_jobs import calibrated_ranges, campaign_workload, open_deal_features

DAY = dt.date(2026, 3, 10)
FACTS = ("deal_id long, company_id long, process string, fiscal_year string, created_on date, closed_on date, "
         "minutes_total double, customer_age_days int, pipeline string, closed string, semantics string")
PAST = ("deal_id long, company_id long, process string, fiscal_year double, fiscal_quarter string, created_on date, "
        "closed_on date, minutes_total double")


def test_open_deals_see_only_earlier_closings(spark):
    facts = spark.createDataFrame([
        (1, 7, "a", " 2025 ", DAY, None, 999.0, 5, "Tax filings", "N", None),
        (2, None, None, "n/a", DAY, None, 0.0, None, "Tax filings", "N", None),
        (3, 7, "a", "2025", DAY, None, 1.0, 5, "Tax filings", "Y", "S"),  # done
        (4, 7, "a", "2025", DAY, None, 1.0, 5, "Bookkeeping", "N", None),
    ], FACTS)
    before, later = DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=1)
    past = spark.createDataFrame([
        (10, 7, "a", 2025.0, "1T", before, before, 10.0),
        (11, 7, "a", 2025.0, "1T", DAY, DAY, 500.0),  # created the same day, closed too late to count as history
        (12, 8, "a", 2025.0, "1T", before, before, 30.0),
        (13, 8, "a", 2025.0, "1T", later, later, 700.0),
    ], PAST)
    rows = {r.deal_id: r for r in open_deal_features(facts, past).collect()}
    assert rows.keys() == {1, 2}
    one, two = rows[1], rows[2]
    assert (one.fiscal_year, one.fiscal_quarter, one.prior_customer_deals, one.customer_median_hist) == (2025.0, "1T", 1.0, 10.0)
    assert (one.process_median_hist, one.campaign_count, one.first_time_customer_process) == (20.0, 4, 0.0)
    assert (two.fiscal_year, two.prior_customer_deals, two.process_median_hist, two.campaign_count) == (None, 0.0, None, 1)


def test_campaign_workload(spark):
    rows = [("a", 2025.0, "1T", 60.0, 30.0, 6.0), ("a", 2025.0, "1T", -5.0, 30.0, 0.0), (None, None, "1T", 120.0, 60.0, 0.0)]
    got = {r.process: r for r in campaign_workload(spark.createDataFrame(
        rows, "process string, fiscal_year double, fiscal_quarter string, prediction_min double, median_min double, "
              "minutes_logged double")).collect()}
    assert (got["a"].n_deals, got["a"].hours_expected, got["a"].hours_by_median) == (2, 1.0, 1.0)
    assert got["a"].hours_logged == pytest.approx(0.1) and got[None].hours_expected == 2.0


def test_few_earlier_deals_give_plain_percentiles(spark):
    earlier = spark.createDataFrame([(i, DAY, float(i)) for i in range(1, 101)], "deal_id long, closed_on date, minutes_total double")
    rows = spark.createDataFrame([(1000,)], "deal_id long")
    assert tuple(calibrated_ranges(earlier, rows).first()) == (1000, 10.0, 90.0)
    assert tuple(calibrated_ranges(earlier.limit(0), rows).first()) == (1000, None, None)
