"""Feature-table options: campaign count of null fiscal years, rare-owner folding fitted on train."""

from collections import Counter

from pyspark.sql import functions as F

from dealclock.operators.features import OTHER_GROUP, RARE_OWNER_MIN, TRAIN_LAST_YEAR, feature_table, label_number
from dealclock.plans.context import context


def test_null_year_zero_changes_only_null_years(spark, sf001):
    facts = context(spark, sf001).deal_facts()
    pool = {r.deal_id: r for r in feature_table(facts).collect()}
    zero = {r.deal_id: r for r in feature_table(facts, null_year="zero").collect()}
    assert pool.keys() == zero.keys()
    assert any(r.fiscal_year is None for r in pool.values())
    for k, r in zero.items():
        if r.fiscal_year is None:
            assert r.campaign_count == 0
        else:
            assert r.campaign_count == pool[k].campaign_count


def test_owner_folding_fitted_on_train_rows(spark, sf001):
    facts = context(spark, sf001).deal_facts()
    ft = feature_table(facts, owner_fit_on="train")
    owners = {r.deal_id: r.owner_id for r in facts.select("deal_id", "owner_id").collect()}
    rows = ft.select("deal_id", "close_year", "owner_group").collect()
    train_n = Counter(owners[r.deal_id] for r in rows if r.close_year <= TRAIN_LAST_YEAR)
    for r in rows:
        o = owners[r.deal_id]
        if o is None:
            assert r.owner_group is None
        elif train_n[o] < RARE_OWNER_MIN:
            assert r.owner_group == OTHER_GROUP
        else:
            assert r.owner_group == str(o)
    assert ft.filter(F.col("owner_group") == OTHER_GROUP).count() > 0


def test_only_numbers_are_fiscal_years(spark):
    labels = {" 2025 ": 2025.0, "2024d": None, "2024f": None, "n/a": None, "": None, None: None, "2025.0": 2025.0, "-1e3": -1000.0,
              "NaN": None, "Infinity": None}
    rows = spark.createDataFrame([(k,) for k in labels], "label string").select("label", label_number(F.col("label")).alias("n"))
    assert {r.label: r.n for r in rows.collect()} == labels
