import datetime as dt

from pyspark.sql import functions as F

from dealclock.operators import extract
from dealclock.sources.tables import Sources
from dealclock.streaming.incremental import CurrentDeals, DealFactsRefresher

SCHEMA = ("deal_id long, category_id long, stage_id string, company_id long, assigned_by_id long, closed string, "
          "date_create timestamp_ntz, closedate timestamp_ntz, date_modify timestamp_ntz")


def snap(deal, stage, modified_day):
    # made-up deal snapshots: same deal re-delivered with a later modification time
    t0 = dt.datetime(2025, 1, 1)
    return (deal, 1, stage, 7, 100, "N", t0, None, t0 + dt.timedelta(days=modified_day))


def test_merge_is_order_and_replay_independent(spark, tmp_path):
    rows = [snap(1, "C1:NEW", 1), snap(1, "C1:WON", 5), snap(1, "C1:WON", 5), snap(2, "C1:NEW", 2),
            snap(2, "C1:EXECUTING", 3), snap(3, "C1:LOSE", 9)]
    batches = [spark.createDataFrame(rows[:2], SCHEMA), spark.createDataFrame(rows[2:4], SCHEMA),
               spark.createDataFrame(rows[4:], SCHEMA)]
    results = []
    for order, name in (([0, 1, 2], "a"), ([2, 1, 0, 2, 1], "b")):
        table = CurrentDeals(spark, str(tmp_path / name))
        assert table.current().count() == 0
        applied = [table.apply(batches[i], i) for i in order]
        results.append(sorted(tuple(r) for r in table.current().collect()))
        if name == "b":
            assert applied == [True, True, True, False, False]
    assert results[0] == results[1]
    assert {(r[0], r[2]) for r in results[0]} == {(1, "C1:WON"), (2, "C1:EXECUTING"), (3, "C1:LOSE")}


def test_refreshed_facts_equal_those_of_all_rows(spark, data_root, tmp_path):
    s = Sources(spark, f"{data_root}/sf0.001")
    names = ("deal_categories", "deal_stages", "deal_fields", "field_enums", "companies", "task_links")
    refresher = DealFactsRefresher(spark, str(tmp_path), {t: s.table(t) for t in names})
    # a snapshot that takes its deal out of the time window, delivered after one that is in it
    first = s.crm_deals.filter("date_create >= '2025-02-01' and closed = 'Y'").orderBy("deal_id").limit(1)
    moved = first.withColumns({c: F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz") for c in ("date_create", "closedate")}).withColumn(
        "date_modify", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    half = lambda df, i: df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == i)
    applied = [refresher.apply(half(s.crm_deals, i), half(s.time_entries, i), i) for i in (0, 1, 1)]
    assert refresher.apply(moved, s.time_entries.limit(0), 2) and applied == [True, True, False]
    want = extract.deal_facts(s.crm_deals.unionByName(moved), s.deal_categories, s.deal_stages, s.deal_fields, s.field_enums,
                              s.companies, s.task_links, s.time_entries)
    got = refresher.current().select(*extract.DEAL_FACT_COLUMNS)
    want = want.select(*extract.DEAL_FACT_COLUMNS)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()
    assert got.join(first, "deal_id").count() == 0
