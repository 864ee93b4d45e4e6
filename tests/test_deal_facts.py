import datetime as dt

import pytest

from dealclock.operators.extract import deal_facts

T = dt.datetime


def tables(spark):
    # made-up CRM rows covering the edge cases of the fact table
    deals = spark.createDataFrame([
        # deal 1: category 0, two snapshots (the later one wins), a closing after start
        (1, 0, "EXECUTING", 10, 100, "N", T(2024, 12, 1), None, T(2024, 12, 2)),
        (1, 0, "WON", 10, 100, "Y", T(2024, 12, 1), T(2025, 2, 1), T(2025, 2, 2)),
        (1, 0, "WON", 10, 100, "Y", T(2024, 12, 1), T(2025, 2, 1), T(2025, 2, 2)),  # exact repeat
        # deal 2: category 7 with no catalogue row, unknown stage, no company, closed flag null
        (2, 7, "C7:ON_HOLD", None, 101, None, T(2025, 3, 1), None, T(2025, 3, 1)),
        # deal 3: created and closed before start: outside the window
        (3, 1, "C1:WON", 11, 100, "Y", T(2024, 5, 1), T(2024, 6, 1), T(2024, 6, 1)),
        # deal 4: company created after the deal (negative age), no custom fields
        (4, 1, "C1:NEW", 12, 100, "N", T(2025, 1, 5), None, T(2025, 1, 5)),
    ], "deal_id long, category_id long, stage_id string, company_id long, assigned_by_id long, closed string, "
       "date_create timestamp_ntz, closedate timestamp_ntz, date_modify timestamp_ntz")
    cats = spark.createDataFrame([(0, "General", 1), (1, "Tax filings", 2)], "category_id long, name string, sort int")
    stages = spark.createDataFrame([
        ("DEAL_STAGE", "WON", "Done", 4, "S"), ("DEAL_STAGE_1", "C1:WON", "Done", 4, "S"),
        ("DEAL_STAGE_1", "C1:NEW", "New", 1, None), ("DEAL_STAGE_1", "WON", "Wrong entity", 9, "F"),
    ], "entity_id string, status_id string, name string, sort int, semantics string")
    fields = spark.createDataFrame([(1, 7001, 7100, None, 9999), (2, 7002, None, 7200, None)],
                                   "deal_id long, uf_process long, uf_fiscal_year long, uf_period long, uf_filing long")
    enums = spark.createDataFrame([(7001, 411, " 507", 1), (7002, 411, "507", 2), (7100, 412, "2025 ", 1),
                                   (7200, 413, "1T", 1)], "enum_id long, user_field_id long, value string, sort int")
    companies = spark.createDataFrame([(10, T(2024, 11, 21), "A1", "SL", "North", None),
                                       (12, T(2025, 1, 15), "B2", "SL", "North", None)],
                                      "company_id long, date_create timestamp_ntz, tax_id string, company_type string, "
                                      "office string, group_id long")
    links = spark.createDataFrame([
        (1, 50, 6, "D_1"), (2, 51, 6, "D_1"), (3, 51, 6, "D_1"),  # task 51 repeats the same link
        (4, 52, 6, "D_1"), (5, 52, 6, "D_2"),  # multi-deal task: dropped
        (6, 53, 6, "D_2"), (7, 53, 6, "CO_10"),  # deal plus company link: kept
        (8, 54, 5, "D_4"),  # other field: not a CRM link
    ], "link_id long, task_id long, field_id int, value string")
    entries = spark.createDataFrame([
        (1, 50, 7, 600, T(2025, 1, 3, 9), T(2025, 1, 3, 10), None),
        (1, 50, 7, 600, T(2025, 1, 3, 9), T(2025, 1, 3, 10), None),  # exact repeat
        (2, 51, 8, 1200, T(2025, 1, 10, 9), T(2025, 1, 10, 10), None),
        (3, 51, 8, 0, T(2025, 1, 11, 9), T(2025, 1, 11, 10), None),  # zero seconds
        (4, 50, 7, 300, T(2024, 12, 30, 9), T(2025, 1, 2, 10), None),  # before start
        (5, 52, 9, 900, T(2025, 1, 12, 9), T(2025, 1, 12, 10), None),  # multi-deal task
        (6, 53, 9, 90, T(2025, 3, 2, 9), T(2025, 3, 2, 10), None),
        (7, 54, 9, 60, T(2025, 1, 6, 9), T(2025, 1, 6, 10), None),
    ], "entry_id long, task_id long, user_id long, seconds long, created_date timestamp_ntz, logged_at timestamp_ntz, "
       "comment_text string")
    return deals, cats, stages, fields, enums, companies, links, entries


def test_deal_facts_edge_cases(spark):
    f = {r.deal_id: r for r in deal_facts(*tables(spark), start="2025-01-01").collect()}
    assert set(f) == {1, 2, 4}
    d1, d2, d4 = f[1], f[2], f[4]
    assert (d1.pipeline, d1.stage, d1.semantics, d1.closed) == ("General", "Done", "S", "Y")
    assert (d1.process, d1.fiscal_year, d1.filing_type) == (" 507", "2025 ", None)
    assert d1.customer_age_days == 10
    assert (d1.n_tasks, d1.n_entries, d1.n_employees) == (2, 2, 2)
    assert d1.minutes_total == pytest.approx(30.0) and d1.minutes_max_entry == pytest.approx(20.0)
    assert (d1.first_entry_on, d1.last_entry_on) == (dt.date(2025, 1, 3), dt.date(2025, 1, 10))
    assert (d2.pipeline, d2.stage, d2.closed, d2.customer_age_days) == ("(cat 7)", None, "N", None)
    assert (d2.process, d2.period, d2.n_entries, d2.minutes_total) == ("507", "1T", 1, pytest.approx(1.5))
    assert (d4.stage, d4.customer_age_days, d4.n_tasks, d4.minutes_total, d4.first_entry_on) == ("New", -10, 0, 0.0, None)


def test_deal_facts_rejects_repeated_dimension_keys(spark):
    t = list(tables(spark))
    t[1] = t[1].unionByName(t[1])  # a repeated pipeline row would fan out the join
    with pytest.raises(ValueError):
        deal_facts(*t)
