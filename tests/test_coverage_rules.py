import datetime as dt

from dealclock.plans.discovery import raw_vs_dedup_coverage
from dealclock.sources.schemas import SOURCE_SCHEMAS


def test_entries_are_read_once_and_counted_by_both_rules(spark, tmp_path, capsys):
    # made-up log: entry 1 came twice; task 10 has two deal links, task 20 a link in another field, task 30 none
    day = dt.datetime(2025, 3, 1, 10)
    tables = {
        "time_entries": [(e, task, 7, seconds, day, day, "x")
                         for e, task, seconds in ((1, 10, 3600), (1, 10, 3600), (2, 20, 3600), (3, 30, 7200))],
        "task_links": [(1, 10, 6, "D_1"), (2, 10, 6, "D_2"), (3, 20, 9, "D_3"), (4, 30, 6, "CO_1")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = raw_vs_dedup_coverage(spark, str(tmp_path))
    found.explain()
    assert capsys.readouterr().out.count(",seconds:") == 1  # in the columns that scans read
    assert {(r.rule, r.link_state): (r.n_entries, r.hours) for r in found.collect()} == {
        ("raw", "with_deal"): (5, 5.0), ("raw", "without_deal"): (1, 2.0),
        ("dedup", "with_deal"): (1, 1.0), ("dedup", "without_deal"): (2, 3.0)}
