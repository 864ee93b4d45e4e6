import datetime as dt
import random

import numpy as np
import pytest

from dealclock.operators.history import as_of_history, inclusive_running_count


def make_rows(seed, n, n_keys, hot_share=0.4):
    rnd = random.Random(seed)
    base = dt.date(2025, 1, 1)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < hot_share else rnd.randint(1, n_keys)
        if rnd.random() < 0.05:
            key = None  # null keys never have history
        created = base + dt.timedelta(days=rnd.randint(0, 60))
        closed = created + dt.timedelta(days=rnd.randint(0, 20)) if rnd.random() < 0.9 else None
        rows.append((i, key, created, closed, float(rnd.randint(1, 50))))
    # a closing on the same day as another row's creation must not count
    rows.append((n, 1, base + dt.timedelta(days=10), base + dt.timedelta(days=12), 7.0))
    rows.append((n + 1, 1, base + dt.timedelta(days=12), base + dt.timedelta(days=13), 9.0))
    return rows


def brute(rows):
    out = {}
    for _i, k, created, _c, _v in rows:
        if k is None:
            continue
        vals = [v for (_j, k2, _c2, closed, v) in rows if k2 == k and closed is not None and closed < created]
        out[(k, created)] = (len(vals), float(np.median(vals)) if vals else None)
    return out


@pytest.mark.parametrize("strategy", ["bucketed", "window"])
def test_as_of_history_matches_brute_force(spark, strategy):
    rows = make_rows(7, 300, 12)
    df = spark.createDataFrame(rows, "id long, k long, created date, closed date, v double")
    got = as_of_history(df, ["k"], "created", "closed", "v", median_strategy=strategy).collect()
    exp = brute(rows)
    assert len(got) == len(exp)
    for r in got:
        n, med = exp[(r.k, r.created)]
        assert r.n_prior == n
        if med is None:
            assert r.median_prior is None
        else:
            assert r.median_prior == pytest.approx(med)


@pytest.mark.parametrize("buckets", [2, 4, 50])
def test_any_number_of_value_ranges_is_exact(spark, buckets):
    from dealclock.operators.history import DAY, QDAY, day_number, expanding_median_bucketed
    from pyspark.sql import functions as F

    rows = make_rows(11, 400, 3, hot_share=0.7)
    df = spark.createDataFrame(rows, "id long, k long, created date, closed date, v double").filter("k is not null")
    ev = df.filter("closed is not null").select("k", day_number("closed").alias(DAY), "v")
    qs = df.select("k", day_number("created").alias(QDAY)).distinct()
    got = expanding_median_bucketed(ev, qs, ["k"], "v", buckets=buckets).withColumn(
        "created", F.date_from_unix_date(QDAY)).collect()
    exp = brute(rows)
    for r in got:
        med = exp[(r.k, r.created)][1]
        assert (r.median is None and med is None) or r.median == pytest.approx(med)


def test_inclusive_running_count_counts_peers(spark):
    # made-up campaign rows: two on the same day both count each other; null years pool
    rows = [("p", None, "1T", dt.date(2025, 1, 5)), ("p", None, "1T", dt.date(2025, 1, 5)),
            ("p", None, "1T", dt.date(2025, 1, 7)), ("p", 2025.0, "1T", dt.date(2025, 1, 7))]
    df = spark.createDataFrame(rows, "process string, year double, q string, created date")
    got = {(r.year, r.created): r.n for r in inclusive_running_count(df, ["process", "year", "q"], "created").collect()}
    assert got == {(None, dt.date(2025, 1, 5)): 2, (None, dt.date(2025, 1, 7)): 3, (2025.0, dt.date(2025, 1, 7)): 1}


def test_string_keys_and_keys_without_queries(spark):
    rows = [(i, None if k is None else f"key-{k}", c, d, v) for i, k, c, d, v in make_rows(5, 250, 6)]
    # a key whose closings all come after its only creation day: values, but nothing asked of them
    rows += [(900, "late", dt.date(2025, 1, 1), dt.date(2025, 3, 1), 5.0),
             (901, "late", dt.date(2025, 1, 1), dt.date(2025, 3, 2), 6.0)]
    df = spark.createDataFrame(rows, "id long, k string, created date, closed date, v double")
    got = as_of_history(df, ["k"], "created", "closed", "v").collect()
    exp = brute(rows)
    assert len(got) == len(exp)
    for r in got:
        n, med = exp[(r.k, r.created)]
        assert r.n_prior == n
        assert (r.median_prior is None and med is None) or r.median_prior == pytest.approx(med)


@pytest.mark.parametrize("busy_from", [0, 40, 10_000])
def test_busy_keys_get_the_same_medians(spark, busy_from):
    from dealclock.operators.history import DAY, QDAY, day_number, expanding_median_split
    from pyspark.sql import functions as F

    rows = make_rows(13, 300, 5)  # one key holds 40 % of the rows
    df = spark.createDataFrame(rows, "id long, k long, created date, closed date, v double").filter("k is not null")
    events = df.filter("closed is not null").select("k", day_number("closed").alias(DAY), "v")
    queries = df.select("k", day_number("created").alias(QDAY)).distinct()
    got = expanding_median_split(events, queries, ["k"], "v", busy_from=busy_from).withColumn(
        "created", F.date_from_unix_date(QDAY)).collect()
    assert {(r.k, r.created): r.median for r in got} == {k: median for k, (_, median) in brute(rows).items()}


def test_medians_do_not_repeat_the_work_above_them(spark, capsys):
    from dealclock.operators.history import DAY, QDAY, expanding_median_bucketed
    from pyspark.sql import functions as F

    # most values lie close together, far from a few others; some are negative
    day, key = (F.col("id") % 40).cast("int"), F.col("id") % 2
    far = F.when(F.col("id") % 97 == 0, 1e12).when(F.col("id") % 89 == 0, -5.0)
    events = spark.range(1000).select(key.alias("k"), day.alias(DAY), F.coalesce(far, 100 + F.col("id") / 1e6).alias("v"))
    queries = spark.range(84).select(key.alias("k"), F.floor(F.col("id") / 2).cast("int").alias(QDAY))
    rows = events.collect()
    medians = expanding_median_bucketed(events, queries, ["k"], "v", buckets=8)
    for r in medians.collect():
        earlier = [e.v for e in rows if e.k == r.k and e[DAY] < r[QDAY]]
        assert r["median"] == (pytest.approx(float(np.median(earlier)), rel=1e-12) if earlier else None)
    medians.explain()
    assert capsys.readouterr().out.count("Range (") <= 2
