from pyspark.sql import functions as F

from dealclock.functions.links import link_prefix, parse_deal_id
from dealclock.operators.extract import deal_linked_tasks, multi_deal_tasks, single_link_tasks


def links_df(spark):
    # made-up link rows covering well-formed, repeated and malformed values
    rows = [
        (1, 10, 6, "D_1"), (2, 10, 6, "D_2"),  # two deals: dropped
        (3, 11, 6, "D_1"), (4, 11, 6, "D_1"),  # same deal twice: kept
        (5, 12, 6, "D_1"), (6, 12, 6, "CO_9"),  # deal and company: kept
        (7, 13, 6, "DX1"),  # not a deal link
        (8, 14, 6, "D_12x"),  # single value, but no parsable deal
        (9, 15, 5, "D_3"),  # other field: ignored by the CRM rule
        (10, 16, 6, " D_4"), (11, 17, 6, "d_5"), (12, 18, 6, "D_"),
    ]
    return spark.createDataFrame(rows, "link_id long, task_id long, field_id int, value string")


def test_parse_deal_id(spark):
    vals = ["D_12", "D_12x", "DX1", "D_", " D_1", "d_1", "D_007", "CO_9", None, "D_12\n"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = [r[0] for r in df.select(parse_deal_id("value")).collect()]
    assert got == [12, None, None, None, None, None, 7, None, None, None]


def test_link_prefix(spark):
    df = spark.createDataFrame([("D_1",), ("CO_7",), ("plain",), (" D_1",)], "value string")
    assert [r[0] for r in df.select(link_prefix("value")).collect()] == ["D", "CO", "plain", " D"]


def test_single_and_multi_link_tasks(spark):
    links = links_df(spark)
    single = {r.task_id: r.deal_id for r in single_link_tasks(links).collect()}
    assert single == {11: 1, 12: 1, 14: None, 18: None}
    assert {r.task_id for r in multi_deal_tasks(links).collect()} == {10}
    assert {r.task_id for r in deal_linked_tasks(links).collect()} == {10, 11, 12, 14, 18}
