"""Broadcast only under a proven row bound; checkpoints go to the session's shared folder."""

from dealclock.session import bounded_broadcast, checkpoint_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no size-based broadcast by Spark itself
    try:
        facts = spark.range(1000).selectExpr("id", "id % 3 AS k")
        dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
        within = facts.join(bounded_broadcast(dim, max_rows=3), "k")
        beyond = facts.join(bounded_broadcast(dim, max_rows=2), "k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


def test_checkpoint_root_is_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert checkpoint_root(spark) == root
