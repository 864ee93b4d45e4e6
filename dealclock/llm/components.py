"""Connected components of a large graph, as joins and aggregates over its edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns `id` and `component` (smallest id reachable) for each node but the smallest of its component.

    `edges` has the columns `a` and `b` (long); order, repeats and self-loops
    don't matter.  Each round points every node at its smallest neighbour and
    hands its other smaller neighbours on to that one; edges never grow in
    number.  When each node has one smaller neighbour left, the chains of these
    pointers are halved until all end at a root.
    """
    edges = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct())
    while True:
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        if lowest.filter("n > 1").isEmpty():
            break
        passed_on = edges.join(lowest.filter("n > 1").select("u", "m"), "u", "left").select(
            F.when(F.col("m").isNull() | (F.col("v") == F.col("m")), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.coalesce("m", "v").alias("v"))
        edges = saved(passed_on.distinct())
    parents = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    while True:
        above = parents.select(F.col("id").alias("component"), F.col("component").alias("higher"))
        jumped = saved(parents.join(above, "component", "left").select(
            "id", F.coalesce("higher", "component").alias("component"), F.col("higher").isNotNull().alias("moved")))
        parents = jumped.select("id", "component")
        if jumped.filter("moved").isEmpty():
            return parents
