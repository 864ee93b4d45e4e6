"""Group k-fold assignment: every group (customer) lands in exactly one fold.

Groups are ranked by size (desc, then key) and dealt to folds in snake order
(0,1,2,3,3,2,1,0,...), which keeps fold row counts within the largest group
size of each other.  The global rank is built without a single-partition
window: rank = groups in larger size classes + rank inside the size class,
and inside a size class the groups are spread over hash buckets whose offsets
come from small aggregates.  Null groups are pooled into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NULL_GROUP = -1


def snake_fold(rank, k: int):
    pos = F.pmod(rank, F.lit(2 * k))
    return F.when(pos < k, pos).otherwise(F.lit(2 * k - 1) - pos).cast("int")


def balanced_group_folds(df: DataFrame, group: str, k: int = 4, hash_buckets: int = 64) -> DataFrame:
    """Fold (0..k-1) per distinct group value: columns `group`, `fold`."""
    g = F.coalesce(F.col(group), F.lit(NULL_GROUP))
    sizes = df.groupBy(g.alias("_g")).agg(F.count("*").alias("_size")).withColumn(
        "_hb", F.pmod(F.xxhash64("_g"), F.lit(hash_buckets))
    )
    # groups in strictly larger size classes
    per_size = sizes.groupBy("_size").agg(F.count("*").alias("_ns"))
    size_off = per_size.select(
        "_size",
        (F.sum("_ns").over(Window.orderBy(F.col("_size").desc())) - F.col("_ns")).alias("_size_off"),
    )
    # groups in earlier hash buckets of the same size class
    per_bucket = sizes.groupBy("_size", "_hb").agg(F.count("*").alias("_nb"))
    bucket_off = per_bucket.select(
        "_size", "_hb",
        (F.sum("_nb").over(Window.partitionBy("_size").orderBy("_hb")) - F.col("_nb")).alias("_bucket_off"),
    )
    ranked = (
        sizes.join(size_off, "_size").join(bucket_off, ["_size", "_hb"])
        .withColumn("_r", F.row_number().over(Window.partitionBy("_size", "_hb").orderBy("_g")) - 1)
        .withColumn("_rank", F.col("_size_off") + F.col("_bucket_off") + F.col("_r"))
    )
    return ranked.select(
        F.when(F.col("_g") == NULL_GROUP, F.lit(None).cast("bigint")).otherwise(F.col("_g")).alias(group),
        snake_fold(F.col("_rank"), k).alias("fold"),
    )


def assign_folds(df: DataFrame, group: str, k: int = 4) -> DataFrame:
    """`df` with a `fold` column; null groups share one fold."""
    folds = balanced_group_folds(df, group, k).withColumnRenamed(group, "_fold_group")
    return df.join(folds, F.col(group).eqNullSafe(F.col("_fold_group")), "left").drop("_fold_group")
