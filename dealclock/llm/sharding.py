"""Reproducible shuffle into shards by a Feistel permutation of global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUNDS = 4
#: Steps of cycle walking.  A walk stays in the few numbers (fewer than the root
#: of the row count) that lie beyond the last row, so it never needs this many.
WALK = 64


def number_rows(df: DataFrame, key: Column, order: list[Column], groups: int = 4096) -> DataFrame:
    """`df` plus `_row` (0, 1, 2, ... over all rows) and `_rows` (their number).

    Rows are dealt into `groups` by a hash of `key`, numbered inside their group
    by `order`, and shifted by the sizes of the groups before it.  The numbers
    depend on the rows alone, not on partitions or files.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups)).alias("_group")
    sizes = df.select(group).groupBy("_group").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_rows"))
    local = F.row_number().over(Window.partitionBy("_group").orderBy(*order)) - 1
    return (df.select("*", group).withColumn("_local", local)
            .join(F.broadcast(offsets), "_group")  # at most `groups` rows
            .withColumn("_row", F.col("_before") + F.col("_local")).drop("_group", "_local", "_before"))


def permuted(row: Column, rows: Column, seed: int) -> Column:
    """Position of row number `row` in a pseudo-random order of `rows` rows; each position is taken once."""
    width = F.greatest(F.ceil(F.sqrt(rows.cast("double"))), F.lit(1)).cast("long")
    height = F.ceil(rows / width).cast("long")

    def once(x: Column) -> Column:
        # a number is a pair (left < width, right < height); each round shifts one half by a hash of the other
        left, right = x % width, F.floor(x / width).cast("long")
        for i in range(0, ROUNDS, 2):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(i), F.lit(seed)), width), width)
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(i + 1), F.lit(seed)), height), height)
        return right * width + left

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), once(row), lambda x, _: F.when(x < rows, x).otherwise(once(x)),
        lambda x: F.when(x < rows, x).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long")))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0, id_col: str = "doc_id",
                    order: list[str] | None = None) -> DataFrame:
    """`docs` plus `shard` (0 to `shards` - 1) and `slot` (0, 1, 2, ... inside the shard).

    Shard sizes differ by one row at most, whatever the texts.  The place of row
    number i is computed from i, the row count and the seed alone.  Rows with a
    null or repeated id are kept and placed too; rows with the same id may swap places.
    Existing columns `shard` and `slot` are replaced, all others kept.  An empty table stays empty.
    """
    field = lambda c: F.col("doc").getField(c)
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("doc"))  # so that its columns meet no others
    numbered = number_rows(rows, field(id_col), [field(c) for c in order or [id_col]])
    at = permuted(F.col("_row"), F.col("_rows"), seed)
    return numbered.select("doc", at.alias("at")).select(
        "doc.*", (F.col("at") % shards).cast("int").alias("shard"), F.floor(F.col("at") / shards).cast("long").alias("slot"))
