"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.llm.tables import saved

#: Groups of one source and size class, so that no source is numbered in one task.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space (ASCII) characters; 0 for null."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(squeezed, " \t\n\x0b\f\r", "")).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeat: float) -> DataFrame:
    """Columns `_source`, `source_size` and `target` from one row per source (`_source`, `_null`, `source_size`).

    Sources in code-point order, null last, take `weights` in turn.  Together the
    targets are `share` of all sizes.  A target stops at `max_repeat` times its
    source's size and the excess goes to the others by weight: with sources
    sorted by limit / weight, those that stop come first.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(Window.orderBy("_null", "_source")) - 1
    weighted = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * max_repeat
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_w"), "_null", "_source")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))) / (
        F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(earlier), F.lit(0.0)))
    levels = (weighted.withColumn("_limit", limit).withColumn("_level", level)
              .withColumn("_fits", F.col("_level") * F.col("_w") <= F.col("_limit"))
              .withColumn("_final", F.min(F.when(F.col("_fits"), F.struct(F.col("_limit") / F.col("_w"), "_level")))
                          .over(everything)["_level"]))
    return levels.select("_source", "source_size", F.least(
        F.col("_limit"), F.coalesce(F.col("_final") * F.col("_w"), F.col("_limit"))).alias("target"))


def _taken(docs: DataFrame, weights: list[float], share: float = 1.5, max_repeat: float = 2.0, seed: int = 0,
           id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """Each row of `docs` as the struct `doc`, with `size`, `source_size`, `target` and `copies`."""
    sized = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).isNull().alias("_null"),
        F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("")).alias("_source"),
        (word_count(F.col("text")) if size is None else size).alias("size")).withColumn(
        "class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)).cast("int"))
    group = ["_source", "class", "part"]
    groups = saved(sized.groupBy(*group, "_null").agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    targets = source_targets(groups.groupBy("_source", "_null").agg(F.sum("size").alias("source_size")),
                             weights, share, max_repeat)
    before = Window.partitionBy("_source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    laid = (groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(targets, "_source")
            .select(*group, "before", "source_size", "target",
                    F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed + 1)), F.lit(1 << 20)) / float(1 << 20)
    position = F.row_number().over(Window.partitionBy(*group).orderBy("size", "id")) + F.col("before")
    upto = lambda at: F.floor(at * F.col("rate") + F.col("offset"))
    return (sized.join(laid, group).withColumn("at", position).withColumn("offset", offset)
            .select("doc", "size", "source_size", "target", (upto(F.col("at")) - upto(F.col("at") - 1)).cast("int").alias("copies")))


def copies_to_take(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """`docs` plus `size`, `source_size`, `target` and `copies`, the times the mix takes the document.

    Each document is expected target / source size times.  Documents of a source
    are laid out by size class, their expected copies summed up, one random
    offset added, and a copy is taken for each whole number that is crossed.  So
    every size class is taken in proportion and a source's words come near its
    target.  A null source is a source of its own; a text without words has size
    0 and is taken like the others.  Equal sizes are laid out by id; rows equal in
    both may swap places.  Columns of those four names are replaced, all others kept.

    Options: `share` of all sizes to take, `max_repeat` of a source, `seed`,
    `id_col`, `source_col`, and `size`, a column to use instead of the number of words.
    """
    added = ["size", "source_size", "target", "copies"]
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added]
    return _taken(docs, weights, **options).select(*kept, *added)


def mix_sources(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mixed corpus: each document as often as `copies_to_take` says, with the columns of `docs` unchanged."""
    taken = _taken(docs, weights, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
