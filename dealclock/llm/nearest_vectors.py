"""Approximate nearest neighbours by cosine: inverted lists, scanned by as many dimensions as needed.

On unit vectors the largest cosine is the smallest distance.  Vectors are dealt to
lists by their nearest centroid.  A query knows its nearest vectors in a sample,
which bound how far its true neighbours lie; it probes a list if the plane that
parts the list from its own is within a share of that bound.  In a list, query
and vectors are turned by a random rotation, which spreads their differences
evenly over all dimensions.  Block by block of dimensions, a vector is given up
as soon as its distance so far, scaled up, is too large to be chance.  What is
left is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.llm.embedding_join import unit_rows
from dealclock.llm.tables import saved

#: The sample that centroids and bounds come from: rows, and numbers in all.
SAMPLE_ROWS, SAMPLE_NUMBERS = 1 << 14, 1 << 22
LIST_ROWS = 1024
MAX_LISTS = 1024
#: Most vectors and most queries that one task compares.
BLOCK_ROWS = 8192
DIMENSIONS_AT_ONCE = 16
#: How many standard deviations of a random direction a search allows for: in the choice of lists, and in a partial distance.
LIST_DEVIATIONS = 3.0
SCAN_DEVIATIONS = 2.1
SLACK = 1e-4
PROBE = ["id", "size", "list", "bound", "found", "score"]


def fit_centroids(units: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of unit vectors by a few rounds of k-means, from evenly spaced vectors on."""
    centroids = units[:: max(1, len(units) // lists)][:lists].copy()
    for _ in range(rounds):
        home = (units @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in each task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of `a` with the same row of `b`."""
    return np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def best(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each query, ties to the smaller id; in the order of queries and ranks."""
    order = np.lexsort((ids, -scores, queries))
    first = np.flatnonzero(np.diff(queries[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[rank < k]


def scan(queries: np.ndarray, vectors: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, vector) whose squared distance may be within `limit`, one number per query.

    Both sides are rotated.  After d of D dimensions, a pair stays if its squared
    distance so far, times D / d, is at most the limit times (1 + deviations / sqrt(d)) squared.
    """
    size = queries.shape[1]
    q = v = None
    for at in range(0, size, DIMENSIONS_AT_ONCE):
        a, b = (x[:, at:at + DIMENSIONS_AT_ONCE] for x in (queries, vectors))
        seen = min(at + DIMENSIONS_AT_ONCE, size)
        allowed = limit * (seen / size) * (1 + SCAN_DEVIATIONS / np.sqrt(seen)) ** 2 if seen < size else limit
        if q is None:
            apart = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
            q, v = np.nonzero(apart <= allowed[:, None] + SLACK)
            apart = apart[q, v]
        else:
            apart = apart + ((a[q] - b[v]) ** 2).sum(axis=1)
            stay = apart <= allowed[q] + SLACK
            q, v, apart = q[stay], v[stay], apart[stay]
    return q, v


def usable(vector: Column) -> Column:
    """A vector that has a direction: not null, empty or zero, and all its numbers finite."""
    return F.coalesce((F.size(vector) > 0) & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors nearest to each query by cosine: `query_id`, `rank` from 1, the vector's id, and `score`.

    Both tables have an id and a vector; a query's own id is left out of its
    results.  Ties go to the smaller id.  All `k` are found where there are as many,
    but some may not be the nearest: the search is approximate.  Scores are exact,
    in double precision.  Rows without an id or whose vector is null, empty or
    zero, or holds null or non-finite numbers take no part.  Vectors of another
    length than the query are not compared.
    """
    wide = lambda df: df.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v")).filter(
        F.col("id").isNotNull() & usable(F.col("v")))
    # a query never needs more than k + 1 copies of a vector
    copies = Window.partitionBy(F.xxhash64("v"), "v").orderBy("id")
    rows = saved(wide(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
                 .withColumn("size", F.size("v")))
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}  # one row per length of vectors
    samples, centroids = {}, {}
    for size, n in counts.items():
        sample = rows.filter(F.col("size") == size).orderBy(F.xxhash64("id"), "id").limit(
            min(SAMPLE_ROWS, max(k + 1, SAMPLE_NUMBERS // size))).select("id", "v").toArrow().combine_chunks()
        v = sample.column("v").chunk(0).flatten().to_numpy().reshape(len(sample), size)
        samples[size] = sample.column("id").to_numpy(), v
        centroids[size] = fit_centroids(unit_rows(v, len(v)), min(MAX_LISTS, 1 + n // LIST_ROWS))

    def to_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                units = unit_rows(np.concatenate(part["v"].to_numpy()), len(part))
                yield part[["id"]].assign(size=size, list=(units @ centroids[size].T).argmax(axis=1))

    def to_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each query its finds in the sample, and the lists to probe with the bound on the squared distance."""
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                if size not in samples:
                    continue
                sampled, given = samples[size]
                units, middle = unit_rows(given, len(given)), centroids[size]
                between = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 1e-12))
                for at in range(0, len(part), 256):
                    ids = part["id"].to_numpy()[at:at + 256]
                    asked = np.stack(part["v"].to_numpy()[at:at + 256])
                    own = unit_rows(asked, len(asked))
                    dots = np.where(sampled == ids[:, None], -2, own @ units.T)
                    few = dots.shape[1] <= k  # then every vector is a candidate
                    level = np.full(len(ids), -1.0) if few else np.partition(dots, -k, axis=1)[:, -k]
                    q, c = np.nonzero(dots >= level[:, None] - 1e-12)
                    scores = cosines(asked[q], given[c])
                    top = best(scores, q, sampled[c], k)
                    yield pd.DataFrame({"id": ids[q[top]], "found": sampled[c[top]], "score": scores[top]}).reindex(columns=PROBE)
                    dots = own @ middle.T
                    gap = (dots.max(axis=1, keepdims=True) - dots) / between[dots.argmax(axis=1)]
                    bound = 2 - 2 * level
                    near = gap <= min(1, LIST_DEVIATIONS / np.sqrt(size)) * np.sqrt(bound)[:, None] + SLACK
                    q, lists = np.nonzero(near | few)
                    yield pd.DataFrame({"id": ids[q], "size": size, "list": lists, "bound": bound[q]}).reindex(columns=PROBE)

    homes = saved(rows.select("id", "v").mapInPandas(to_lists, "id long, size int, list int"))
    asked = saved(wide(queries))
    first = saved(asked.mapInPandas(to_probes, "id long, size int, list int, bound double, found long, score double"))
    probes = first.filter("list is not null").select("id", "size", "list", "bound")
    parts = lambda df, name: df.groupBy("size", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    blocks = F.broadcast(parts(homes, "parts").join(parts(probes, "chunks"), ["size", "list"]))  # at most MAX_LISTS rows a size
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    inside = homes.join(blocks, ["size", "list"]).select(
        "id", "size", "list", deal("parts").alias("i"), spread("chunks").alias("j"), F.lit(None).cast("double").alias("bound"))
    asking = probes.join(blocks, ["size", "list"]).select(
        "id", "size", "list", spread("parts").alias("i"), deal("chunks").alias("j"), "bound")

    def search(block: pa.Table) -> pa.Table:
        v = block.column("v").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        turned = (unit_rows(v, len(v)) @ rotation(v.shape[1])).astype(np.float32)
        ids, bound = block.column("id").to_numpy(), block.column("bound").to_numpy()
        asks, given = np.flatnonzero(~np.isnan(bound)), np.flatnonzero(np.isnan(bound))
        found = []
        for at in range(0, len(asks), 256):
            some = asks[at:at + 256]
            limit, kept = bound[some], (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
            for start in range(0, len(given), 1024):
                here = given[start:start + 1024]
                q, c = scan(turned[some], turned[here], limit)
                other = ids[some[q]] != ids[here[c]]
                q, c = q[other], here[c[other]]
                q, c, scores = (np.concatenate(x) for x in zip(kept, (q, c, cosines(v[some[q]], v[c])), strict=True))
                top = best(scores, q, ids[c], k)
                kept = q[top], c[top], scores[top]
                counts = np.bincount(kept[0], minlength=len(some))
                full = np.flatnonzero(counts == k)
                limit[full] = np.minimum(limit[full], 2 - 2 * kept[2][np.cumsum(counts)[full] - 1])
            found.append((ids[some[kept[0]]], ids[kept[1]], kept[2]))
        return pa.table(dict(zip(["id", "found", "score"], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    finds = (inside.join(rows.select("id", "v"), "id").unionByName(asking.join(asked, "id"))
             .groupBy("size", "list", "i", "j").applyInArrow(search, "id long, found long, score double")
             .unionByName(first.filter("found is not null").select("id", "found", "score")))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "found"))
    return (finds.groupBy("id", "found").agg(F.max("score").alias("score")).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score"))
