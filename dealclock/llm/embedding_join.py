"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine of at least `t` is a distance of at most
r = sqrt(2 - 2t).  Each vector belongs to the cell of its nearest pivot.  By the
triangle inequality, a vector can only have a neighbour in another pivot's cell
if it lies within r of the plane between the two pivots; it is copied to those
cells.  A cell then holds every neighbour of its own vectors, so cells are joined
one by one, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.llm.components import connected_components
from dealclock.llm.tables import saved

#: Rows of one side of a block; vectors per pivot.
BLOCK_ROWS = 8192
PER_PIVOT = 8192
MAX_PIVOTS = 2048
#: Single precision errs by less than this in the dot product of two unit vectors.
SLACK = 1e-4


def unit_rows(flat: np.ndarray, n: int) -> np.ndarray:
    """Rows of a flat array at length 1, in double precision."""
    rows = flat.reshape(n, -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pivot_distances(pivots: np.ndarray) -> np.ndarray:
    """Distance of each pair of pivots.  Too large a distance only copies more, so very small ones are rounded up."""
    return np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))


def cells_of(units: np.ndarray, pivots: np.ndarray, between: np.ndarray, radius: float) -> np.ndarray:
    """For each vector and pivot: 2 for the vector's own cell, 1 for a cell it is copied to, else 0."""
    dots = units @ pivots.T
    home = dots.argmax(axis=1)
    # distance to the plane between the two pivots; the squares' difference is twice that of the dot products
    to_plane = (dots.max(axis=1, keepdims=True) - dots) / between[home]
    cells = (to_plane <= radius + SLACK).astype(np.int8)
    cells[np.arange(len(units)), home] = 2
    return cells


def join_block(own: np.ndarray, other: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (own, other) of unit vectors whose cosine is at least `cosine`."""
    a, b = [], []
    other32 = other.astype(np.float32).T
    for at in range(0, len(own), 1024):
        i, j = np.nonzero(own[at:at + 1024].astype(np.float32) @ other32 >= cosine - SLACK)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)] + at, j[k:k + (1 << 16)]
            sure = np.einsum("ij,ij->i", own[x], other[y]) >= cosine
            a.append(x[sure])
            b.append(y[sure])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int), np.zeros(0, int))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per row of `vectors`: id, `n_links`, `component_id` and `kept`.

    `n_links` counts the other vectors at a cosine of at least `cosine`;
    `component_id` is the smallest id reachable over such links and `kept` says
    whether it is the vector's own.  Vectors that are null, empty or zero, or hold
    null or non-finite numbers, link with nothing, as do rows without an id.  Vectors of different length
    don't link.  Equal vectors are joined once and their links counted for each.
    """
    spark = vectors.sparkSession
    v = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col(id_col).isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.xxhash64(vector_col)).alias("h"),
                          F.when(usable, v).alias("v"))
    distinct = saved(rows.filter("v is not null").groupBy("h", "v").agg(F.min("id").alias("rep"),
                                                                       F.count("*").alias("n")))
    n = distinct.count()
    radius = float(np.sqrt(2 - 2 * cosine))
    k = min(MAX_PIVOTS, -(-n // PER_PIVOT))
    picked = [r.v for r in distinct.orderBy(F.xxhash64("rep")).limit(k).select("v").collect()]
    by_length = {size: unit_rows(np.array([p for p in picked if len(p) == size]).ravel(),
                                 sum(len(p) == size for p in picked)) for size in {len(p) for p in picked}}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        between = {size: pivot_distances(pivots) for size, pivots in by_length.items()}
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                pivots = by_length.get(size)
                cells = np.full((len(part), 1), 2, np.int8) if pivots is None else cells_of(
                    unit_rows(np.concatenate(part["v"].to_numpy()), len(part)), pivots, between[size], radius)
                row, cell = np.nonzero(cells)
                yield pd.DataFrame({"rep": part["rep"].to_numpy()[row], "size": size, "cell": cell,
                                    "own": cells[row, cell] == 2})

    places = saved(distinct.select("rep", "v").mapInPandas(assign, "rep long, size int, cell int, own boolean"))
    blocks = places.groupBy("size", "cell").agg(
        F.ceil(F.count_if("own") / BLOCK_ROWS).cast("int").alias("own_parts"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("all_parts"))
    part = lambda parts: F.pmod(F.xxhash64("rep"), F.col(parts)).cast("int")
    span = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    dealt = places.join(F.broadcast(blocks), ["size", "cell"]).filter("own_parts > 0")  # one row per pivot
    left = dealt.filter("own").select("rep", "size", "cell", F.lit(True).alias("own"), part("own_parts").alias("i"),
                                      F.explode(span("all_parts")).alias("j"))
    right = dealt.select("rep", "size", "cell", F.lit(False).alias("own"), F.explode(span("own_parts")).alias("i"),
                         part("all_parts").alias("j"))

    def join(block: pa.Table) -> pa.Table:
        own = block.column("own").to_numpy()
        ids, counts = block.column("rep").to_numpy(), block.column("n").to_numpy()
        units = unit_rows(block.column("v").combine_chunks().flatten().to_numpy(), len(own))
        a, b = np.flatnonzero(own), np.flatnonzero(~own)
        x, y = join_block(units[a], units[b], cosine)
        x, y = a[x], b[y]
        apart = ids[x] != ids[y]
        x, y = x[apart], y[apart]
        links = np.bincount(x, counts[y], len(own)).astype(np.int64)
        # a block passes on a few edges per vector: its links as chains from each vector to its lowest neighbour
        edges = spanning_edges(ids[x], ids[y])
        some = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([ids[some], edges[0]]), "b": np.concatenate([ids[some], edges[1]]),
                         "links": np.concatenate([links[some], np.zeros(len(edges[0]), np.int64)])})

    joined = saved(left.unionByName(right).join(distinct.select("rep", "v", "n"), "rep")
                   .groupBy("size", "cell", "i", "j").applyInArrow(join, "a long, b long, links long"))
    classes = (distinct.select("h", "v", "rep", "n")
               .join(joined.filter("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links")),
                     "rep", "left")
               .join(connected_components(joined.filter("a != b")).withColumnRenamed("id", "rep"), "rep", "left")
               .select("h", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(classes, ["h", "v"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes as the pairs (a, b), fewer than there are nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]
