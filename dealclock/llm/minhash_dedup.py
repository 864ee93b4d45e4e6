"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidate edges.

1.  Each document gets the hashes of its distinct shingles.  Their range is cut
    into bins; a bin's smallest hash is a signature value.  Empty bins borrow from
    the bin that a fixed random order names first among the full ones (optimal
    densification).  Five values make a band.
2.  Documents with equal sets are one from here on.  In each bucket of equal
    bands, every document gets an edge to the smallest id only, so a bucket of n
    gives n - 1 edges.
3.  Each document meets the texts at the other end of its edges, and links are
    confirmed on full sets.  That settles groups of copies in time and copies that
    grow with the group alone.
4.  The components of all edges are groups of candidates.  Where confirmed links
    leave a group in several classes, all documents outside its largest class are
    compared with the whole group, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.llm.components import connected_components
from dealclock.llm.tables import saved
from dealclock.llm.text_arrays import WORD_BASE, Ranges, mix, whitespace_words, words_of
from dealclock.session import bounded_broadcast

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
SKETCH = 256
#: Shingles and sketch values of one side of a block: 4 MB, and 2,000 documents at most.
BLOCK_VALUES = 500_000

#: Candidates (about 50 bytes each) that are broadcast to the texts at most; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of `length` lower-cased words.

    A text with fewer words has its whole sequence as one shingle, a text without
    words none.
    """
    for words in words_of(column, whitespace_words(lower=True)):
        first, last = words.bounds[:-1], words.bounds[1:]
        counts = np.where(last > first, np.maximum(last - first - length + 1, 1), 0)
        upto = np.cumsum(counts)
        starts = np.arange(upto[-1]) + np.repeat(first - (upto - counts), counts)
        hashes = Ranges(words.codes, WORD_BASE).hash(starts, np.minimum(starts + length, np.repeat(last, counts)))
        for a, b in zip(upto - counts, upto, strict=True):
            yield np.unique(hashes[a:b])


def lowest_by_bin(hashes: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The bins that sorted 64-bit hashes fall into, and the smallest hash of each."""
    where = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(where, prepend=-1))
    return where[first], hashes[first]


def band_keys(hashes: np.ndarray, lender_order: np.ndarray) -> np.ndarray:
    """Bucket of each band; `lender_order[i, j]` ranks bin j as lender for the empty bin i."""
    full, values = lowest_by_bin(hashes, BINS)
    lender = lender_order[:, full].argmin(axis=1)
    lender[full] = np.arange(len(full))
    signature = mix(values[lender] + np.arange(BINS, dtype=np.uint64))
    return mix(signature.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)).astype(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """A short signature for estimates: 16 bits per bin, 0 for an empty one."""
    out = np.zeros(SKETCH, np.uint16)
    full, values = lowest_by_bin(hashes, SKETCH)
    out[full] = (values & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
    return out


def confirmed_links(sets: list[np.ndarray], percent: int, left: np.ndarray, classes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a left and another set with 100 * intersection >= percent * union that connect all that such pairs connect.

    Sets of one class are connected already.  A pair is tested on its full sets if
    the estimate from the sketches comes within four standard errors of the limit.
    """
    t = percent / 100
    sketches = np.array([sketch(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    root = np.unique(classes, return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(left):
        open_ = np.flatnonzero(~left & (root != root[i]) & (np.minimum(sizes, sizes[i]) >= t * np.maximum(sizes, sizes[i])))
        if not len(open_):
            continue
        others = sketches[open_]
        used = np.count_nonzero(others | sketches[i], axis=1)
        same = np.count_nonzero((others == sketches[i]) & (others != 0), axis=1)
        likely = np.flatnonzero(same >= t * used - 4 * np.sqrt(used * t * (1 - t)) - 1)
        for j in open_[likely[np.argsort(-same[likely] / used[likely], kind="stable")]]:
            if root[j] == root[i]:
                continue
            at = np.searchsorted(sets[i], sets[j])
            common = np.count_nonzero(sets[i][np.minimum(at, sizes[i] - 1)] == sets[j])
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((int(i), int(j)))
                root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_shingles`, `component_id` and `kept`.

    Documents are linked if they share at least `percent` % of their distinct
    shingles.  `component_id` is the smallest id reachable over links and `kept`
    says whether it is the document's own.  Texts that are null, empty or without
    words, and rows without an id, link with nothing.  Ids are whole numbers.
    """
    lender_order = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixed, bands = [], [], [], []
            for hashes in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(hashes))
                sums.append(hashes.sum(dtype=np.uint64))
                mixed.append(mix(hashes).sum(dtype=np.uint64))
                bands.append(band_keys(hashes, lender_order) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).astype(np.int64)),
                 pa.array(np.array(mixed, np.uint64).astype(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n", "h1", "h2", "bands"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(sign, "id long, n long, h1 long, h2 long, bands array<long>"))
    sets = saved(signed.filter("n > 0 and id is not null").groupBy("h1", "h2", "n").agg(
        F.min("id").alias("rep"), F.any_value("bands").alias("bands")))
    banded = sets.select("rep", F.explode("bands").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("rep").alias("hub"), F.max("rep").alias("top")).filter("hub < top")
    stars = banded.join(hubs.select("bucket", "hub"), "bucket").filter("rep != hub")
    stars = saved(stars.select("rep", "hub").distinct())
    size = sets.select(F.col("rep").alias("id"), "n")
    met = stars.select(F.col("hub").alias("group"), F.col("rep").alias("id"), F.lit(False).alias("left")).unionByName(
        stars.select(F.col("hub").alias("group"), F.col("hub").alias("id"), F.lit(True).alias("left")).distinct())
    links = saved(_links(texts, met.join(size, "id").withColumn("class", F.col("id")), shingle_words, percent))

    def component(edges: DataFrame) -> DataFrame:
        found = connected_components(edges)
        return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())

    near = saved(component(stars.select(F.col("rep").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("component", "group")
                 .join(component(links).withColumnRenamed("component", "class"), "id", "left")
                 .join(size, "id").withColumn("class", F.coalesce("class", "id")))
    classes = near.groupBy("group", "class").agg(F.sum("n").alias("n"))
    largest = classes.groupBy("group").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes")).filter(
        "classes > 1")
    apart = near.join(largest, "group").select("group", "id", "n", "class", "main", F.lit(False).alias("left"))
    links = links.unionByName(_links(texts, apart.drop("main").unionByName(
        apart.filter(F.col("class") != F.col("main")).drop("main").withColumn("left", F.lit(True))), shingle_words, percent))
    classes = (sets.select("h1", "h2", "n", "rep")
               .join(connected_components(links).withColumnRenamed("id", "rep"), "rep", "left")
               .select("h1", "h2", "n", F.coalesce("component", "rep").alias("component_id")))
    return (signed.drop("bands").join(classes, ["h1", "h2", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _links(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between the left and the other `members` of each group (group, id, n, class, left)."""
    members = saved(members)
    values = F.col("n") + SKETCH
    parts = lambda rows: F.ceil(F.coalesce(F.sum(F.when(rows, values)), F.lit(0)) / BLOCK_VALUES).cast("int")
    sizes = members.groupBy("group").agg(parts(~F.col("left")).alias("parts"), parts(F.col("left")).alias("left_parts"))
    # groups that fit into one block share bins; of a larger one, each part meets each part of the left side
    bins = 16 + 4 * (members.agg(F.sum(values)).first()[0] or 0) // BLOCK_VALUES
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = (members.join(sizes, "group")
             .withColumn("i", F.explode(F.when(F.col("left"), every("parts")).otherwise(own("parts"))))
             .withColumn("j", F.explode(F.when(F.col("left"), own("left_parts")).otherwise(every("left_parts"))))
             .select("id", "group", "class", "left", "i", "j", F.when(
                 F.greatest("parts", "left_parts") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(-1 - F.col("group"))
                 .alias("block")))

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by([("group", "ascending"), ("id", "ascending")])
        ids, groups, classes = (block.column(c).to_numpy() for c in ("id", "group", "class"))
        left = block.column("left").to_numpy()
        sets = list(shingle_sets(block.column("text"), shingle_words))
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(ids)]
        pairs = [(ids[a + i], ids[a + j]) for a, b in zip(cuts, cuts[1:], strict=False)
                 for i, j in confirmed_links(sets[a:b], percent, left[a:b], classes[a:b])]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})

    # few documents have a candidate, so most texts need not be shuffled
    return texts.join(bounded_broadcast(saved(dealt), BROADCAST_ROWS), "id").groupBy("block", "i", "j").applyInArrow(
        link, "a long, b long")
