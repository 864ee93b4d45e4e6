"""Boosted regression trees for many models at once.

Growing a tree over many partitions takes one Spark job for each of its levels, so models that
are fitted one by one wait for thousands of jobs.  Here all models of a call grow their trees
side by side: a job counts one level of every model.  Models whose rows fill no more than
one partition each need no counts from elsewhere, so one job grows all their trees.

Rows are kept as bins of their features.  Each task counts the bins of its rows for
every open node, the counts of a model meet in one task, which picks the splits, and
only these reach the driver.  Bins, the order of categories, ties and the steps are those
of Spark's `GBTRegressor`.  Errors are summed as whole numbers of a small unit,
so the trees don't depend on how the rows are partitioned.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealclock.session import checkpoint_root

#: Trees after which the rows are checkpointed, so that their lineage stays short.
CHECKPOINT_EVERY = 20
#: A partition holds about this many rows or more while cores are free, and never many more than the second number.
FEW_ROWS, MANY_ROWS = 250_000, 2_000_000


@dataclass(frozen=True)
class Boosting:
    """One model to fit to `label`, from the vector `features` of `rows`; the parameters are those of `GBTRegressor`."""

    rows: DataFrame
    label: str
    categories: tuple[int, ...] = ()  # the first features are categories: how many values each has
    maxIter: int = 20
    stepSize: float = 0.1
    maxDepth: int = 5
    minInstancesPerNode: int = 1
    maxBins: int = 32
    seed: int = 42


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees: adds the column `prediction` to rows with the vector `features`."""

    trees = Param(Params._dummy(), "trees", "cut points of the features, and the trees, as JSON", TypeConverters.toString)

    def __init__(self, trees: str = "{}"):
        super().__init__()
        self._set(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault(self.trees))
        cuts, to_bins, place = fitted["cuts"], _binning(), _placing()
        trees = [(np.array(t["feature"]), _unpacked(t["left"], fitted["bins"]), np.array(t["value"])) for t in fitted["trees"]]

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            total = np.zeros(len(features))
            if len(features):
                bins = to_bins(np.stack(features.to_list()), cuts)
                for feature, left, value in trees:
                    total += value[place(bins, feature, left)]
            return pd.Series(total)

        return dataset.withColumn("prediction", predict(vector_to_array("features")))


def _packed(left: np.ndarray) -> list[str]:
    return [np.packbits(row).tobytes().hex() for row in left]


def _unpacked(left: list[str], bins: int) -> np.ndarray:
    return np.array([np.unpackbits(np.frombuffer(bytes.fromhex(row), np.uint8), count=bins) for row in left], dtype=bool)


# The functions below return closures, which reach the executors by value.


def _binning():
    def to_bins(features: np.ndarray, cuts: list) -> np.ndarray:
        """Bins by feature and row; `cuts` has the cut points of each feature, or its number of categories."""
        size = max(c if isinstance(c, int) else len(c) + 1 for c in cuts)
        bins = np.empty(features.shape[::-1], np.uint8 if size <= 256 else np.int32)
        for f, cut in enumerate(cuts):
            bins[f] = features[:, f] if isinstance(cut, int) else np.searchsorted(cut, features[:, f])
        return bins

    return to_bins


def _placing():
    def place(bins: np.ndarray, feature: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Place of each row in the level below the given nodes, which are numbered level by level."""
        n = bins.shape[1]
        rows, flat, sides, width = np.arange(n), bins.ravel(), left.ravel(), left.shape[1]
        at = np.zeros(n, np.int64)
        for _ in range(len(feature).bit_length()):
            at = 2 * at + 2 - sides.take(at * width + flat.take(feature.take(at) * n + rows))
        return at - len(feature)

    return place


def _cutting(categories: list[tuple[int, ...]], most: list[int]):
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        """Cut points between the values of each feature, spread evenly over the rows if there are too many values."""
        fit = int(rows["fit"].iloc[0])
        features = np.stack(rows["features"].to_list())
        cuts = list(categories[fit])
        for f in range(len(cuts), features.shape[1]):
            values, counts = np.unique(features[:, f], return_counts=True)
            between, upto = (values[1:] + values[:-1]) / 2, np.cumsum(counts)
            if len(between) >= most[fit]:
                kept, step = [], len(features) / most[fit]
                target = step
                for i, middle in enumerate(between):
                    if abs(upto[i] - target) < abs(upto[i + 1] - target):
                        kept.append(middle)
                        target += step
                between = kept
            cuts.append([float(v) for v in between])
        return pd.DataFrame({"fit": [fit], "cuts": [json.dumps(cuts)]})

    return cut


def _packing(cuts: list[list]):
    to_bins = _binning()

    def pack(batches):
        """The rows of a partition as one block of bins and labels for each model."""
        blocks = {}
        for batch in batches:
            for fit, rows in batch.groupby("fit"):
                blocks.setdefault(fit, []).append((to_bins(np.stack(rows["features"].to_list()), cuts[fit]), rows["label"].to_numpy()))
        for fit, parts in blocks.items():
            bins, label = (np.concatenate(p, axis=-1) for p in zip(*parts))
            yield pd.DataFrame({"fit": [fit], "size": [bins.itemsize], "bins": [bins.tobytes()], "label": [label.tobytes()]})

    return pack


def _counting(units: list[float], width: list[int]):
    place = _placing()

    def count(growing: dict, blocks):
        """Rows and sum of errors by feature, and by open node and bin."""
        for fit, bins, error in blocks:
            if fit not in growing:
                continue
            feature, left, is_open = growing[fit]
            at = place(bins, feature, left)
            inside = is_open[at]
            if not inside.all():
                at, bins, error = at[inside], bins[:, inside], error[inside]
            start = (np.cumsum(is_open) - 1)[at] * width[fit]
            whole = np.rint(error * units[fit])
            found = np.empty((2, len(bins), int(is_open.sum()) * width[fit]))
            for f, column in enumerate(bins):
                cell = start + column
                found[0, f] = np.bincount(cell, minlength=found.shape[2])
                found[1, f] = np.bincount(cell, whole, minlength=found.shape[2])
            yield fit, found

    return count


def _splitting(width: list[int], categories: list[int], least: list[int]):
    def split(n: np.ndarray, s: np.ndarray, fit: int) -> tuple:
        """Mean error of each node, and its best split.

        A split is: whether there is one, its feature, the bins that go left, rows and mean error of both sides.
        """
        nodes, bins = np.arange(len(n)), np.arange(width[fit])
        all_n, all_s = (part[:, 0].sum(axis=1)[:, None, None] for part in (n, s))
        order = np.broadcast_to(bins, n.shape).copy()
        # categories in the order of their mean error, those without rows last
        first = n[:, :categories[fit]], s[:, :categories[fit]]
        order[:, :categories[fit]] = np.argsort(np.where(first[0] > 0, first[1] / np.maximum(first[0], 1), np.inf), kind="stable")
        left_n, left_s = (np.take_along_axis(part, order, 2).cumsum(axis=2)[:, :, :-1] for part in (n, s))
        right_n, right_s = all_n - left_n, all_s - left_s
        fits = (left_n >= least[fit]) & (right_n >= least[fit])
        gains = left_s * left_s / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1) - all_s * all_s / all_n
        gains = np.where(fits, gains, -np.inf).reshape(len(n), -1)
        best = gains.argmax(axis=1)
        feature, last = np.divmod(best, len(bins) - 1)
        left = np.zeros((len(n), len(bins)), bool)
        np.put_along_axis(left, order[nodes, feature], bins <= last[:, None], 1)
        sizes, sums = (np.stack([part[nodes, feature, last] for part in sides], 1)
                       for sides in ((left_n, right_n), (left_s, right_s)))
        found = gains[nodes, best] > (1e-12 * all_s * all_s / all_n).ravel()
        return (all_s / all_n).ravel(), found, feature, left, sizes, sums / np.maximum(sizes, 1)

    def splits(counted):
        total = {}
        for fit, found in counted:
            total[fit] = total[fit] + found if fit in total else found
        for fit, found in total.items():
            yield fit, split(*(np.moveaxis(part.reshape(len(part), -1, width[fit]), 1, 0) for part in found), fit)

    return splits


def _moving():
    place = _placing()

    def move(grown: dict, blocks):
        """The errors that the last trees leave; models with all their trees need their rows no more."""
        for fit, bins, error in blocks:
            if fit in grown:
                feature, left, value = grown[fit]
                yield fit, bins, error - value[place(bins, feature, left)]

    return move


def _growing(fits: list[Boosting], units: list[float], width: list[int]):
    depth, least = [fit.maxDepth for fit in fits], [fit.minInstancesPerNode for fit in fits]
    steps, rounds = [fit.stepSize for fit in fits], [fit.maxIter for fit in fits]

    def grow(i: int, models, find) -> dict:
        """Tree number `i` of each model: feature and left bins of its nodes, and the value of each leaf.

        `find` gives the splits of the open nodes of a level.
        """
        trees, opened = {}, {}
        for k in models:
            if i < rounds[k]:
                inner = 2 ** depth[k] - 1
                trees[k] = np.zeros(inner, int), np.ones((inner, width[k]), bool), np.full(2 * inner + 1, np.nan)
                opened[k] = np.array([True])
        while opened:
            growing = {k: (trees[k][0][:len(nodes) - 1], trees[k][1][:len(nodes) - 1], nodes) for k, nodes in opened.items()}
            found, opened = find(growing), {}
            for k, (_, _, nodes) in growing.items():
                feature, left, value = trees[k]
                mean, is_split, by, goes_left, sizes, means = found[k]
                node = np.flatnonzero(nodes)
                value[len(nodes) - 1 + node] = mean / units[k]
                node = node[is_split]
                at = len(nodes) - 1 + node
                feature[at], left[at] = by[is_split], goes_left[is_split]
                value[2 * at + 1], value[2 * at + 2] = means[is_split].T / units[k]
                below = np.zeros((len(nodes), 2), bool)
                below[node] = sizes[is_split] >= 2 * least[k]
                if below.any() and 2 * len(nodes) <= len(feature):
                    opened[k] = below.ravel()
        for k, (feature, left, value) in trees.items():
            for level in range(depth[k]):  # a node that was not split hands its value down
                start, end = 2 ** level - 1, 2 ** (level + 1) - 1
                below = value[end:2 * end + 1]
                below[:] = np.where(np.isnan(below), np.repeat(value[start:end], 2), below)
            # the first tree counts in full; later ones follow the slope of the squared error, twice the error
            trees[k] = feature, left, value[len(feature):] * (2 * steps[k] if i else 1.0)
        return trees

    return grow


def _grown_apart(rows, grow, count, splits, move, rounds: list[int]) -> dict[int, list]:
    """All trees of each model, from one job; the rows of a model lie in one partition."""
    def grow_all(blocks):
        blocks = [block for _, block in blocks]
        trees = {k: [] for k, _, _ in blocks}
        for i in range(max((rounds[k] for k in trees), default=0)):
            grown = grow(i, trees, lambda growing: dict(splits(count(growing, blocks))))
            for k, tree in grown.items():
                trees[k].append(tree)
            blocks = list(move(grown, blocks))
        yield from trees.items()

    return dict(rows.keyBy(lambda block: block[0]).partitionBy(len(rounds), lambda k: k).mapPartitions(grow_all).collect())


def _grown_together(rows, grow, count, splits, move, rounds: list[int]) -> dict[int, list]:
    """All trees of each model, from a job for each level; rows lie in any partition."""
    partitions, before = rows.getNumPartitions(), None
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    trees = {k: [] for k in range(len(rounds))}

    def find(growing: dict) -> dict:
        counted = rows.mapPartitions(lambda blocks: count(growing, blocks))
        if partitions > 1:  # else a model's counts are together already
            counted = counted.partitionBy(min(partitions, len(growing)), lambda k: k)
        return dict(counted.mapPartitions(splits).collect())

    def moved(grown: dict):
        return rows.mapPartitions(lambda blocks: move(grown, blocks)).persist(StorageLevel.MEMORY_AND_DISK)

    for i in range(max(rounds)):
        grown = grow(i, trees, find)
        if before:
            before.unpersist()
        for k, tree in grown.items():
            trees[k].append(tree)
        before, rows = rows, moved({k: tree for k, tree in grown.items() if i + 1 < rounds[k]})
        if i % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            rows.checkpoint()
    before.unpersist()
    return trees


def fit_boosted(fits: list[Boosting]) -> list[BoostedTrees]:
    """The fitted trees of each model.  All models grow in the same Spark jobs."""
    spark = fits[0].rows.sparkSession
    checkpoint_root(spark)  # sets the shared folder for checkpoints
    parts = [fit.rows.select(F.lit(k).alias("fit"), vector_to_array("features").alias("features"),
                             F.col(fit.label).cast("double").alias("label")) for k, fit in enumerate(fits)]
    labelled = reduce(DataFrame.union, parts)
    sizes = {r[0]: r[1:] for r in labelled.groupBy("fit").agg(F.count("*"), F.max(F.abs("label"))).collect()}
    if len(sizes) < len(fits):
        raise ValueError("a model has no rows to learn from")
    # whole numbers below 2 ** 53 add up exactly in any order
    units = [2.0 ** np.floor(51 - np.log2(n * (top + 1))) for n, top in (sizes[k] for k in range(len(fits)))]

    def sample(k: int) -> DataFrame:  # cut points come from a sample, of 10,000 rows at least; all rows are binned
        share = max(fits[k].maxBins ** 2, 10_000) / sizes[k][0]
        drawn = F.pmod(F.xxhash64(F.lit(fits[k].seed), "features", "label"), F.lit(2 ** 30)) < int(share * 2 ** 30)
        return parts[k] if share >= 1 else parts[k].filter(drawn)

    cut = _cutting([fit.categories for fit in fits], [min(fit.maxBins, sizes[k][0]) for k, fit in enumerate(fits)])
    found = reduce(DataFrame.union, map(sample, range(len(fits)))).groupBy("fit").applyInPandas(cut, "fit int, cuts string")
    cuts = [json.loads(r.cuts) for r in sorted(found.collect())]
    width = [max(2, *(c if isinstance(c, int) else len(c) + 1 for c in of_fit)) for of_fit in cuts]

    total = sum(n for n, _ in sizes.values())
    partitions = max(min(spark.sparkContext.defaultParallelism, total // FEW_ROWS + 1), total // MANY_ROWS + 1)
    blocks = labelled.repartition(partitions).mapInPandas(_packing(cuts), "fit int, size int, bins binary, label binary").rdd

    def unpack(block) -> tuple:
        label = np.frombuffer(block.label)
        return block.fit, np.frombuffer(block.bins, f"u{block.size}").reshape(-1, len(label)), label

    apart = max(n for n, _ in sizes.values()) <= FEW_ROWS
    trees = (_grown_apart if apart else _grown_together)(
        blocks.map(unpack), _growing(fits, units, width), _counting(units, width),
        _splitting(width, [len(fit.categories) for fit in fits], [fit.minInstancesPerNode for fit in fits]), _moving(),
        [fit.maxIter for fit in fits])
    return [BoostedTrees(json.dumps({"cuts": cuts[k], "bins": width[k], "trees": [
        {"feature": feature.tolist(), "left": _packed(left), "value": value.tolist()} for feature, left, value in trees[k]]}))
        for k in range(len(fits))]
