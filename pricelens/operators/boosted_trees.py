"""Boosted trees trained by data-parallel histogram sums.

Every feature is divided once into at most ``MAX_BINS`` bins, so that a training row
takes a byte for each feature. For each level of a tree, every task adds up the
residuals of its rows by node and bin; the driver adds the sums of the tasks and picks
the best split of each node. So only histograms travel, whatever the number of rows.

The loss is the log loss of labels -1 and 1. The first tree is fitted to the labels and
counts fully, the others are fitted to the loss's gradient and count by the learning rate.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# The functions that run in tasks travel by value, so executors need NumPy and
# Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
#: Quantiles of a feature among which its cuts are placed.
QUANTILES = 1000
#: Features are counted together while their bins have at most so many combinations.
COMBINATIONS = 1024
#: Rows store their score anew after so many trees; the trees since then are applied when rows are read.
TREES_PER_SCORE = 10
#: The cut of a node that is not split: no bin, and no value, lies above it.
NO_BIN, NO_CUT = 255, sys.float_info.max


@dataclass
class Tree:
    """A complete binary tree, level by level: rows above a node's cut go right. Cuts are bins."""

    features: list[int]
    cuts: list[int]
    leaves: np.ndarray


def cut_points(values: Sequence[float]) -> list[float]:
    """Cuts between the values: all if they are few, else those that divide them most evenly."""
    distinct, counts = np.unique(np.asarray(values, dtype=float), return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > MAX_BINS:
        shares = np.arange(1, MAX_BINS) * (len(values) / MAX_BINS)
        below = np.cumsum(counts)[:-1]
        middles = middles[np.unique([np.abs(below - share).argmin() for share in shares])]
    return middles.tolist()


def feature_cuts(rows: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """The cuts of numeric columns without nulls, from quantiles of all rows."""
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in columns]).first()
    return [cut_points(values or []) for values in found]


def leaf_of(x: np.ndarray, features: Sequence[int], cuts: Sequence) -> np.ndarray:
    """The number of the leaf that each row reaches; ``x`` holds one line for each feature."""
    def below(node: int) -> np.ndarray:
        if node >= len(features):
            return np.uint8(0)
        leaves = (len(features) + 1) >> (node + 1).bit_length()
        return np.where(x[features[node]] > cuts[node], below(2 * node + 2) + np.uint8(leaves), below(2 * node + 1))

    return below(0)


def counted_together(bins: Sequence[int]) -> list[list[int]]:
    """The features in groups whose bins have few combinations."""
    groups: list[list[int]] = []
    for feature, n in enumerate(bins):
        if groups and math.prod(bins[f] for f in groups[-1]) * n <= COMBINATIONS:
            groups[-1].append(feature)
        else:
            groups.append([feature])
    return groups


def best_splits(histogram: np.ndarray, bins: Sequence[int]) -> Iterator[tuple[int, int, float, float, float]]:
    """Feature, cut, gain and the mean residuals left and right of the best split of each node.

    ``histogram`` has counts and sums of residuals by node and bin, feature after feature.
    """
    for counts, sums in histogram.transpose(1, 0, 2):
        n, total = counts[:bins[0]].sum(), sums[:bins[0]].sum()
        best, at = (0, NO_BIN, 0.0, total / max(n, 1), 0.0), 0
        for feature, size in enumerate(bins):
            n_left, left = np.cumsum(counts[at:at + size])[:-1], np.cumsum(sums[at:at + size])[:-1]
            at += size
            n_right, right = n - n_left, total - left
            possible = (n_left > 0) & (n_right > 0)
            if possible.any():
                gain = np.where(possible, left ** 2 / np.maximum(n_left, 1) + right ** 2 / np.maximum(n_right, 1)
                                - total ** 2 / max(n, 1), 0)
                cut = int(gain.argmax())
                if gain[cut] > best[2]:
                    best = (feature, cut, float(gain[cut]), left[cut] / n_left[cut], right[cut] / n_right[cut])
        yield best


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Trained trees as a pipeline stage: adds ``probability`` to rows with assembled features."""

    inputCol = Param(Params._dummy(), "inputCol", "the assembled features", TypeConverters.toString)
    features = Param(Params._dummy(), "features", "the feature of each node, tree by tree", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "the cut of each node, tree by tree", TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "the values of the leaves, tree by tree", TypeConverters.toListFloat)
    gains = Param(Params._dummy(), "gains", "the total gain of each feature's splits", TypeConverters.toListFloat)
    depth = Param(Params._dummy(), "depth", "levels of each tree", TypeConverters.toInt)

    numClasses = 2

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, features: list[int] | None = None,
                 cuts: list[float] | None = None, leaves: list[float] | None = None,
                 gains: list[float] | None = None, depth: int | None = None) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def thresholds(self, feature: int) -> list[float]:
        """The values at which the trees split on a feature, in order."""
        nodes = zip(self.getOrDefault("features"), self.getOrDefault("cuts"))
        return sorted({cut for f, cut in nodes if f == feature and cut != NO_CUT})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth, width, column = self.getOrDefault("depth"), len(self.getOrDefault("gains")), self.getOrDefault("inputCol")
        nodes = (1 << depth) - 1
        features = np.reshape(self.getOrDefault("features"), (-1, nodes)).tolist()
        cuts = np.reshape(self.getOrDefault("cuts"), (-1, nodes)).tolist()
        leaves = np.reshape(self.getOrDefault("leaves"), (-1, nodes + 1))

        @F.arrow_udf("array<double>")
        def probability(values: pa.Array) -> pa.Array:
            x = np.ascontiguousarray(values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T)
            score = np.zeros(x.shape[1])
            for f, c, values_of_leaves in zip(features, cuts, leaves):
                score += values_of_leaves[leaf_of(x, f, c)]
            second = 1 / (1 + np.exp(-2 * score))
            return pa.ListArray.from_arrays(np.arange(len(score) + 1, dtype=np.int32) * np.int32(2),
                                            np.column_stack([1 - second, second]).ravel())

        return dataset.withColumn("probability", array_to_vector(probability(vector_to_array(column))))


@dataclass
class TreeBooster:
    """Fits ``trees`` trees of ``depth`` levels, one after the other."""

    trees: int = 100
    depth: int = 3
    rate: float = 0.1

    def fit(self, rows: DataFrame, features: str, label: str, cuts: Sequence[Sequence[float]]) -> BoostedTreesModel:
        """Train on assembled features without gaps and labels 0 and 1; ``cuts`` are those of each feature."""
        bins = [len(c) + 1 for c in cuts]
        stored = self._in_bins(rows.select(vector_to_array(features), F.col(label).cast("double")), cuts)
        trees: list[Tree] = []
        gains = np.zeros(len(bins))
        scored, since = self._with_scores(stored, trees), 0
        for number in range(self.trees):
            if number - since == TREES_PER_SCORE:
                scored.unpersist()
                scored, since = self._with_scores(stored, trees), number
            tree = Tree([], [], np.zeros(1))
            for _ in range(self.depth):
                splits = list(best_splits(self._histogram(scored, trees[since:], tree, bins, number == 0), bins))
                for feature, cut, gain, *_ in splits:
                    tree.features.append(feature)
                    tree.cuts.append(cut)
                    gains[feature] += gain
                tree.leaves = np.ravel([split[3:] for split in splits])
            tree.leaves = tree.leaves * (self.rate if number else 1.0)
            trees.append(tree)
        scored.unpersist()
        return BoostedTreesModel(
            inputCol=features, depth=self.depth, gains=gains.tolist(), features=[f for t in trees for f in t.features],
            cuts=[NO_CUT if c == NO_BIN else float(cuts[f][c]) for t in trees for f, c in zip(t.features, t.cuts)],
            leaves=[float(v) for t in trees for v in t.leaves])

    @staticmethod
    def _in_bins(rows: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
        """The rows in blocks, stored: the bins of each feature as bytes, and the labels -1 and 1."""
        def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                if part.num_rows:
                    x = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                    found = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)]).astype(np.uint8)
                    y = (part.column(1).to_numpy(zero_copy_only=False) * 2 - 1).astype(np.int8)
                    yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()]), pa.array([y.tobytes()])], ["x", "y"])

        return cut_lineage(rows.mapInArrow(blocks, "x binary, y binary"))

    @staticmethod
    def _with_scores(stored: DataFrame, trees: Sequence[Tree]) -> DataFrame:
        """The blocks with the score of each row so far, kept in memory; a lost part is made anew from the stored rows."""
        trees = list(trees)

        def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for x, y in zip(*part.columns):
                    n = len(y.as_buffer())
                    bins, score = np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, n), np.zeros(n)
                    for tree in trees:
                        score += tree.leaves[leaf_of(bins, tree.features, tree.cuts)]
                    yield pa.RecordBatch.from_arrays([pa.array([x.as_py()]), pa.array([y.as_py()]),
                                                      pa.array([score.tobytes()])], ["x", "y", "score"])

        return stored.mapInArrow(add, "x binary, y binary, score binary").persist()

    @staticmethod
    def _histogram(scored: DataFrame, recent: Sequence[Tree], tree: Tree, bins: Sequence[int], first: bool) -> np.ndarray:
        """Counts and summed residuals by node of the tree's next level and bin, feature after feature."""
        nodes, groups = len(tree.features) + 1, counted_together(bins)
        sizes = [math.prod(bins[f] for f in group) for group in groups]

        def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((2, nodes * size)) for size in sizes]
            for part in parts:
                for cells in zip(*part.columns):
                    x, y, score = (np.frombuffer(c.as_buffer(), kind) for c, kind in zip(cells, (np.uint8, np.int8, float)))
                    x = x.reshape(-1, len(y))
                    for t in recent:
                        score = score + t.leaves[leaf_of(x, t.features, t.cuts)]
                    residual = y.astype(float) if first else 4 * y / (1 + np.exp(2 * y * score))
                    node = leaf_of(x, tree.features, tree.cuts)
                    for group, total in zip(groups, totals):
                        place = np.zeros(len(y), dtype=np.intp) + node
                        for f in group:
                            place *= bins[f]
                            place += x[f]
                        total[0] += np.bincount(place, minlength=total.shape[1])
                        total[1] += np.bincount(place, residual, total.shape[1])
            by_feature = []
            for group, total in zip(groups, totals):
                table = total.reshape(2, nodes, *(bins[f] for f in group))
                by_feature += [table.sum(axis=tuple(2 + i for i in range(len(group)) if i != k)) for k in range(len(group))]
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(by_feature, axis=2).ravel().tolist()])], ["sums"])

        sums = scored.mapInArrow(add_up, "sums array<double>").toArrow()["sums"]
        return np.sum([np.zeros(2 * nodes * sum(bins)), *(s.values.to_numpy() for s in sums)], axis=0).reshape(2, nodes, -1)
