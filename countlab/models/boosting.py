"""Histogram gradient boosting as a Spark ML estimator.

Boosting needs the residuals of all earlier trees, so a learner that runs several
Spark jobs for every tree spends hours on scheduling.  Here the training rows are
dealt at random to blocks of bounded size, one for every ``rowsPerBlock`` rows.  Each
block's trees are grown in one task, all blocks in parallel, and predictions are the
mean over blocks.  Since rows are dealt and sorted by their content, the same data
give the same model on any cluster.  A model's size grows with its blocks, so it
learns from ``maxBlocks`` of them at most: beyond 16 million rows, with the default
settings, from a random sample of that size.

A block's rows are put into at most 255 bins per input.  Trees grow leaf by leaf,
largest gain first, up to ``maxLeaves``.  Numeric inputs are split at a bin's upper
edge; a category is split from all others, as a one-hot column would be.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import tee

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, functions as F

MAX_BINS = 255
SCORED_AT_ONCE = 2_000
TREES_AT_ONCE = 32
NODE_COLUMNS = ["tree", "column", "split", "left", "right", "value", "gain"]
NODES = "tree int, column int, split double, left int, right int, value double, gain double"


class _Histograms:
    """Binned rows of one block, and the best split of any subset of them."""

    def __init__(self, numeric: np.ndarray, categories: np.ndarray, min_rows: int):
        self.min_rows, self.edges, bins, sizes = min_rows, [], [], []
        for column in numeric.T:
            values = np.unique(column)
            if len(values) > MAX_BINS:
                values = np.unique(np.quantile(column, np.linspace(0, 1, MAX_BINS + 1), method="lower"))
            self.edges.append((values[:-1] + values[1:]) / 2)
            bins.append(np.searchsorted(self.edges[-1], column))
            sizes.append(len(values))
        for column in categories.T.astype(np.int64):
            self.edges.append(np.arange(column.max() + 1))
            bins.append(column)
            sizes.append(len(self.edges[-1]))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        self.size = int(starts[-1])
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.start = starts[self.column]
        self.is_category = self.column >= numeric.shape[1]
        self.bins = np.stack(bins, axis=1) + starts[:-1]

    def of(self, rows: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Number of rows and sum of residuals in every bin."""
        bins = self.bins[rows]
        weights = np.repeat(residuals[rows], bins.shape[1])
        return np.stack([np.bincount(bins.ravel(), minlength=self.size),
                         np.bincount(bins.ravel(), weights, self.size)])

    def best_split(self, histogram: np.ndarray, rows: int, total: float) -> tuple[float, int]:
        """Largest fall of the squared error by one split, and the bin that it follows (or takes out)."""
        whole = np.array([[rows], [total]])
        counts, sums = np.where(self.is_category, histogram, np.cumsum(histogram, axis=1) - self.column * whole)
        allowed = (counts >= self.min_rows) & (rows - counts >= self.min_rows)
        if not allowed.any():
            return 0.0, -1
        counts = np.where(allowed, counts, 1)
        others = np.where(allowed, rows - counts, 1)
        gains = np.where(allowed, sums ** 2 / counts + (total - sums) ** 2 / others, 0) - total ** 2 / rows
        at = int(gains.argmax())
        return float(gains[at]), at

    def goes_left(self, rows: np.ndarray, at: int) -> np.ndarray:
        bins = self.bins[rows, self.column[at]]
        return bins == at if self.is_category[at] else bins <= at


def _grow(data: _Histograms, residuals: np.ndarray, max_depth: int, max_leaves: int) -> tuple[list[list], list]:
    """Nodes (column, split, left, right, value, gain) of one tree, and the rows of its leaves."""
    nodes: list[list] = []
    open_leaves: list[tuple] = []
    leaves: dict[int, np.ndarray] = {}

    def add(rows: np.ndarray, histogram: np.ndarray, depth: int) -> int:
        total, node = float(residuals[rows].sum()), len(nodes)
        nodes.append([-1, 0.0, node, node, total / len(rows), 0.0])
        leaves[node] = rows
        gain, at = data.best_split(histogram, len(rows), total) if depth < max_depth else (0.0, -1)
        if gain > 1e-9 * max(total ** 2 / len(rows), 1.0):
            heapq.heappush(open_leaves, (-gain, node, at, depth, histogram))
        return node

    everyone = np.arange(len(residuals))
    add(everyone, data.of(everyone, residuals), 0)
    while open_leaves and len(leaves) < max_leaves:
        gain, node, at, depth, histogram = heapq.heappop(open_leaves)
        rows = leaves.pop(node)
        left = data.goes_left(rows, at)
        parts = [rows[left], rows[~left]]
        smaller = int(len(parts[1]) < len(parts[0]))
        counted = data.of(parts[smaller], residuals)
        histograms = [counted, histogram - counted] if smaller == 0 else [histogram - counted, counted]
        column = int(data.column[at])
        children = [add(part, h, depth + 1) for part, h in zip(parts, histograms)]
        nodes[node] = [column, float(data.edges[column][at - data.start[at]]), *children, 0.0, -gain]
    return nodes, list(leaves.items())


def _boost(label: str, numeric: list[str], categories: list[str], rounds: int, rate: float, max_depth: int,
           max_leaves: int, min_rows: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def grow_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([label, *numeric, *categories], kind="stable")
        y = rows[label].to_numpy(np.float64)
        data = _Histograms(rows[numeric].to_numpy(np.float64), rows[categories].to_numpy(np.float64), min_rows)
        start = y.mean()
        left, nodes = y - start, [[-1, -1, 0.0, 0, 0, start, 0.0]]
        for tree in range(rounds):
            grown, leaves = _grow(data, left, max_depth, max_leaves)
            for node, members in leaves:
                grown[node][4] *= rate
                left[members] -= grown[node][4]
            nodes += [[tree, *node] for node in grown]
        return pd.DataFrame(nodes, columns=NODE_COLUMNS)
    return grow_block


class TreeInputs(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs", TypeConverters.toListString)
    categoryCols = Param(Params._dummy(), "categoryCols", "inputs that number categories from 0",
                         TypeConverters.toListString)


class BoostedTrees(Estimator, TreeInputs):
    """Squared-error boosting; ``maxDepth`` 0 leaves the depth to ``maxLeaves``."""

    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "trees of each block", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "learning rate", TypeConverters.toFloat)
    maxDepth = Param(Params._dummy(), "maxDepth", "splits above a leaf, 0 for any", TypeConverters.toInt)
    maxLeaves = Param(Params._dummy(), "maxLeaves", "leaves of a tree", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "rows of a leaf", TypeConverters.toInt)
    rowsPerBlock = Param(Params._dummy(), "rowsPerBlock", "rows that one task learns from", TypeConverters.toInt)

    maxBlocks = Param(Params._dummy(), "maxBlocks", "blocks of rows to learn from", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numericCols=None, categoryCols=None, labelCol=None, maxIter=None, stepSize=None,
                 maxDepth=None, maxLeaves=None, minInstancesPerNode=None, rowsPerBlock=None, maxBlocks=None):
        super().__init__()
        self._setDefault(labelCol="label", maxIter=100, stepSize=0.1, maxDepth=0, maxLeaves=31,
                         minInstancesPerNode=20, rowsPerBlock=500_000, maxBlocks=32)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        return next(fit_together([self], dataset))


def fit_together(learners: list[BoostedTrees], dataset: DataFrame) -> Iterator[BoostedTreesModel]:
    """The models of several learners of the same columns, in order, all grown in one Spark job."""
    numeric, categories, label = (learners[0].getOrDefault(c) for c in ("numericCols", "categoryCols", "labelCol"))
    rows = dataset.select(*[F.col(c).cast("double").alias(c) for c in [*numeric, *categories, label]])
    n, dealt_to, growers, groups = rows.count(), [], [], 0
    for k, learner in enumerate(learners):
        get = learner.getOrDefault
        blocks = max(-(-n // get("rowsPerBlock")), 1)
        block = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks))
        dealt_to.append(F.when(block < get("maxBlocks"), F.struct(F.lit(k).alias("learner"), block.alias("block"))))
        growers.append(_boost(label, numeric, categories, get("maxIter"), get("stepSize"),
                              get("maxDepth") or get("maxLeaves"), get("maxLeaves"), get("minInstancesPerNode")))
        groups += min(blocks, get("maxBlocks"))
    # More partitions than groups, so that few groups share one.
    dealt = (rows.withColumn("place", F.explode(F.array_compact(F.array(*dealt_to)))).select(*rows.columns, "place.*")
             .repartition(3 * groups, "learner", "block"))
    grown = dealt.groupBy("learner", "block").applyInPandas(
        lambda key, block: growers[key[0]](block).assign(learner=key[0], block=key[1]), f"{NODES}, learner int, block long")
    # Small trees, at most a few hundred for each learner and block of rows.
    found = grown.toArrow().to_pandas().sort_values(["learner", "block", "tree"], kind="stable")
    if found.empty:
        raise ValueError("no rows to learn from")
    for _, nodes in found.groupby("learner"):
        nodes = nodes.reset_index(drop=True)
        root = nodes.index - nodes.groupby(["block", "tree"]).cumcount()
        nodes["left"] += root
        nodes["right"] += root
        nodes["value"] /= nodes["block"].nunique()
        yield BoostedTreesModel(numericCols=numeric, categoryCols=categories,
                                nodes={c: nodes[c].tolist() for c in NODE_COLUMNS})


class BoostedTreesModel(Model, TreeInputs, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``, null where an input is null."""

    nodes = Param(Params._dummy(), "nodes", "columns of the table of nodes of all trees", TypeConverters.identity)

    @keyword_only
    def __init__(self, *, numericCols=None, categoryCols=None, nodes=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def first_rounds(self, rounds: int) -> BoostedTreesModel:
        """The model as it was after so many trees."""
        nodes = pd.DataFrame(self.getOrDefault("nodes"))
        kept = nodes["tree"] < rounds
        moved = np.cumsum(kept) - 1
        nodes["left"], nodes["right"] = moved[nodes["left"]].to_numpy(), moved[nodes["right"]].to_numpy()
        return BoostedTreesModel(
            numericCols=self.getOrDefault("numericCols"), categoryCols=self.getOrDefault("categoryCols"),
            nodes={c: nodes[c][kept].tolist() for c in NODE_COLUMNS})

    def gains(self) -> dict[tuple[str, int | None], float]:
        """Each input's share of the total gain; a category's is found under (column, category)."""
        numeric, categories = self.getOrDefault("numericCols"), self.getOrDefault("categoryCols")
        nodes = pd.DataFrame(self.getOrDefault("nodes")).query("column >= 0")
        shares: dict[tuple[str, int | None], float] = {}
        for column, split, gain in zip(nodes["column"], nodes["split"], nodes["gain"] / nodes["gain"].sum()):
            key = ((numeric[column], None) if column < len(numeric)
                   else (categories[column - len(numeric)], int(split)))
            shares[key] = shares.get(key, 0.0) + gain
        return shares

    def inputs(self) -> list[Column]:
        return [F.col(c).cast("double") for c in [*self.getOrDefault("numericCols"), *self.getOrDefault("categoryCols")]]

    def predictor(self) -> Callable[[Iterator[tuple[pd.Series, ...]]], Iterator[pd.Series]]:
        return _predict({c: np.array(v) for c, v in self.getOrDefault("nodes").items()},
                        len(self.getOrDefault("numericCols")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.pandas_udf(self.predictor(), "double")(*self.inputs()))


def predictions(models: Iterator[BoostedTreesModel]) -> Column:
    """An array of the predictions of several models of the same columns, null where an input is null."""
    predictors, inputs = [], []
    for model in models:
        predictors.append(model.predictor())
        inputs = model.inputs()

    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for found in zip(*[p(b) for p, b in zip(predictors, tee(batches, len(predictors)))]):
            yield pd.Series(list(np.stack(found, axis=1)))
    return F.transform(F.pandas_udf(predict, "array<double>")(*inputs), lambda p: F.nullif(p, F.lit(float("nan"))))


def _leaf_tables(nodes: dict[str, np.ndarray], numeric: int) -> list[tuple[list, np.ndarray]]:
    """Tables that find a row's leaf in many trees at once, without walking them.

    A split rules out the leaves of its other side.  So a table per column has,
    for each range between the column's splits, the leaves of every tree that are left,
    as bits; a row's leaf is the one that all columns leave.  Each entry of the result
    has those tables, and the values of the leaves, for ``TREES_AT_ONCE`` trees and 64 leaves of each.
    """
    tree = np.cumsum(np.diff(nodes["tree"], prepend=-2) != 0) - 1
    ends = np.append(np.searchsorted(tree, np.arange(0, tree[-1] + 1, TREES_AT_ONCE)), len(tree))
    return [table for first, end in zip(ends, ends[1:])
            for table in _tables_of({c: v[first:end] for c, v in nodes.items()}, tree[first:end] - tree[first], first, numeric)]


def _tables_of(nodes: dict[str, np.ndarray], tree: np.ndarray, first: int, numeric: int):
    column, left, right = nodes["column"], nodes["left"] - first, nodes["right"] - first
    leaves = np.flatnonzero(column < 0)
    place = np.arange(len(leaves)) - np.searchsorted(tree[leaves], tree[leaves])
    for start in range(0, place.max() + 1, 64):
        here = (place >= start) & (place < start + 64)
        values = np.zeros((tree[-1] + 1, 65))
        values[tree[leaves[here]], place[here] - start] = nodes["value"][leaves[here]]
        below = [0] * len(tree)
        for leaf, k in zip(leaves[here].tolist(), (place[here] - start).tolist()):
            below[leaf] = 1 << k
        # Nodes come before their children.
        for node in np.flatnonzero(column >= 0)[::-1].tolist():
            below[node] = below[left[node]] | below[right[node]]
        bits, tables = np.array(below, np.uint64), []
        for c in np.unique(column[column >= 0]).tolist():
            at = np.flatnonzero(column == c)
            splits, split = np.unique(nodes["split"][at], return_inverse=True)
            ranges = np.arange(len(splits) + 1)[:, None]
            kept = ~np.where(ranges <= split if c < numeric else ranges == split, bits[right[at]], bits[left[at]])
            trees, starts = np.unique(tree[at], return_index=True)
            table = np.full((len(ranges), len(values)), ~np.uint64(0))
            table[:, trees] = np.bitwise_and.reduceat(kept, starts, axis=1)
            tables.append((c, splits, table))
        all_leaves = np.bincount(tree[leaves[here]], minlength=len(values))
        tables.append((0, np.empty(0), np.array([[(1 << int(n)) - 1 for n in all_leaves]], np.uint64)))
        yield tables, values


def _predict(nodes: dict[str, np.ndarray], numeric: int) -> Callable:
    def score(x: np.ndarray, tables: list) -> np.ndarray:
        total = np.zeros(len(x))
        for columns, values in tables:
            leaf = ~np.zeros((len(x), len(values)), np.uint64)
            for c, splits, table in columns:
                at = np.searchsorted(splits, x[:, c])
                if c >= numeric and len(splits):
                    at[splits[np.minimum(at, len(splits) - 1)] != x[:, c]] = len(splits)
                leaf &= table.take(at, axis=0)
            # The number of zeros below the only bit; 64, with value 0, if the leaf is in another table.
            total += values.take(np.bitwise_count(leaf - np.uint64(1)) + 65 * np.arange(len(values))).sum(axis=1)
        return np.where(np.isnan(x).any(axis=1), np.nan, total)

    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        tables = _leaf_tables(nodes, numeric)
        for columns in batches:
            x = np.stack([c.to_numpy(np.float64) for c in columns], axis=1)
            yield pd.Series(np.concatenate([score(x[k:k + SCORED_AT_ONCE], tables)
                                            for k in range(0, len(x) or 1, SCORED_AT_ONCE)]))
    return predict
