"""Random forest as a Spark ML estimator.

Deep trees have tens of thousands of nodes, and a learner that grows them level by
level over the cluster shuffles statistics of every input for each of them.  Here the
training rows are dealt at random to blocks of bounded size, one for every
``rowsPerBlock`` rows, and each task grows a few trees from one block.  Every block has
an equal share of the trees, at least one, so all rows are learned from.  Each tree sees
as many draws, with replacement, as its block has rows.  Since rows are dealt and sorted
by their content, the same data and seed give the same forest on any cluster.

Every value of an input may split a node.  Numeric inputs are split halfway between
neighbouring values; a category is split from all others, as a one-hot column would be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, functions as F

from countlab.models.boosting import TreeInputs

TREES_PER_TASK = 5
NODES = "tree int, node int, column int, split double, left int, value double, gain double"


def _best_splits(x: np.ndarray, rows: np.ndarray, node: np.ndarray, y: np.ndarray, draws: np.ndarray,
                 totals: tuple[np.ndarray, np.ndarray], is_category: bool, min_rows: int):
    """Each node's largest fall of the squared error by one split of an input, and where it splits.

    ``rows`` are sorted by node and value, and ``node`` has their nodes.
    """
    values = x[rows]
    ends = np.flatnonzero(np.append((values[1:] != values[:-1]) | (node[1:] != node[:-1]), True))
    at, lower = node[ends], values[ends]
    counts, sums = (np.cumsum(v[rows])[ends] for v in (draws, draws * y))
    if is_category:
        counts, sums, split = np.diff(counts, prepend=0), np.diff(sums, prepend=0), lower
    else:
        before = [np.cumsum(t) - t for t in totals]
        counts, sums = counts - before[0][at], sums - before[1][at]
        upper = np.append(lower[1:], lower[-1])
        middle = (lower + upper) / 2
        split = np.where(middle < upper, middle, lower)
    n, total = totals[0][at], totals[1][at]
    allowed = (counts >= min_rows) & (n - counts >= min_rows)
    gains = np.where(allowed, sums ** 2 / counts + (total - sums) ** 2 / np.where(allowed, n - counts, 1) - total ** 2 / n, 0)
    best = np.maximum.reduceat(gains, np.searchsorted(at, np.arange(len(totals[0]))))
    found = np.flatnonzero(gains == best[at])
    chosen = np.empty(len(best), np.int64)
    chosen[at[found[::-1]]] = found[::-1]
    return best, split[chosen]


def _grow(x: np.ndarray, numeric: int, y: np.ndarray, draws: np.ndarray, sorted_rows: list[np.ndarray],
          max_depth: int, min_rows: int) -> pd.DataFrame:
    """One tree, all nodes of a level at a time; a node's right child follows its left one."""
    levels, first = [], 0
    node, k = np.zeros(len(y), np.int64), 1
    orders = [rows[draws[rows] > 0] for rows in sorted_rows]
    for depth in range(max_depth + 1):
        rows = orders[0]
        n, total = (np.bincount(node[rows], v[rows], k) for v in (draws, draws * y))
        level = pd.DataFrame({"column": np.full(k, -1), "split": 0.0, "left": 0, "value": total / n, "gain": 0.0})
        levels.append(level)
        if depth == max_depth:
            break
        gain, split, column = 1e-12 * np.maximum(total ** 2 / n, 1), np.zeros(k), np.full(k, -1)
        for c, rows in enumerate(orders):
            # Small numbers are sorted in linear time.
            orders[c] = rows = rows[np.argsort(node[rows].astype(np.min_scalar_type(k)), kind="stable")]
            found, where = _best_splits(x[c], rows, node[rows], y, draws, (n, total), c >= numeric, min_rows)
            better = found > gain
            gain, split, column = (np.where(better, new, old) for new, old in ((found, gain), (where, split), (c, column)))
        parents = column >= 0
        left = 2 * (np.cumsum(parents) - 1)
        first += k
        level["column"], level["split"] = column, split
        level["gain"], level["left"] = np.where(parents, gain, 0), np.where(parents, first + left, 0)
        if not parents.any():
            break
        orders = [rows[parents[node[rows]]] for rows in orders]
        rows = orders[0]
        at = node[rows]
        value = x[column[at], rows]
        goes_left = np.where(column[at] >= numeric, value == split[at], value <= split[at])
        node[rows] = left[at] + ~goes_left
        k = 2 * int(parents.sum())
    return pd.concat(levels, ignore_index=True)


def _grow_some(label: str, numeric: list[str], categories: list[str], max_depth: int, min_rows: int, seed: int,
               trees_per_block: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, part = key
        rows = rows.sort_values([label, *numeric, *categories], kind="stable")
        y, x = rows[label].to_numpy(np.float64), rows[[*numeric, *categories]].to_numpy(np.float64).T.copy()
        sorted_rows = [np.argsort(column, kind="stable") for column in x]
        grown = []
        for tree in range(part * TREES_PER_TASK, min((part + 1) * TREES_PER_TASK, trees_per_block)):
            drawn = np.random.default_rng([seed, block, tree]).integers(0, len(y), len(y))
            nodes = _grow(x, len(numeric), y, np.bincount(drawn, minlength=len(y)).astype(np.float64), sorted_rows,
                          max_depth, min_rows)
            grown.append(nodes.assign(tree=block * trees_per_block + tree, node=nodes.index))
        return pd.concat(grown)[[field.split()[0] for field in NODES.split(", ")]]
    return grow


def _in_order(nodes: DataFrame) -> pd.DataFrame:
    return nodes.toArrow().to_pandas().sort_values(["tree", "node"], ignore_index=True)


class RandomForest(Estimator, TreeInputs):
    """Mean of trees that each learn from their own draws of the rows; every input is tried at each split."""

    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "trees; more if there are more blocks", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "splits above a leaf", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "drawn rows of a leaf", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the draws", TypeConverters.toInt)
    rowsPerBlock = Param(Params._dummy(), "rowsPerBlock", "rows that one task learns from", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numericCols=None, categoryCols=None, labelCol=None, numTrees=None, maxDepth=None,
                 minInstancesPerNode=None, seed=None, rowsPerBlock=None):
        super().__init__()
        self._setDefault(labelCol="label", numTrees=100, maxDepth=15, minInstancesPerNode=5, seed=0,
                         rowsPerBlock=500_000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RandomForestModel:
        get = self.getOrDefault
        numeric, categories, label = get("numericCols"), get("categoryCols"), get("labelCol")
        rows = dataset.select(*[F.col(c).cast("double").alias(c) for c in [*numeric, *categories, label]])
        blocks = max(-(-rows.count() // get("rowsPerBlock")), 1)
        trees = -(-get("numTrees") // blocks)
        parts = -(-trees // TREES_PER_TASK)
        grow = _grow_some(label, numeric, categories, get("maxDepth"), get("minInstancesPerNode"), get("seed"), trees)
        # More partitions than groups, so that few groups share one.
        dealt = (rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                 .repartition(3 * blocks * parts, "block", "part"))
        nodes = _in_order(dealt.groupBy("block", "part").applyInPandas(grow, NODES))
        if nodes.empty:
            raise ValueError("no rows to learn from")
        return RandomForestModel(numericCols=numeric, categoryCols=categories)._with_nodes(nodes)


class RandomForestModel(Model, TreeInputs, MLReadable, MLWritable):
    """Adds ``prediction``, null where an input is null.

    The nodes of all trees, up to two million for a hundred deep trees, are saved as a Parquet table.
    """

    @keyword_only
    def __init__(self, *, numericCols=None, categoryCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _with_nodes(self, nodes: pd.DataFrame) -> RandomForestModel:
        self.nodes = nodes
        return self

    def gains(self) -> dict[tuple[str, int | None], float]:
        """Each input's share of the total gain; a category's is found under (column, category)."""
        numeric, categories = self.getOrDefault("numericCols"), self.getOrDefault("categoryCols")
        splits = self.nodes[self.nodes["column"] >= 0]
        category = splits["split"].where(splits["column"] >= len(numeric), -1)
        shares = splits["gain"].groupby([splits["column"], category]).sum() / splits["gain"].sum()
        return {(numeric[c], None) if c < len(numeric) else (categories[c - len(numeric)], int(k)): float(share)
                for (c, k), share in shares.items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = [*self.getOrDefault("numericCols"), *self.getOrDefault("categoryCols")]
        predict = _predict({c: self.nodes[c].to_numpy() for c in ("tree", "column", "split", "left", "value")},
                           len(self.getOrDefault("numericCols")))
        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(
            *[F.col(c).cast("double") for c in columns]))

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        nodes = pa.Table.from_pandas(self.instance.nodes, preserve_index=False)
        self.sparkSession.createDataFrame(nodes).write.parquet(f"{path}/nodes")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> RandomForestModel:
        return super().load(path)._with_nodes(_in_order(self.sparkSession.read.parquet(f"{path}/nodes")))


def _predict(nodes: dict[str, np.ndarray], numeric: int) -> Callable:
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        column, split, left = nodes["column"], nodes["split"], nodes["left"]
        roots = np.append(np.flatnonzero(np.diff(nodes["tree"], prepend=-1)), len(column))
        for columns in batches:
            x = np.stack([c.to_numpy(np.float64) for c in columns])
            total = np.zeros(x.shape[1])
            for root, end in zip(roots, roots[1:]):
                c, s, below = column[root:end], split[root:end], left[root:end]
                node, rows = np.zeros(len(total), np.int64), np.arange(len(total))
                while len(rows := rows[c[node[rows]] >= 0]):
                    at = node[rows]
                    value = x[c[at], rows]
                    goes_left = np.where(c[at] >= numeric, value == s[at], value <= s[at])
                    node[rows] = below[at] + ~goes_left
                total += nodes["value"][root:end][node]
            yield pd.Series(np.where(np.isnan(x).any(axis=0), np.nan, total / (len(roots) - 1)))
    return predict
