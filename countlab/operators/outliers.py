"""Network-wide outlier flags from an isolation forest on log(1 + count).

Isolation forest (Liu, Ting and Zhou, ICDM 2008): each tree is grown on a
small random sample by splitting at uniformly drawn values until a point is
isolated or a depth limit is reached; values that isolate quickly (short
paths) are anomalous.  With one input feature the score of a row depends only
on its count, so the work splits into small, bounded pieces:

1. Sample ``n_trees * sample_size`` rows with a seeded hash of the row key
   (no pass over the data is collected anywhere), and give every tree its own
   ``sample_size`` rows.
2. Grow each tree in its own group (``applyInPandas``); a tree is at most
   ``sample_size`` leaves, each an interval of the line with its path length.
3. Score the distinct count values (bounded by the count range, not by the
   number of rows) with the forest shipped to every task.
4. Flag the highest-scoring values, in whole groups of equal score, while
   the flagged rows stay within ``contamination`` of all rows.
5. Join the flags back to the rows on ``count``.

Rows with a negative count have no log(1 + count); they take no part in the
fit and are always flagged.
"""

from __future__ import annotations

import logging
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from countlab.operators.joins import bounded_broadcast
from countlab.session import checkpoint_root

log = logging.getLogger(__name__)

# The tree grower and scorer run in Python workers; ship this module's code
# with them so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329


def average_path_length(n: int) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _unit_hash(*cols) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(1 << 53)


def _grow_tree(values: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Leaves of one isolation tree as (low, high, path length); leaf holds low < x <= high."""
    leaves = []
    stack = [(np.sort(values), 0, -math.inf, math.inf)]
    while stack:
        vals, depth, lo, hi = stack.pop()
        n = len(vals)
        if depth >= max_depth or n <= 1 or vals[0] == vals[-1]:
            leaves.append((lo, hi, depth + average_path_length(n)))
            continue
        split = rng.uniform(vals[0], vals[-1])
        cut = int(np.searchsorted(vals, split, side="right"))
        stack.append((vals[:cut], depth + 1, lo, split))
        stack.append((vals[cut:], depth + 1, split, hi))
    return leaves


def _tree_grower(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        leaves = _grow_tree(pdf["x"].to_numpy(dtype="float64"), rng, max_depth)
        return pd.DataFrame({"tree": tree, "lo": [l[0] for l in leaves],
                             "hi": [l[1] for l in leaves], "path": [l[2] for l in leaves]})
    return grow


def fit_isolation_forest(rows: DataFrame, value_col: str, key_cols: list[str],
                         n_trees: int = 100, sample_size: int = 256, seed: int = 42):
    """Grow the forest on log(1 + value) of non-negative rows.

    Returns ``(leaves, psi)``: a pandas frame of at most ``n_trees * psi``
    leaves (tree, lo, hi, path) and the per-tree sample size used.
    """
    fit_rows = rows.filter(F.col(value_col) >= 0).select(
        *key_cols, F.log1p(F.col(value_col).cast("double")).alias("x"))
    n = fit_rows.count()
    if n == 0:
        return pd.DataFrame(columns=["tree", "lo", "hi", "path"]), 0
    psi = min(sample_size, n)
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))
    # A uniform pool of about twice what the trees need; each tree then draws
    # its own psi rows from the pool without replacement.
    pool_fraction = min(1.0, 2.0 * n_trees * psi / n)
    pool = fit_rows.filter(_unit_hash(F.lit(seed), *key_cols) < F.lit(pool_fraction))
    pool_size = max(1.0, pool_fraction * n)
    keep = min(1.0, 3.0 * psi / pool_size)
    per_tree = (pool.select(*key_cols, "x",
                            F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
                .withColumn("h", _unit_hash(F.lit(seed), F.col("tree"), *key_cols))
                .filter(F.col("h") < F.lit(keep)))
    w = Window.partitionBy("tree").orderBy("h", *key_cols)
    samples = per_tree.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= psi)
    leaves = (samples.select("tree", "x").groupBy("tree")
              .applyInPandas(_tree_grower(seed, max_depth), "tree int, lo double, hi double, path double"))
    return leaves.toPandas(), psi


def _scorer(leaves: pd.DataFrame, psi: int):
    trees = []
    for _, grp in leaves.groupby("tree"):
        grp = grp.sort_values("hi")
        trees.append((grp["hi"].to_numpy(), grp["path"].to_numpy()))
    norm = average_path_length(psi) if psi > 1 else 1.0

    def score(batches):
        for pdf in batches:
            x = np.log1p(pdf["value"].to_numpy(dtype="float64"))
            total = np.zeros(len(x))
            for his, paths in trees:
                idx = np.minimum(np.searchsorted(his, x, side="left"), len(his) - 1)
                total += paths[idx]
            mean_path = total / max(len(trees), 1)
            yield pd.DataFrame({"value": pdf["value"], "freq": pdf["freq"],
                                "score": np.power(2.0, -mean_path / norm)})
    return score


def flag_outliers(rows: DataFrame, contamination: float = 0.01, value_col: str = "count",
                  key_cols: list[str] | None = None, n_trees: int = 100,
                  sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Add ``is_outlier`` to every row from one forest over all rows.

    Rows with equal values share a flag.  Of the rows that aren't negative, at
    most ``contamination`` are flagged, the highest scores first and only those
    above a half, which an isolation forest gives to what stands out.  A value
    held by more rows than may be flagged in all is common, not an outlier, and
    takes no share.  Negative values are always flagged.
    """
    key_cols = key_cols or ["site_id", "richting", "timestamp"]
    freq = rows.groupBy(F.col(value_col).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("freq"))
    leaves, psi = fit_isolation_forest(rows, value_col, key_cols, n_trees, sample_size, seed)
    valued = freq.filter(F.col("value") >= 0)
    if len(leaves):
        scored = valued.mapInPandas(_scorer(leaves, psi), "value long, freq long, score double")
    else:
        scored = valued.select("value", "freq", F.lit(0.0).alias("score"))
    fitted = valued.agg(F.sum("freq")).first()[0] or 0
    budget = math.floor(contamination * fitted + 1e-9)
    # Distinct values only (bounded by the range of counts): rank them by
    # score, highest first, and keep whole tie groups within the budget.
    rare = F.col("freq") <= F.lit(budget)
    by_score = Window.orderBy(F.col("score").desc()).rangeBetween(Window.unboundedPreceding, 0)
    # One row per distinct value: kept so the size check and the join reuse it.
    checkpoint_root(rows.sparkSession)
    flags = (scored.withColumn("above", F.sum(F.when(rare, F.col("freq")).otherwise(0)).over(by_score))
             .select("value", (rare & (F.col("above") <= F.lit(budget)) & (F.col("score") > 0.5)).alias("flag"))
             .checkpoint())
    flagged = rows.join(bounded_broadcast(flags), rows[value_col] == flags["value"], "left")
    return (flagged.withColumn("is_outlier", F.coalesce(F.col("flag"), F.col(value_col) < 0, F.lit(False)))
            .drop("value", "flag"))


def outlier_report(flagged: DataFrame) -> dict:
    """Number and share of flagged rows."""
    r = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_outlier").alias("k")).first()
    n, k = int(r["n"]), int(r["k"] or 0)
    report = {"n_rows": n, "n_outliers": k, "share": (k / n) if n else 0.0}
    log.info("outliers flagged: %d of %d rows (%.4f%%)", k, n, 100.0 * report["share"])
    return report


def drop_outliers(flagged: DataFrame) -> tuple[DataFrame, dict]:
    """Rows not flagged, without the flag, and the report of what was removed."""
    report = outlier_report(flagged)
    return flagged.filter(~F.col("is_outlier")).drop("is_outlier"), report
