"""Ridge models of growing training sets, all from one pass over the rows.

A ridge fit only needs counts, sums and sums of products of its inputs.  These add
up: the sums of January to March are those of January to February plus March's.  So
Spark sums each part of the rows once, by municipality and period, and the models
"all parts up to this one" follow from running totals.  What reaches the driver is
bounded by parts times municipalities, however many rows there are.

Inputs and penalty are those of the ridge family: scaled numbers, one-hot
categories, free intercept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, functions as F

from countlab.models.encoding import CATEGORICAL, FLAGS, LABEL, SCALED

NUMBERS = SCALED + FLAGS
PRODUCTS = list(combinations_with_replacement(range(len(NUMBERS)), 2))
CONSTANT = 1e-9             # inputs whose values differ by less have no influence
MODELS = ("part int, alpha double, n_train bigint, intercept double, coefficients array<double>, "
          + ", ".join(f"{c}_effect map<string,double>" for c in CATEGORICAL))


def part_sums(rows: DataFrame, part: str) -> DataFrame:
    """Sums of each part of the rows, by category; ``y`` is the label, ``x<i>`` the inputs."""
    x = [F.col(c).cast("double") if c in SCALED else F.col(c).cast("int").cast("double") for c in NUMBERS]
    y = F.col(LABEL).cast("double")
    return rows.groupBy(part, *CATEGORICAL).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"),
        F.array(*[F.sum(c) for c in x]).alias("x"), F.array(*[F.sum(c * y) for c in x]).alias("xy"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in PRODUCTS]).alias("xx"),
        F.array(*[F.min(c) for c in x]).alias("low"), F.array(*[F.max(c) for c in x]).alias("high"))


@dataclass
class RidgeModel:
    alpha: float
    n_train: int
    intercept: float
    coefficients: list[float]            # of NUMBERS, in their own units
    effects: list[dict[str, float]]      # of CATEGORICAL; categories not seen have none


class RunningSums:
    """Sums of all parts added so far."""

    def __init__(self) -> None:
        k = len(NUMBERS)
        self.n, self.y = 0, 0.0
        self.x, self.xy, self.xx = np.zeros(k), np.zeros(k), np.zeros(len(PRODUCTS))
        self.low, self.high = np.full(k, np.inf), np.full(k, -np.inf)
        # For each category, (column, value): rows, label and inputs; for each pair of them: rows.
        self.of: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(k + 2))
        self.pairs: dict[tuple, int] = defaultdict(int)

    def add(self, cells: Iterable[Row]) -> None:
        for r in cells:
            self.n += r.n
            self.y += r.y
            self.x += r.x
            self.xy += r.xy
            self.xx += r.xx
            self.low, self.high = np.minimum(self.low, r.low), np.maximum(self.high, r.high)
            seen = [(c, r[c]) for c in CATEGORICAL if r[c] is not None]
            for value in seen:
                self.of[value] += [r.n, r.y, *r.x]
            for a in seen:
                for b in seen:
                    self.pairs[a, b] += r.n

    def ridge(self, alpha: float) -> RidgeModel:
        """The fit that minimises squared errors plus ``alpha`` times the squared coefficients."""
        categories, k = sorted(self.of), len(NUMBERS)
        mean = self.x / self.n
        squares = np.zeros((k, k))
        for (i, j), value in zip(PRODUCTS, self.xx):
            squares[i, j] = squares[j, i] = value - self.x[i] * mean[j]
        varies = self.high - self.low >= CONSTANT
        scale = np.where(varies, np.sqrt(np.maximum(np.diag(squares), 0) / self.n), 1.0)
        scale[len(SCALED):] = 1.0
        sums = np.array([self.of[c] for c in categories]).reshape(-1, k + 2)
        rows = sums[:, 0]
        both = np.array([[self.pairs.get((a, b), 0) for b in categories] for a in categories]).reshape(len(rows), -1)
        mixed = (sums[:, 2:] - np.outer(rows, mean)) / scale
        products = np.block([[squares / np.outer(scale, scale), mixed.T],
                             [mixed, both - np.outer(rows, rows) / self.n]])
        target = np.concatenate([(self.xy - mean * self.y) / scale, sums[:, 1] - rows * self.y / self.n])
        used = np.concatenate([varies, np.ones(len(rows), bool)])
        weights = np.zeros(len(used))
        weights[used] = np.linalg.solve(products[np.ix_(used, used)] + alpha * np.eye(used.sum()), target[used])
        numbers = weights[:k] / scale
        intercept = (self.y - numbers @ self.x - weights[k:] @ rows) / self.n
        effects = [{value: float(w) for (column, value), w in zip(categories, weights[k:]) if column == c}
                   for c in CATEGORICAL]
        return RidgeModel(alpha, self.n, float(intercept), numbers.tolist(), effects)


def running_models(rows: DataFrame, part: str, alphas: Iterable[float]) -> dict[int, list[RidgeModel]]:
    """For each part, in order, the models learned from all parts up to and with it."""
    cells = defaultdict(list)
    for r in part_sums(rows, part).collect():
        cells[r[part]].append(r)
    totals, models = RunningSums(), {}
    for number in sorted(cells):
        totals.add(cells[number])
        models[number] = [totals.ridge(a) for a in alphas]
    return models


def models_table(rows: DataFrame, models: dict[int, list[RidgeModel]]) -> DataFrame:
    """One row per model; ``part`` is the number that it is filed under."""
    return rows.sparkSession.createDataFrame(
        [(part, float(m.alpha), m.n_train, m.intercept, m.coefficients, *m.effects)
         for part, several in models.items() for m in several], MODELS)


def predicted(rows: DataFrame, models: DataFrame, part: str) -> DataFrame:
    """Each row with every model filed under its part, and that model's ``prediction``."""
    joined = rows.join(F.broadcast(models.withColumnRenamed("part", part)), part)
    value = F.col("intercept")
    for i, c in enumerate(NUMBERS):
        number = F.col(c).cast("double") if c in SCALED else F.col(c).cast("int").cast("double")
        value = value + F.col("coefficients")[i] * number
    for c in CATEGORICAL:
        value = value + F.coalesce(F.try_element_at(f"{c}_effect", F.col(c)), F.lit(0.0))
    return joined.withColumn("prediction", value).drop("intercept", "coefficients", *[f"{c}_effect" for c in CATEGORICAL])
