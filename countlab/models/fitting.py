"""Regressors of daily count, each behind the shared input encoder.

Three families: ridge (L2 linear regression), random forest and
gradient-boosted trees.  Parameters use the names of the grids the project
tunes over; they are mapped to settings that give the same model:

* ridge: MLlib's normal-equation solver scales its loss by the row count and
  the label's population standard deviation, so ``regParam = alpha * sd / n``
  minimises ``sum (y - b - w.x)^2 + alpha * |w|^2`` exactly.
* random forest: that of ``countlab.models.forest``.
* boosted trees: those of ``countlab.models.boosting``; an unlimited depth is
  bounded by the number of leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from countlab.models.boosting import BoostedTrees
from countlab.models.encoding import ENCODED, FEATURES_COL, LABEL, SPLIT_CATEGORIES, SPLIT_NUMERIC, fit_encoder
from countlab.models.forest import RandomForest

FAMILIES = ["ridge", "random_forest", "hist_gradient_boosting"]
SEED = 42

# Candidate grids of the three families, in grid order.
RIDGE_GRID = [{"alpha": a} for a in (0.1, 1.0, 10.0, 100.0)]
FOREST_GRID = [{"n_estimators": 100, "max_depth": 15, "min_samples_leaf": 5}]
BOOSTED_GRID = [{"learning_rate": lr, "max_depth": depth, "max_iter": it}
                for lr in (0.05, 0.1) for depth in (5, 7, None) for it in (200, 500)]
GRIDS = {"ridge": RIDGE_GRID, "random_forest": FOREST_GRID, "hist_gradient_boosting": BOOSTED_GRID}

# Defaults of the single-model fits.
RIDGE_DEFAULT = {"alpha": 1.0}
FOREST_DEFAULT = FOREST_GRID[0]
BOOSTED_DEFAULT = {"learning_rate": 0.1, "max_depth": 7, "max_iter": 500}


def params_as_text(params: dict) -> dict[str, str]:
    return {k: str(v) for k, v in params.items()}


def label_stats(train: DataFrame) -> tuple[int, float]:
    r = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL).alias("sd")).first()
    return int(r["n"]), float(r["sd"] or 0.0)


def regressor(family: str, params: dict, n: int = 1, label_sd: float = 1.0, seed: int = SEED):
    """The unfitted estimator of one candidate."""
    if family == "ridge":
        reg = float(params["alpha"]) * (label_sd if label_sd > 0 else 1.0) / max(n, 1)
        return LinearRegression(featuresCol=FEATURES_COL, labelCol=LABEL, regParam=reg,
                                elasticNetParam=0.0, solver="normal", standardization=False,
                                fitIntercept=True, maxIter=100)
    if family == "random_forest":
        return RandomForest(numericCols=SPLIT_NUMERIC, categoryCols=SPLIT_CATEGORIES, labelCol=LABEL,
                            numTrees=int(params.get("n_estimators", 100)), maxDepth=int(params.get("max_depth", 15)),
                            minInstancesPerNode=int(params.get("min_samples_leaf", 5)), seed=seed)
    if family == "hist_gradient_boosting":
        return BoostedTrees(numericCols=SPLIT_NUMERIC, categoryCols=SPLIT_CATEGORIES, labelCol=LABEL,
                            maxIter=int(params.get("max_iter", 100)), maxDepth=int(params.get("max_depth") or 0),
                            stepSize=float(params.get("learning_rate", 0.1)),
                            minInstancesPerNode=int(params.get("min_samples_leaf", 20)))
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


@dataclass
class FittedModel:
    family: str
    params: dict
    model: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def fit_on_encoded(family: str, params: dict, encoded: DataFrame, n: int, label_sd: float):
    return regressor(family, params, n, label_sd).fit(encoded)


def fit_model(family: str, params: dict, train: DataFrame, drop_nulls: bool = False) -> FittedModel:
    """Fit the encoder and the regressor on ``train``; one PipelineModel holds both."""
    encoder = fit_encoder(train, drop_nulls)
    rows = train.dropna(subset=[LABEL])
    encoded = encoder.transform(rows).select(*ENCODED, LABEL)
    n, sd = label_stats(rows)
    reg_model = fit_on_encoded(family, params, encoded, n, sd)
    return FittedModel(family, dict(params), PipelineModel(stages=list(encoder.stages) + [reg_model]))
