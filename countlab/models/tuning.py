"""Expanding-window cross-validation, grid search and model comparison.

MLlib's ``CrossValidator`` trains on all other folds, later ones included,
which leaks the future into time-series validation; these functions train
each fold only on earlier rows.  Every fit is a distributed job; only scores
and parameters reach the driver.  The encoder is refitted on each fold's
training rows.  Boosted candidates that differ only in their number of
iterations share one fit per fold: the shorter model is the longer one's first
trees.  All boosted candidates of a fold are fitted by one Spark job and scored by
another, since every job takes memory of Spark's driver.  Given a ledger, a search
records fits as they end and skips those that are known.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from countlab.models import splits
from countlab.models.boosting import fit_together, predictions
from countlab.models.encoding import ENCODED, LABEL, check_nulls, fit_encoder
from countlab.models.fitting import FAMILIES, GRIDS, FittedModel, fit_model, params_as_text, regressor
from countlab.models.ledger import FitLedger
from countlab.models.metrics import metrics_dict
from countlab.models.running import models_table, predicted, running_models

log = logging.getLogger(__name__)

FOLDS_AT_ONCE = 2


@dataclass
class SearchResult:
    family: str
    table: DataFrame            # candidate, params, mean_cv_mae, rank, is_best
    folds: list[dict]           # candidate, params, fold, n_train, n_test, mae
    best_params: dict
    best_cv_mae: float
    model: FittedModel | None   # best candidate refitted on all training rows


def cross_validate(train: DataFrame, family: str, grid: list[dict], k: int = 5,
                   drop_nulls: bool = False, parallelism: int | None = None,
                   ledger: FitLedger | None = None) -> list[dict]:
    """Mean absolute error of every candidate on every expanding fold.

    ``parallelism`` folds are searched at a time, as in MLlib's own tuning; each fit
    has tasks for many cores, and its model passes through Spark's driver.  Ridge
    candidates need no fits of their own: sums over the folds give them all.
    """
    known = ledger.scores(family, grid, k) if ledger else []
    done = {(r["candidate"], r["fold"]) for r in known}
    missing = {i: groups for i in range(k) if (groups := [
        todo for members in _fit_groups(family, grid) if (todo := [j for j in members if (j + 1, i) not in done])])}
    if not missing:
        return known
    if family == "ridge":
        found = [r for r in _ridge_scores(train, grid, k, drop_nulls) if (r["candidate"], r["fold"]) not in done]
        if ledger:
            ledger.add_scores(family, k, found)
        return known + found
    plan = splits.plan_folds(train, k)
    positioned = splits.with_positions(train, plan).persist(StorageLevel.MEMORY_AND_DISK)

    def search(i: int) -> list[dict]:
        fold_train, fold_test = splits.fold_frames(positioned, plan, i)
        encoder = fit_encoder(fold_train, drop_nulls)
        tr = encoder.transform(fold_train.dropna(subset=[LABEL])).select(*ENCODED, LABEL).persist(
            StorageLevel.MEMORY_AND_DISK)
        te = encoder.transform(fold_test).select(*ENCODED, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n, scores = tr.count(), []
            for groups in [missing[i]] if family == "hist_gradient_boosting" else [[g] for g in missing[i]]:
                found = [dict(r, fold=i, n_train=n) for r in _score(family, grid, groups, tr, te)]
                if ledger:
                    ledger.add_scores(family, k, found)
                scores += found
            return scores
        finally:
            tr.unpersist()
            te.unpersist()

    try:
        with ThreadPoolExecutor(max_workers=parallelism or FOLDS_AT_ONCE) as pool:
            return known + [row for rows in pool.map(search, missing) for row in rows]
    finally:
        positioned.unpersist()


def _ridge_scores(train: DataFrame, grid: list[dict], k: int, drop_nulls: bool) -> list[dict]:
    """Errors of all ridge candidates, from one pass that sums the rows and one that scores them."""
    plan = splits.plan_folds(train, k)
    # Part 0 comes before every fold's test rows; part i + 1 is fold i's test rows.
    rows = check_nulls(splits.with_positions(train, plan), drop_nulls).dropna(subset=[LABEL]).withColumn(
        "part", splits.part_number(plan))
    learned = running_models(rows, "part", [float(p["alpha"]) for p in grid])
    scored = predicted(rows, models_table(rows, {i + 1: learned[i] for i in range(k)}), "part")
    errors = {(r.part, r.alpha): r for r in scored.groupBy("part", "alpha").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae")).collect()}
    return [{"candidate": j + 1, "params": p, "fold": i, "n_train": r.n_train, "n_test": r.n_test, "mae": r.mae}
            for j, p in enumerate(grid) for i in range(k) for r in [errors[i + 1, float(p["alpha"])]]]


def _fit_groups(family: str, grid: list[dict]) -> list[list[int]]:
    """Candidates sharing one fit: boosted candidates differing only in iterations."""
    if family != "hist_gradient_boosting":
        return [[j] for j in range(len(grid))]
    groups: dict[tuple, list[int]] = {}
    for j, p in enumerate(grid):
        groups.setdefault((p.get("learning_rate"), p.get("max_depth")), []).append(j)
    return list(groups.values())


def _score(family: str, grid: list[dict], groups: list[list[int]], train: DataFrame, test: DataFrame) -> list[dict]:
    """Error on ``test`` of every candidate in the groups, fitted on ``train``."""
    candidates = [j for members in groups for j in members]
    if family == "hist_gradient_boosting":
        longest = [regressor(family, dict(grid[g[0]], max_iter=max(int(grid[j]["max_iter"]) for j in g))) for g in groups]
        scored = test.select(LABEL, predictions(
            model.first_rounds(int(grid[j]["max_iter"]))
            for members, model in zip(groups, fit_together(longest, train)) for j in members).alias("p"))
        predicted_by = [F.col("p")[place] for place in range(len(candidates))]
    else:
        scored = regressor(family, grid[candidates[0]]).fit(train).transform(test)
        predicted_by = [F.col("prediction")]
    found = scored.agg(F.count(F.lit(1)), *[F.avg(F.abs(F.col(LABEL) - p)) for p in predicted_by]).first()
    return [{"candidate": j + 1, "params": grid[j], "n_test": found[0], "mae": mae if mae is not None else float("nan")}
            for j, mae in zip(candidates, found[1:])]


def _rank(folds: list[dict], grid: list[dict]) -> list[dict]:
    per = []
    for j, p in enumerate(grid):
        maes = [r["mae"] for r in folds if r["candidate"] == j + 1]
        per.append({"candidate": j + 1, "params": p, "mean_cv_mae": sum(maes) / len(maes)})
    order = sorted(per, key=lambda r: (r["mean_cv_mae"], r["candidate"]))
    for rank, r in enumerate(order, start=1):
        r["rank"] = rank
        r["is_best"] = rank == 1
    return per


def refit_best(train: DataFrame, family: str, params: dict, drop_nulls: bool = False,
               ledger: FitLedger | None = None) -> FittedModel:
    """Fit on all training rows, or load that fit from the ledger."""
    if ledger and (model := ledger.model(family, params)):
        return FittedModel(family, dict(params), model)
    fitted = fit_model(family, params, train, drop_nulls)
    if ledger:
        ledger.add_model(family, params, fitted.model)
    return fitted


def grid_search(train: DataFrame, family: str, grid: list[dict] | None = None, k: int = 5,
                refit: bool = True, drop_nulls: bool = False, ledger: FitLedger | None = None) -> SearchResult:
    """Tune one family by expanding-window CV and refit the best on all training rows."""
    grid = GRIDS[family] if grid is None else grid
    folds = cross_validate(train, family, grid, k, drop_nulls, ledger=ledger)
    ranked = _rank(folds, grid)
    best = next(r for r in ranked if r["is_best"])
    spark = train.sparkSession
    table = spark.createDataFrame(
        [(r["candidate"], params_as_text(r["params"]), r["mean_cv_mae"], r["rank"], r["is_best"])
         for r in ranked],
        "candidate int, params map<string,string>, mean_cv_mae double, rank int, is_best boolean")
    model = refit_best(train, family, best["params"], drop_nulls, ledger) if refit else None
    return SearchResult(family, table, folds, best["params"], best["mean_cv_mae"], model)


def ridge_time_cv(train: DataFrame, alphas=(0.1, 1.0, 10.0, 100.0), k: int = 5,
                  drop_nulls: bool = False) -> DataFrame:
    """MAE of each ridge penalty on each expanding fold, its mean and the best penalty."""
    grid = [{"alpha": float(a)} for a in alphas]
    folds = cross_validate(train, "ridge", grid, k, drop_nulls)
    ranked = _rank(folds, grid)
    mean_of = {r["candidate"]: r for r in ranked}
    rows = [(float(r["params"]["alpha"]), int(r["fold"]), int(r["n_train"]), int(r["n_test"]),
             float(r["mae"]), float(mean_of[r["candidate"]]["mean_cv_mae"]),
             bool(mean_of[r["candidate"]]["is_best"])) for r in folds]
    return train.sparkSession.createDataFrame(
        rows, "alpha double, fold int, n_train bigint, n_test bigint, mae double, "
              "mean_mae double, is_best boolean")


def tree_time_cv(train: DataFrame, grids: dict[str, list[dict]] | None = None, k: int = 5,
                 drop_nulls: bool = False, ledger: FitLedger | None = None) -> DataFrame:
    """Error of every forest and boosted candidate on every fold; the best of each family is refitted.

    ``max_depth`` is null where the depth is unlimited.
    """
    rows = []
    for family in ("random_forest", "hist_gradient_boosting"):
        search = grid_search(train, family, (grids or GRIDS)[family], k, drop_nulls=drop_nulls, ledger=ledger)
        mean_of = {r.candidate: r for r in search.table.collect()}
        for r in sorted(search.folds, key=lambda r: (r["candidate"], r["fold"])):
            p, ranked = r["params"], mean_of[r["candidate"]]
            rows.append((family, r["candidate"], r["fold"], p.get("n_estimators", p.get("max_iter")), p["max_depth"],
                         p.get("learning_rate"), r["n_train"], r["n_test"], r["mae"], ranked.mean_cv_mae, ranked.is_best))
    return train.sparkSession.createDataFrame(
        rows, "model_family string, candidate int, fold int, n_trees int, max_depth int, learning_rate double, "
              "n_train bigint, n_test bigint, mae double, mean_mae double, is_best boolean")


@dataclass
class Comparison:
    table: DataFrame      # one row per family
    searches: dict[str, SearchResult]
    metrics: dict[str, dict]
    best_family: str
    version: int | None = None   # that the best model was saved as


def compare_models(train: DataFrame, test: DataFrame, grids: dict[str, list[dict]] | None = None,
                   families: list[str] | None = None, k: int = 5,
                   criterion: str = "test_mae", drop_nulls: bool = False,
                   ledger: FitLedger | None = None) -> Comparison:
    """Tune each family, score its refitted best on the test rows, pick the lowest error.

    ``criterion`` is ``test_mae`` (the default) or ``cv_mae``; ties go to the
    earlier family.
    """
    grids = grids or GRIDS
    families = families or FAMILIES
    searches, metrics, rows = {}, {}, []
    for fam in families:
        search = grid_search(train, fam, grids[fam], k, drop_nulls=drop_nulls, ledger=ledger)
        scored = search.model.transform(test).select(
            F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
        m = metrics_dict(scored)
        searches[fam], metrics[fam] = search, m
        rows.append([fam, params_as_text(search.best_params), search.best_cv_mae,
                     m["mae"], m["rmse"], m["r2"]])
    key = 3 if criterion == "test_mae" else 2
    best_idx = min(range(len(rows)), key=lambda i: (rows[i][key], i))
    for i, r in enumerate(rows):
        r.append(i == best_idx)
    table = train.sparkSession.createDataFrame(
        [tuple(r) for r in rows],
        "model_family string, best_params map<string,string>, cv_mae double, test_mae double, "
        "test_rmse double, test_r2 double, is_best boolean")
    return Comparison(table, searches, metrics, rows[best_idx][0])
