"""Ledger of finished model fits, so that a stopped or repeated search fits nothing twice.

Every fit adds one small folder, so fits may end at the same time; nothing is
rewritten.  A fit is known by its training data, its family, its parameters and its
fold.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.models.encoding import LABEL, MODEL_INPUTS
from countlab.sources.publish import publish

FITS = ("data string, family string, params string, folds int, fold int, n_train long, n_test long, mae double, "
        "model string")


def fingerprint(rows: DataFrame) -> str:
    """Equal for equal rows in any order; differences below the ninth decimal don't count."""
    columns = [F.round(F.col(c), 9) if kind == "double" else F.col(c)
               for c, kind in rows.select("date", "site_id", *MODEL_INPUTS, LABEL).dtypes]
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38)"))).first()
    return f"{found[0]}:{found[1]}"


def _text(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


class FitLedger:
    """The fits on one table of training rows, kept below the folder ``store``."""

    def __init__(self, store: str, train: DataFrame):
        self.spark: SparkSession = train.sparkSession
        self.store = store.rstrip("/")
        self.data = fingerprint(train)

    def _fits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(FITS).parquet(f"{self.store}/fits/*").where(F.col("data") == self.data)
        except AnalysisException:
            return None

    def _add(self, rows: list[tuple]) -> None:
        name = uuid.uuid4().hex
        self.spark.createDataFrame([(self.data, *row) for row in rows], FITS).coalesce(1).write.parquet(
            f"{self.store}/unpublished/{name}")
        publish(self.spark, f"{self.store}/unpublished/{name}", f"{self.store}/fits/{name}")

    def scores(self, family: str, grid: list[dict], folds: int) -> list[dict]:
        """Known scores of the grid's candidates, as ``cross_validate`` gives them."""
        fits, positions = self._fits(), {_text(p): j for j, p in enumerate(grid)}
        if fits is None:
            return []
        known = fits.where((F.col("family") == family) & (F.col("folds") == folds)
                           & F.col("params").isin(list(positions))).dropDuplicates(["params", "fold"])
        return [{"candidate": positions[r.params] + 1, "params": grid[positions[r.params]], "fold": r.fold,
                 "n_train": r.n_train, "n_test": r.n_test, "mae": r.mae} for r in known.collect()]

    def add_scores(self, family: str, folds: int, scores: list[dict]) -> None:
        self._add([(family, _text(s["params"]), folds, s["fold"], s["n_train"], s["n_test"], s["mae"], None)
                   for s in scores])

    def model(self, family: str, params: dict) -> PipelineModel | None:
        """The model fitted on all training rows, if there is one."""
        fits = self._fits()
        found = None if fits is None else fits.where(
            (F.col("family") == family) & (F.col("params") == _text(params)) & F.col("model").isNotNull()).first()
        return PipelineModel.load(found.model) if found else None

    def add_model(self, family: str, params: dict, model: PipelineModel) -> None:
        path = f"{self.store}/fitted/{uuid.uuid4().hex}"
        model.save(path)
        self._add([(family, _text(params), None, None, None, None, None, path)])
