"""Regression metrics computed in one distributed aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def regression_metrics(scored: DataFrame, actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE and R² of predictions; one row with ``n_rows``.

    R² is 1 - SS_res / SS_tot; when every actual value is equal (SS_tot = 0)
    it is 1 for exact predictions and 0 otherwise.
    """
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    agg = scored.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("ss_res"),
        F.var_pop(F.col(actual).cast("double")).alias("var_y"),
        F.count(F.lit(1)).alias("n"))
    ss_tot = F.col("var_y") * F.col("n")
    r2 = (F.when(ss_tot > 0, F.lit(1.0) - F.col("ss_res") / ss_tot)
          .when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select("mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"),
                      F.col("n").cast("bigint").alias("n_rows"))


def metrics_dict(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict:
    r = regression_metrics(scored, actual, predicted).first()
    return {"mae": r["mae"], "rmse": r["rmse"], "r2": r["r2"], "n_rows": r["n_rows"]}
