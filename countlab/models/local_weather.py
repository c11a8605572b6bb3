"""Whether weather from the nearest point predicts daily counts better than one regional series."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from countlab.models import splits
from countlab.models.encoding import LABEL, MODEL_INPUTS
from countlab.models.metrics import regression_metrics
from countlab.models.running import models_table, predicted, running_models
from countlab.operators.rollup import DAILY_KEYS


def local_weather_benefit(regional: DataFrame, nearest: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Held-out error of the ridge model on two daily tables that differ in their weather.

    Only site-days without a null model input in either table are used.  Both
    models learn from the same earlier dates and are scored on the same later
    ones; an empty side is an error.
    """
    complete = [t.dropna(subset=[*MODEL_INPUTS, LABEL]) for t in (regional, nearest)]
    keys = complete[0].select(*DAILY_KEYS).join(complete[1].select(*DAILY_KEYS), DAILY_KEYS)
    cutoff = splits.cutoff_date(keys)
    results = []
    for source, rows in zip(("regional", "nearest"), complete):
        labelled = splits.time_split(rows.join(keys, DAILY_KEYS, "left_semi"), cutoff).withColumn("part", F.lit(0))
        learned = running_models(splits.train_rows(labelled), "part", [alpha])
        scored = predicted(splits.test_rows(labelled), models_table(rows, learned), "part")
        results.append(regression_metrics(scored, LABEL, "prediction").select(
            F.lit(source).alias("weather_source"), F.lit(learned[0][0].n_train).cast("bigint").alias("n_train"),
            F.col("n_rows").alias("n_test"), "mae", "rmse", "r2"))
    return results[0].unionByName(results[1])
