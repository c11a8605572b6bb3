"""A daily count model that is kept up to date month by month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from countlab.models.encoding import FLAGS, LABEL, SCALED
from countlab.models.running import models_table, predicted, running_models

log = logging.getLogger(__name__)


def monthly_retraining(daily: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame, int]:
    """Score each month with the ridge model of all earlier months.

    Returns one row per month but the first (``month, n_train, n_test,
    actual_total, mae``), the model learned from all months as a table of one
    row, and the number of rows left out because a model input is null.
    Predictions are not clipped.  Reads the rows once for all models and once
    for all scores.
    """
    month = F.trunc("date", "month")
    usable = daily.dropna(subset=[LABEL, *SCALED, *FLAGS]).withColumn(
        "part", (F.year("date") * 12 + F.month("date")).cast("int"))
    left_out = daily.count() - usable.count()
    log.info("rows left out for null model inputs: %d", left_out)
    learned = running_models(usable, "part", [alpha])
    months = sorted(learned)
    before = {following: learned[earlier] for earlier, following in zip(months, months[1:])}
    scored = predicted(usable, models_table(daily, before), "part").groupBy(month.alias("month")).agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sum(LABEL).cast("bigint").alias("actual_total"), F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae"))
    return scored, models_table(daily, {m: learned[m] for m in months[-1:]}), left_out
