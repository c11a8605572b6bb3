"""How well the daily model predicts municipalities that it has not seen."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, functions as F

from countlab.models.encoding import LABEL, MODEL_INPUTS
from countlab.models.running import RunningSums, models_table, part_sums, predicted


def new_location_error(daily: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Leave out each municipality in turn and predict it with the ridge model of all others.

    ``baseline_mae`` is the error of predicting the others' mean count.  Rows
    with a null model input take no part.  One pass sums the rows by
    municipality; every model follows from the sums of the others.
    """
    rows = daily.dropna(subset=[*MODEL_INPUTS, LABEL])
    cells = defaultdict(list)
    for r in part_sums(rows.withColumn("part", F.col("gemeente")), "part").collect():
        cells[r.part].append(r)
    if len(cells) < 2:
        raise ValueError(f"{len(cells)} municipalities are too few to leave one out")
    names, models, means = sorted(cells), {}, []
    for number, name in enumerate(names):
        others = RunningSums()
        for other in names:
            if other != name:
                others.add(cells[other])
        models[number] = [others.ridge(alpha)]
        means.append((name, number, others.y / others.n))
    numbered = rows.join(F.broadcast(daily.sparkSession.createDataFrame(
        means, "gemeente string, part int, usual double")), "gemeente")
    off = F.abs(F.col(LABEL) - F.col("prediction"))
    return predicted(numbered, models_table(daily, models), "part").groupBy("gemeente").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.avg(LABEL).alias("mean_count"),
        F.avg("prediction").alias("mean_predicted"), F.avg(off).alias("mae"),
        F.avg(F.abs(F.col(LABEL) - F.col("usual"))).alias("baseline_mae"))
