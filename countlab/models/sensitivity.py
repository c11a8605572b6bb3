"""How daily counts respond to the weather, within sites."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from countlab.models.encoding import LABEL

WEATHER = ["temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover"]
EFFECTS = ["temperature_effect", "precipitation_effect", "wind_effect", "cloud_effect"]
# Below this share of variance that the other inputs don't explain, a slope is not unique.
INDEPENDENT = 1e-9


def _slopes(rows: pd.DataFrame) -> np.ndarray:
    """Least-squares slopes from summed covariances, one row each; NaN where they are not unique."""
    k, found = len(WEATHER), np.full((len(rows), len(WEATHER)), np.nan)
    for at, (products, target, squares) in enumerate(zip(rows["products"], rows["target"], rows["squares"])):
        matrix = np.zeros((k, k))
        for (i, j), value in zip(combinations_with_replacement(range(k), 2), products):
            matrix[i, j] = matrix[j, i] = value
        spread = np.sqrt(np.diag(matrix))
        # A value that only differs by rounding does not vary.
        if (spread <= 1e-9 * np.sqrt(np.asarray(squares) + 1)).any():
            continue
        correlation = matrix / np.outer(spread, spread)
        if np.linalg.eigvalsh(correlation)[0] > INDEPENDENT:
            found[at] = np.linalg.solve(correlation, np.asarray(target) / spread) / spread
    return found


def weather_sensitivity(daily: DataFrame) -> DataFrame:
    """Change of a site's daily count per degree, millimetre, km/h of wind and percent of cloud.

    One row per municipality, estimated from its sites' deviations from their own
    means, so that busy and quiet sites compare.  The four effects are null when
    the observed days do not determine them.  Rows with a null weather value or
    count are left out.
    """
    rows = daily.dropna(subset=[*WEATHER, LABEL]).withColumn("y", F.col(LABEL).cast("double"))
    pairs = list(combinations_with_replacement(WEATHER, 2))
    n = F.count(F.lit(1))
    sites = rows.groupBy("gemeente", "site_id").agg(
        n.alias("n"), F.sum("y").alias("total"),
        *[(F.covar_pop(a, b) * n).alias(f"p{i}") for i, (a, b) in enumerate(pairs)],
        *[(F.covar_pop(c, "y") * n).alias(f"t{i}") for i, c in enumerate(WEATHER)],
        *[F.sum(F.col(c) ** 2).alias(f"s{i}") for i, c in enumerate(WEATHER)])
    towns = sites.groupBy("gemeente").agg(
        F.sum("n").alias("n_days"), (F.sum("total") / F.sum("n")).alias("mean_count"),
        F.array(*[F.sum(f"p{i}") for i in range(len(pairs))]).alias("products"),
        F.array(*[F.sum(f"t{i}") for i in range(len(WEATHER))]).alias("target"),
        F.array(*[F.sum(f"s{i}") for i in range(len(WEATHER))]).alias("squares"))

    def solve(batches):
        for batch in batches:
            yield batch[["gemeente", "n_days", "mean_count"]].join(pd.DataFrame(_slopes(batch), columns=EFFECTS))

    return towns.mapInPandas(solve, "gemeente string, n_days bigint, mean_count double, "
                             + ", ".join(f"{e} double" for e in EFFECTS))
