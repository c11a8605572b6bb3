"""What-if scenarios: model input rows for hypothetical weather, and their predictions.

A scenario fixes temperature, rain, wind and weekday; the other inputs are
set to a typical June day (cloud cover 50 %, no holiday, the post-pandemic
period).  The region-wide scenario has one row per municipality, placed at
the municipality's mean position; the dimension of municipalities is small
and is broadcast after a size check.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, functions as F

from countlab.functions.calendar import cyclical_columns
from countlab.operators.joins import bounded_broadcast

DEFAULT_POSITION = (51.0, 4.5)
SCENARIO_MONTH = 6
SCENARIO_CLOUD = 50.0
SCENARIO_PERIOD = "post_covid"
DEFAULTS = {"temperature_2m": 15.0, "precipitation": 0.0, "wind_speed_10m": 10.0, "day_of_week": 2}
SWEEP_TEMPERATURES = list(range(-5, 36))

SCENARIO_COLUMNS = ["gemeente", "temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover",
                    "lat", "lon", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos",
                    "covid_period", "is_weekend", "is_holiday"]


def _fill(rows: DataFrame, temperature, precipitation, wind, day_of_week,
          carry: list[str] | None = None) -> DataFrame:
    """Scenario inputs for rows holding gemeente, lat and lon (plus ``carry`` columns)."""
    dow = day_of_week if isinstance(day_of_week, F.Column) else F.lit(int(day_of_week))
    cyc = cyclical_columns(dow, F.lit(SCENARIO_MONTH))
    val = (lambda v: v if isinstance(v, F.Column) else F.lit(None if v is None else float(v)).cast("double"))
    return rows.select(
        *(carry or []), "gemeente",
        val(temperature).alias("temperature_2m"), val(precipitation).alias("precipitation"),
        val(wind).alias("wind_speed_10m"), F.lit(SCENARIO_CLOUD).alias("cloud_cover"),
        F.coalesce(F.col("lat"), F.lit(DEFAULT_POSITION[0])).alias("lat"),
        F.coalesce(F.col("lon"), F.lit(DEFAULT_POSITION[1])).alias("lon"),
        *[c.alias(n) for n, c in cyc.items()],
        F.lit(SCENARIO_PERIOD).alias("covid_period"),
        (dow >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"))


def scenario_rows(municipalities: DataFrame, centroids: DataFrame,
                  temperature_2m: float = DEFAULTS["temperature_2m"],
                  precipitation: float = DEFAULTS["precipitation"],
                  wind_speed_10m: float = DEFAULTS["wind_speed_10m"],
                  day_of_week: int = DEFAULTS["day_of_week"],
                  municipality: str | None = None) -> DataFrame:
    """Model input rows of one scenario: one per municipality, or one for the chosen name.

    ``municipalities`` holds the selectable names (column ``gemeente``);
    ``centroids`` their mean positions.  A name without a position (or not in
    the list) is placed at the default position.
    """
    spark = municipalities.sparkSession
    if municipality is None:
        names = municipalities.select("gemeente").filter(F.col("gemeente").isNotNull()).distinct()
    else:
        names = spark.createDataFrame([(municipality,)], "gemeente string")
    pos = centroids.select("gemeente", "lat", "lon")
    placed = names.join(bounded_broadcast(pos), "gemeente", "left")
    return _fill(placed, temperature_2m, precipitation, wind_speed_10m, day_of_week).select(*SCENARIO_COLUMNS)


def scenario_prediction(model, rows: DataFrame) -> DataFrame:
    """Unweighted mean prediction over a scenario's rows, and their number."""
    scored = model.transform(rows)
    return scored.agg(F.avg("prediction").alias("avg_prediction"),
                      F.count(F.lit(1)).cast("bigint").alias("n_municipalities"))


def scenario_sweep(model, rows: DataFrame, temperatures=None) -> DataFrame:
    """Mean prediction of a scenario for each temperature of the sweep."""
    temps = [float(t) for t in (temperatures if temperatures is not None else SWEEP_TEMPERATURES)]
    expanded = rows.withColumn("temperature_2m", F.explode(F.array(*[F.lit(t) for t in temps])))
    return (model.transform(expanded).groupBy("temperature_2m")
            .agg(F.avg("prediction").alias("avg_prediction")))


def scenario_requests_batch(model, requests: DataFrame, municipalities: DataFrame,
                            centroids: DataFrame) -> DataFrame:
    """Answer every what-if request with its mean predicted daily count.

    Requests with equal settings are answered once.  A null municipality
    means the whole region (one row per municipality); any other name is
    matched exactly and gives one row, at the default position when the name
    is unknown.  A request with a null input gets a null prediction.
    """
    settings = ["gemeente", "temperature_2m", "precipitation", "wind_speed_10m", "day_of_week"]
    asked = (requests.select(*settings).distinct()
             .withColumn("_region", F.col("gemeente").isNull())
             .withColumn("_name", F.coalesce(F.col("gemeente"), F.lit(""))))
    pos = centroids.select("gemeente", "lat", "lon")
    names = municipalities.select("gemeente").filter(F.col("gemeente").isNotNull()).distinct()
    region_scope = names.join(pos, "gemeente", "left").select(
        F.lit(True).alias("_region"), F.lit("").alias("_name"),
        F.col("gemeente").alias("_row_gemeente"), "lat", "lon")
    named_scope = pos.select(F.lit(False).alias("_region"), F.col("gemeente").alias("_name"),
                             F.col("gemeente").alias("_row_gemeente"), "lat", "lon")
    scope = region_scope.unionByName(named_scope)
    # The scope is the (small) municipality dimension; each distinct request
    # fans out to its own scope rows only.
    expanded = (asked.join(bounded_broadcast(scope), ["_region", "_name"], "left")
                .withColumn("_row_gemeente", F.coalesce(F.col("_row_gemeente"), F.col("gemeente"))))
    complete = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in settings[1:]])
    keys = [F.col(c).alias(f"_k_{c}") for c in settings]
    inputs = _fill(expanded.select(*keys, F.col("_row_gemeente").alias("gemeente"), "lat", "lon",
                                   *settings[1:], complete.alias("_complete")),
                   F.col("temperature_2m"), F.col("precipitation"), F.col("wind_speed_10m"),
                   F.col("day_of_week"), carry=[f"_k_{c}" for c in settings] + ["_complete"])
    scored = model.transform(inputs.filter(F.col("_complete"))).select(
        *[f"_k_{c}" for c in settings], F.col("prediction").cast("double").alias("prediction"))
    unscored = inputs.filter(~F.col("_complete")).select(
        *[f"_k_{c}" for c in settings], F.lit(None).cast("double").alias("prediction"))
    answers = (scored.unionByName(unscored).groupBy(*[f"_k_{c}" for c in settings])
               .agg(F.avg("prediction").alias("avg_prediction"),
                    F.count(F.lit(1)).cast("bigint").alias("n_municipalities")))
    cond = functools.reduce(lambda a, b: a & b,
                            [requests[c].eqNullSafe(answers[f"_k_{c}"]) for c in settings])
    return (requests.join(answers, cond, "left")
            .select("request_id", F.coalesce(F.col("n_municipalities"), F.lit(0)).cast("bigint")
                    .alias("n_municipalities"), "avg_prediction"))
