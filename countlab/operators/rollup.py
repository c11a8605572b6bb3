"""Rollups of readings to clock hours and of hourly rows to site-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from countlab.functions.calendar import wall_clock_hour

# Columns a daily row takes from its first hourly row in (richting, timestamp) order.
DAILY_CARRIED = ["day_of_week", "month", "year", "is_weekend", "is_holiday", "covid_period",
                 "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos", "lat", "lon"]

DAILY_KEYS = ["date", "site_id", "gemeente"]


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Sum parsed readings per (site_id, richting, wall-clock hour) into ``count``.

    A hash aggregate with map-side partial sums: each task pre-aggregates
    before the shuffle, so a site holding a large share of the lines does not
    create a hot reducer beyond its number of distinct hours.
    """
    return (readings
            .groupBy("site_id", "richting", wall_clock_hour(F.col("van")).alias("timestamp"))
            .agg(F.sum("aantal").cast("int").alias("count")))


def _first_in_order(column: str) -> F.Column:
    # First non-null value in (richting, timestamp) order: rows whose value is
    # null get a null ordering key, which min_by skips.
    order = F.when(F.col(column).isNotNull(), F.struct("richting", "timestamp"))
    return F.min_by(F.col(column), order).alias(column)


def daily_rollup(hourly_features: DataFrame, rain_once_per_hour: bool = False) -> DataFrame:
    """One row per (date, site_id, gemeente) for modelling.

    count and precipitation are summed (precipitation once per direction row,
    or once per hour with ``rain_once_per_hour``), the other weather values
    averaged over non-null values, and the calendar and location columns taken
    from the group's first row in (richting, timestamp) order.  Rows without a
    municipality are left out and groups lacking temperature or position are
    dropped.

    The default form aggregates in two steps.  The first, over the hourly
    rows, groups by (date, site, municipality, direction, period) and keeps
    only fixed-width buffers (sums, counts and first values ordered by
    timestamp), so it is a hash aggregate with map-side partial aggregation.
    The second picks the first direction among the few rows per site-day.
    """
    rows = (hourly_features.filter(F.col("gemeente").isNotNull())
            .withColumn("date", F.to_date("timestamp")))
    if rain_once_per_hour:
        daily = rows.groupBy(*DAILY_KEYS).agg(
            F.sum("count").cast("bigint").alias("count"),
            F.avg("temperature_2m").alias("temperature_2m"),
            _hourly_rain_once().cast("double").alias("precipitation"),
            F.avg("wind_speed_10m").alias("wind_speed_10m"),
            F.avg("cloud_cover").alias("cloud_cover"),
            *[_first_in_order(c) for c in DAILY_CARRIED])
        return daily.dropna(subset=["temperature_2m", "lat", "lon"])
    return _two_step_daily(rows).dropna(subset=["temperature_2m", "lat", "lon"])


def _two_step_daily(rows: DataFrame) -> DataFrame:
    numeric = [c for c in DAILY_CARRIED if c != "covid_period"]
    means = ["temperature_2m", "wind_speed_10m", "cloud_cover"]
    ts = F.col("timestamp")
    per_direction = rows.groupBy(*DAILY_KEYS, "richting", "covid_period").agg(
        F.sum("count").alias("count"),
        F.sum("precipitation").alias("precipitation"),
        *[F.sum(c).alias(f"{c}__sum") for c in means],
        *[F.count(c).alias(f"{c}__n") for c in means],
        F.min("timestamp").alias("_first_ts"),
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ts)).alias(c) for c in numeric],
        *[F.min(F.when(F.col(c).isNotNull(), ts)).alias(f"{c}__ts") for c in numeric])

    def first(column: str, ts_col: str) -> F.Column:
        order = F.when(F.col(column).isNotNull(), F.struct("richting", ts_col))
        return F.min_by(F.col(column), order).alias(column)

    daily = per_direction.groupBy(*DAILY_KEYS).agg(
        F.sum("count").cast("bigint").alias("count"),
        *[F.try_divide(F.sum(f"{c}__sum"), F.sum(f"{c}__n")).alias(c) for c in means],
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).cast("double").alias("precipitation"),
        first("covid_period", "_first_ts"),
        *[first(c, f"{c}__ts") for c in numeric])
    return daily.select(*DAILY_KEYS, "count", "temperature_2m", "precipitation", "wind_speed_10m",
                        "cloud_cover", *DAILY_CARRIED)


def _hourly_rain_once() -> F.Column:
    # A site-day holds at most 25 distinct clock hours, so the set of
    # (hour, rain) pairs collected per group is small and bounded.
    pairs = F.array_distinct(F.collect_list(
        F.when(F.col("precipitation").isNotNull(), F.struct("timestamp", "precipitation"))))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x["precipitation"])


def daily_rollup_hour_once(hourly_features: DataFrame) -> DataFrame:
    """Daily rollup that counts each hour's rain once per site-day."""
    return (daily_rollup(hourly_features, rain_once_per_hour=True)
            .select(*DAILY_KEYS, "count", "precipitation"))
