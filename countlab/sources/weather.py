"""Decoding of landed hourly weather-archive payloads.

Each payload is the JSON reply for one point and one date range; its
``hourly`` object holds parallel arrays (time, temperature, precipitation,
wind, cloud cover).  Decoding is pure Spark SQL: ``from_json`` then
``inline(arrays_zip(...))`` turns element *i* of every array into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

WEATHER_VARIABLES = ["temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover"]

# The regional series every site shares.
DEFAULT_POINT = (50.88, 4.70)

HOURLY_BODY = StructType([
    StructField("hourly", StructType(
        [StructField("time", ArrayType(StringType()))]
        + [StructField(v, ArrayType(DoubleType())) for v in WEATHER_VARIABLES]))
])


def read_weather(payloads: DataFrame) -> DataFrame:
    """One row per (latitude, longitude, timestamp) with the four weather values.

    When several payloads cover the same point and hour, the values of the
    payload fetched last (then the highest payload id) win.  Hours present in
    no payload get no row.  Units are kept as landed.
    """
    hourly = F.from_json("body", HOURLY_BODY).getField("hourly")
    rows = (payloads
            .select("payload_id", "latitude", "longitude", "fetched_at", hourly.alias("h"))
            .select("payload_id", "latitude", "longitude", "fetched_at",
                    F.inline(F.arrays_zip(F.col("h.time").alias("time"),
                                          *[F.col(f"h.{v}").alias(v) for v in WEATHER_VARIABLES])))
            .withColumn("timestamp", F.col("time").try_cast("timestamp_ntz"))
            .filter(F.col("timestamp").isNotNull()))
    # Latest fetch wins per point and hour: an aggregate with map-side
    # partial aggregation rather than a sort of every hour's candidates.
    latest = F.max_by(F.struct(*WEATHER_VARIABLES), F.struct("fetched_at", "payload_id"))
    return (rows.groupBy("latitude", "longitude", "timestamp")
            .agg(latest.alias("v"))
            .select("latitude", "longitude", "timestamp",
                    *[F.col(f"v.{c}").alias(c) for c in WEATHER_VARIABLES]))


def weather_series(weather: DataFrame, point: tuple[float, float] = DEFAULT_POINT) -> DataFrame:
    """The hourly series of one point: timestamp and the four weather values."""
    lat, lon = point
    return (weather.filter((F.col("latitude") == F.lit(lat)) & (F.col("longitude") == F.lit(lon)))
            .select("timestamp", *WEATHER_VARIABLES))
