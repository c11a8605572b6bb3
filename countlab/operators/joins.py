"""Joins of the hourly fact table to its dimensions (sites, weather).

Dimensions are broadcast only after their size has been checked; above the
limit the join is left to the planner (sort-merge join, with adaptive skew
splitting for a hot site).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension that is shipped to every executor, in rows and in bytes of JSON text.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20

SITE_COLUMNS = ["naam", "lon", "lat", "gemeente", "beheerder", "paalnummer", "code",
                "locatie", "interval_min", "installatie_datum"]
WEATHER_COLUMNS = ["temperature_2m", "precipitation", "wind_speed_10m", "cloud_cover"]


class DuplicateSiteError(ValueError):
    """The site list names one site id more than once."""


def _bytes(dim: DataFrame) -> F.Column:
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*dim.columns)))), F.lit(0)).alias("bytes")


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast hint for ``dim`` only when it provably has at most so many rows and bytes."""
    size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), _bytes(dim)).first()
    return F.broadcast(dim) if size["rows"] <= max_rows and size["bytes"] <= max_bytes else dim


def check_unique_sites(sites: DataFrame) -> int:
    """Fail when any site id occurs more than once; return the size of the list in bytes."""
    stats = sites.agg(F.count_distinct("site_id").alias("k"), F.count("site_id").alias("nn"), _bytes(sites)).first()
    if stats["nn"] != stats["k"]:
        dups = [r["site_id"] for r in sites.groupBy("site_id").count()
                .filter(F.col("count") > 1).orderBy("site_id").limit(10).collect()]
        raise DuplicateSiteError(f"site list repeats site ids: {dups}")
    return int(stats["bytes"])


def join_sites(hourly: DataFrame, sites: DataFrame, max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Inner many-to-one join of hourly rows to the site list, after the uniqueness check.

    Rows of unknown sites are dropped; the ten site columns follow the hourly ones.
    """
    size = check_unique_sites(sites)
    dim = sites.select("site_id", *SITE_COLUMNS)
    dim = F.broadcast(dim) if size <= max_broadcast_bytes else dim
    return hourly.join(dim, "site_id", "inner")


def unknown_site_rows(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Number of hourly rows (and distinct site ids) that match no site id."""
    known = sites.select("site_id").distinct()
    lost = hourly.join(bounded_broadcast(known), "site_id", "left_anti")
    return lost.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                    F.count_distinct("site_id").cast("bigint").alias("n_sites"))


def attach_coordinates(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join of site coordinates, keys compared as text; no cardinality check."""
    coords = sites.select(F.col("site_id").cast("string").alias("site_id"), "lat", "lon")
    rows = hourly.withColumn("site_id", F.col("site_id").cast("string"))
    return rows.join(bounded_broadcast(coords), "site_id", "left")


def join_weather(hourly: DataFrame, weather: DataFrame, time_col: str = "timestamp",
                 check_unique: bool = True) -> DataFrame:
    """Left join of one regional hourly weather series on the exact local hour.

    ``weather`` must hold one row per ``timestamp``; a repeated hour would
    multiply fact rows, so the series is checked first unless it comes from
    ``read_weather``, which keeps one row per point and hour by construction.  The series is bounded
    by the time span (about 8,800 rows a year), not by the data volume.
    """
    series = weather.select(F.col("timestamp").alias(time_col), *WEATHER_COLUMNS)
    if check_unique:
        stats = series.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(time_col).alias("k")).first()
        if stats["n"] != stats["k"]:
            raise ValueError("weather series repeats an hour; deduplicate it before joining")
        n = stats["n"]
    else:
        n = series.limit(BROADCAST_ROW_LIMIT + 1).count()
    dim = F.broadcast(series) if n <= BROADCAST_ROW_LIMIT else series
    return hourly.join(dim, time_col, "left")


def great_circle_km(lat: F.Column, lon: F.Column, to_lat: F.Column, to_lon: F.Column) -> F.Column:
    """Distance between two points on a sphere of the earth's mean radius (haversine)."""
    half = (F.sin(F.radians(to_lat - lat) / 2) ** 2
            + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * F.sin(F.radians(to_lon - lon) / 2) ** 2)
    return 2 * 6371.0088 * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def join_nearest_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of the hourly weather of the point nearest to each row's ``lat`` and ``lon``.

    Of equally near points the southernmost wins, then the westernmost.  Rows
    without a position get no weather.  ``weather`` has one row per
    ``latitude``, ``longitude`` and ``timestamp``, as ``read_weather`` gives
    it; its points, a few for a region, are compared with every site once.
    """
    points = F.array(*[F.struct(F.lit(p.latitude).alias("latitude"), F.lit(p.longitude).alias("longitude"))
                       for p in weather.select("latitude", "longitude").distinct().collect()])
    near = F.array_min(F.transform(points, lambda p: F.struct(
        great_circle_km(F.col("lat"), F.col("lon"), p.latitude, p.longitude).alias("km"), p.latitude.alias("latitude"),
        p.longitude.alias("longitude"))))
    sites = hourly.select("lat", "lon").distinct().dropna().withColumn("near", near).select(
        "lat", "lon", "near.latitude", "near.longitude")
    placed = hourly.join(bounded_broadcast(sites), ["lat", "lon"], "left")
    series = weather.select("latitude", "longitude", "timestamp", *WEATHER_COLUMNS)
    return placed.join(bounded_broadcast(series), ["latitude", "longitude", "timestamp"], "left").drop(
        "latitude", "longitude")
