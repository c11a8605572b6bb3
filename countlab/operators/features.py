"""Feature columns of the hourly table: calendar, holidays, periods, cycles, weather.

All features are projections of the row itself (no joins) except the
weather, which is one broadcast equi-join on the exact hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from countlab.functions.calendar import (calendar_columns, cyclical_columns, holiday_dates_of_year,
                                         is_belgian_holiday, period_label)
from countlab.operators.joins import WEATHER_COLUMNS, join_nearest_weather, join_weather

HOURLY_KEY = ["site_id", "richting", "timestamp", "count"]
CALENDAR = ["hour", "day_of_week", "month", "year", "is_weekend", "is_morning_rush", "is_evening_rush"]
CYCLICAL = ["day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"]

HOURLY_FEATURE_COLUMNS = (HOURLY_KEY + ["gemeente", "lat", "lon"] + CALENDAR
                          + ["is_holiday", "covid_period"] + CYCLICAL + WEATHER_COLUMNS)


def calendar_features(rows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add hour, day_of_week (Monday 0), month, year and weekend / rush-hour flags."""
    return rows.withColumns(calendar_columns(F.col(ts)))


def cyclical_encoding(rows: DataFrame) -> DataFrame:
    """Add sine/cosine encodings of day_of_week and month, replacing existing ones."""
    return rows.withColumns(cyclical_columns(F.col("day_of_week"), F.col("month")))


def label_periods(rows: DataFrame, ts: str = "timestamp", periods=None,
                  whole_day_ends: bool = False) -> DataFrame:
    """Add ``covid_period`` from closed intervals; anything outside is ``other``."""
    return rows.withColumn("covid_period", period_label(F.col(ts), periods, whole_day_ends))


def flag_holidays(rows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``is_holiday``: the calendar date is a Belgian public holiday.

    Evaluated per row from the year's Easter date, so no holiday table has to
    be joined and every input row appears exactly once.
    """
    return rows.withColumn("is_holiday", is_belgian_holiday(F.to_date(F.col(ts))))


def holiday_calendar(hourly: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Distinct Belgian holiday dates of every calendar year present in ``hourly``."""
    years = hourly.select(F.year(ts).cast("int").alias("year")).distinct()
    return (years.select("year", F.explode(holiday_dates_of_year(F.col("year"))).alias("date"))
            .select("date", "year"))


def time_features(joined: DataFrame) -> DataFrame:
    """Add every column that follows from the hour: calendar, holidays, periods and cycles."""
    rows = joined.withColumns(calendar_columns(F.col("timestamp")))
    rows = rows.withColumn("is_holiday", is_belgian_holiday(F.to_date("timestamp")))
    rows = rows.withColumn("covid_period", period_label(F.col("timestamp")))
    return rows.withColumns(cyclical_columns(F.col("day_of_week"), F.col("month")))


def hourly_features(joined: DataFrame, weather: DataFrame, check_weather: bool = False) -> DataFrame:
    """The hourly feature table from site-joined hourly rows and a weather series."""
    rows = join_weather(time_features(joined), weather, check_unique=check_weather)
    return rows.select(*HOURLY_FEATURE_COLUMNS)


def local_hourly_features(joined: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly feature table with each site's weather from the nearest point of ``weather``."""
    return join_nearest_weather(time_features(joined), weather).select(*HOURLY_FEATURE_COLUMNS)
