"""Named queries over a data folder holding the landed tables.

Each function takes ``(spark, data_dir)``, reads the landed Parquet tables of
that folder (``counter_readings``, ``counter_sites``, ``counter_directions``,
``weather_payloads``, ``whatif_requests``) and returns one result DataFrame.
They are the entry points a scheduler or notebook calls; the logic lives in
``countlab.operators``, ``countlab.sources`` and ``countlab.models``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from countlab.operators import (cleaning, events, expectations, features as feat, joins, outliers, profiles, quality,
                                rollup)
from countlab.plans.prepare import (daily_table, hourly_feature_table, hourly_of, hourly_traffic_table,
                                    joined_hourly, landed_lines, regional_weather, site_list)
from countlab.sources import coverage, counts, weather
from countlab.session import checkpoint_root, scratch_dir
from countlab.sources.tables import load_table

log = logging.getLogger(__name__)

KEY = ["site_id", "richting", "timestamp"]


# ---------------------------------------------------------------- sources

def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed count line, typed, nothing dropped."""
    return landed_lines(spark, data_dir)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site list, eleven columns in source order."""
    return site_list(spark, data_dir)


def read_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-site direction list, every line kept."""
    return counts.read_directions(load_table(spark, data_dir, "counter_directions"))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded hourly weather, one row per point and local hour."""
    return weather.read_weather(load_table(spark, data_dir, "weather_payloads"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of the default range for which no count file has landed."""
    return coverage.missing_months(load_table(spark, data_dir, "counter_readings"))


# ---------------------------------------------------------------- cleaning and rollup

def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the cyclist type, all columns unchanged."""
    return cleaning.filter_type(landed_lines(spark, data_dir))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclist lines with a parsed start time and a count."""
    return cleaning.parse_readings(cleaning.filter_type(landed_lines(spark, data_dir)))


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline hours of every counter and date, to tell zero traffic from missing data."""
    return quality.site_coverage(parse_readings(spark, data_dir))


def audit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty lines per landed file; the lines are set aside in a new scratch folder."""
    path = scratch_dir(spark, "audit")
    log.info("faulty and clean lines go to %s", path)
    return quality.audit_readings(load_table(spark, data_dir, "counter_readings"),
                                  load_table(spark, data_dir, "counter_sites"), path)


def fill_offline_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with offline hours estimated, written to a new scratch folder."""
    path = scratch_dir(spark, "completed-hourly")
    log.info("the completed hourly table goes to %s", path)
    quality.fill_offline_hours(hourly_of(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually busy days of every counter, told apart as events and sensor faults."""
    return events.event_days(joined_hourly(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth of each municipality, measured by the same counters in both years."""
    return expectations.like_for_like_growth(feat.time_features(joined_hourly(spark, data_dir)))


def lockdown_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each counter's traffic changed in the lockdowns."""
    return expectations.lockdown_impact(feat.time_features(joined_hourly(spark, data_dir)))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclist counts per site, direction and wall-clock hour."""
    return hourly_of(spark, data_dir)


def join_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with their site's attributes; unknown sites dropped."""
    return joined_hourly(spark, data_dir)


def unknown_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows and distinct site ids that match no site."""
    return joins.unknown_site_rows(hourly_of(spark, data_dir), site_list(spark, data_dir))


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with their site's coordinates; unknown sites get nulls."""
    out = joins.attach_coordinates(hourly_of(spark, data_dir), site_list(spark, data_dir))
    return out.select(*KEY, "count", "lat", "lon")


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-joined hourly rows with the regional weather of the same hour."""
    rows = joined_hourly(spark, data_dir).select(*KEY, "count", "gemeente", "lat", "lon")
    out = joins.join_weather(rows, regional_weather(spark, data_dir))
    return out.select(*KEY, "count", "gemeente", "lat", "lon", *joins.WEATHER_COLUMNS)


def _hourly_for_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    # The forest reads the hourly rows several times (counts, samples, distinct
    # values, flags): checkpoint them once to the shared folder.
    checkpoint_root(spark)
    return joined_hourly(spark, data_dir).select(*KEY, "count").checkpoint(eager=True)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-joined hourly rows with the isolation-forest outlier flag."""
    rows = _hourly_for_forest(spark, data_dir)
    flagged = outliers.flag_outliers(rows)
    outliers.outlier_report(flagged)
    return flagged.select(*KEY, "count", "is_outlier")


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-joined hourly rows without the flagged ones."""
    rows = _hourly_for_forest(spark, data_dir)
    kept, _ = outliers.drop_outliers(outliers.flag_outliers(rows))
    return kept.select(*KEY, "count")


# ---------------------------------------------------------------- features

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = joined_hourly(spark, data_dir).select(*KEY, "count")
    return feat.calendar_features(rows).select(*KEY, "count", *feat.CALENDAR)


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.calendar_features(joined_hourly(spark, data_dir).select(*KEY, "count"))
    return feat.cyclical_encoding(rows).select(*KEY, "day_of_week", "month", *feat.CYCLICAL)


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = joined_hourly(spark, data_dir).select(*KEY)
    return feat.label_periods(rows).select(*KEY, "covid_period")


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = joined_hourly(spark, data_dir).select(*KEY)
    return feat.flag_holidays(rows).select(*KEY, "is_holiday")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.holiday_calendar(hourly_of(spark, data_dir))


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_feature_table(spark, data_dir)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_table(spark, data_dir)


def daily_rollup_hour_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.daily_rollup_hour_once(hourly_feature_table(spark, data_dir))


# ---------------------------------------------------------------- profiles and rankings

def filter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = joined_hourly(spark, data_dir).select(*KEY, "count", "gemeente")
    return profiles.filter_selection(rows).select(*KEY, "count", "gemeente", "year")


def hourly_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_mean_profile(hourly_traffic_table(spark, data_dir))


def hourly_total_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_total_profile(hourly_traffic_table(spark, data_dir))


def weekday_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekday_mean_profile(hourly_traffic_table(spark, data_dir))


def daily_total_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_total_profiles(hourly_traffic_table(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_seasonality(hourly_traffic_table(spark, data_dir))


def approx_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_monthly_seasonality(hourly_traffic_table(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.yearly_totals(hourly_traffic_table(spark, data_dir))


def busiest_site_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.busiest_site_heatmap(hourly_traffic_table(spark, data_dir))


def year_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.year_month_comparison(hourly_traffic_table(spark, data_dir))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_weather_summary(hourly_feature_table(spark, data_dir))


def municipality_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.municipality_centroids(daily_table(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.dimension_values(hourly_traffic_table(spark, data_dir))


def observed_weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.observed_weather_response(daily_table(spark, data_dir))


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_municipalities(hourly_traffic_table(spark, data_dir))


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_sites(hourly_traffic_table(spark, data_dir))


def site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation window and volume of every listed site."""
    return profiles.site_activity(hourly_of(spark, data_dir), site_list(spark, data_dir))


def direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each direction in its site's total, named from the direction list."""
    directions = counts.read_directions(load_table(spark, data_dir, "counter_directions"))
    return profiles.direction_balance(hourly_of(spark, data_dir), directions)


def site_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly count per site, hour of day and day type."""
    return profiles.site_hourly_profile(hourly_traffic_table(spark, data_dir))


def site_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each site's daily totals per calendar month."""
    return profiles.site_seasonality(hourly_traffic_table(spark, data_dir))
