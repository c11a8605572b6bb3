"""Data preparation: landed inputs to the hourly feature table and the daily table.

The chain is one lazy plan per table.  Shuffles happen at the hourly rollup
and at the daily rollup; dimensions (sites, weather) are broadcast after a
size check.  The end-to-end job writes the hourly table (partitioned by year)
and reads it back before the daily rollup, which both cuts the lineage and
makes the flagged hourly table reusable.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from countlab.operators.cleaning import filter_type, parse_readings
from countlab.operators.features import calendar_features, hourly_features
from countlab.operators.joins import join_sites, unknown_site_rows
from countlab.operators.outliers import drop_outliers, flag_outliers
from countlab.operators.rollup import daily_rollup, hourly_rollup
from countlab.session import checkpoint_root
from countlab.sources.counts import read_counts, read_sites
from countlab.sources.tables import load_table
from countlab.sources.weather import DEFAULT_POINT, read_weather, weather_series

log = logging.getLogger(__name__)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed count line (fails when no count file has landed)."""
    return read_counts(load_table(spark, data_dir, "counter_readings"))


def site_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sites(load_table(spark, data_dir, "counter_sites"))


def regional_weather(spark: SparkSession, data_dir: str,
                     point: tuple[float, float] = DEFAULT_POINT) -> DataFrame:
    """The hourly weather series shared by all sites."""
    return weather_series(read_weather(load_table(spark, data_dir, "weather_payloads")), point)


def cyclist_hourly(lines: DataFrame) -> DataFrame:
    """Cyclist lines, parsed and rolled up to wall-clock hours."""
    return hourly_rollup(parse_readings(filter_type(lines)))


def hourly_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return cyclist_hourly(landed_lines(spark, data_dir))


def joined_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows joined to the (checked) site list."""
    return join_sites(hourly_of(spark, data_dir), site_list(spark, data_dir))


def hourly_traffic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with site and calendar columns, for queries that need no weather."""
    return calendar_features(joined_hourly(spark, data_dir))


def hourly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly feature table, outliers kept."""
    return hourly_features(joined_hourly(spark, data_dir), regional_weather(spark, data_dir))


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily modelling table computed from the hourly features (outliers kept)."""
    return daily_rollup(hourly_feature_table(spark, data_dir))


@dataclass
class Prepared:
    hourly: DataFrame
    daily: DataFrame
    report: dict = field(default_factory=dict)


def prepare(spark: SparkSession, data_dir: str, output_dir: str,
            contamination: float = 0.01, point: tuple[float, float] = DEFAULT_POINT) -> Prepared:
    """End-to-end preparation with outlier hours removed.

    Reads the landed lines (failing when none exist), rolls them up, joins the
    checked site list (reporting rows of unknown sites), flags and removes
    outliers (reporting how many), adds calendar, holiday, period, cyclical
    and weather features, writes the hourly table partitioned by year, then
    rolls up and writes the daily table.
    """
    lines = landed_lines(spark, data_dir)
    sites = site_list(spark, data_dir)
    # Everything below starts from the hourly counts, so the readings are read once.
    checkpoint_root(spark)
    hourly = cyclist_hourly(lines).checkpoint()
    lost = unknown_site_rows(hourly, sites).first()
    report = {"unknown_site_rows": int(lost["n_rows"]), "unknown_sites": int(lost["n_sites"])}
    log.info("hourly rows of unknown sites: %d (%d sites)", report["unknown_site_rows"],
             report["unknown_sites"])
    flagged = flag_outliers(join_sites(hourly, sites), contamination=contamination)
    kept, outliers = drop_outliers(flagged)
    report.update({f"outlier_{k}": v for k, v in outliers.items()})
    features = hourly_features(kept, regional_weather(spark, data_dir, point))
    hourly_path = f"{output_dir.rstrip('/')}/hourly"
    daily_path = f"{output_dir.rstrip('/')}/daily"
    # All years are replaced, also those that the data no longer has.
    (features.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(hourly_path))
    hourly_back = spark.read.parquet(hourly_path)
    daily = daily_rollup(hourly_back)
    daily.write.mode("overwrite").parquet(daily_path)
    daily_back = spark.read.parquet(daily_path)
    report["daily_rows"] = daily_back.count()
    return Prepared(hourly=hourly_back, daily=daily_back, report=report)
