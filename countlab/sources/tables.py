"""Declared schemas of the landed input tables and a typed loader.

Every input is read with its schema declared up front: no type inference, and
a file whose physical types disagree fails at read time instead of silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One line of a monthly count file, as landed.
COUNTER_READINGS = _schema(
    ("site_id", StringType()), ("richting", StringType()), ("voertuig_type", StringType()),
    ("van", StringType()), ("tot", StringType()), ("aantal", LongType()),
    ("source_file", StringType()), ("landed_at", TimestampNTZType()),
)

# The eleven columns of a count file without the lineage columns.
COUNT_FILE = _schema(
    ("site_id", StringType()), ("richting", StringType()), ("voertuig_type", StringType()),
    ("van", StringType()), ("tot", StringType()), ("aantal", LongType()),
)

COUNTER_SITES = _schema(
    ("site_id", StringType()), ("naam", StringType()), ("lon", DoubleType()),
    ("lat", DoubleType()), ("gemeente", StringType()), ("beheerder", StringType()),
    ("paalnummer", StringType()), ("code", StringType()), ("locatie", StringType()),
    ("interval_min", IntegerType()), ("installatie_datum", StringType()),
)

COUNTER_DIRECTIONS = _schema(
    ("site_id", StringType()), ("richting", StringType()), ("omschrijving", StringType()),
)

WEATHER_PAYLOADS = _schema(
    ("payload_id", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("start_date", StringType()), ("end_date", StringType()), ("timezone", StringType()),
    ("fetched_at", TimestampNTZType()), ("body", StringType()),
)

WHATIF_REQUESTS = _schema(
    ("request_id", LongType()), ("requested_at", TimestampNTZType()), ("gemeente", StringType()),
    ("temperature_2m", DoubleType()), ("precipitation", DoubleType()),
    ("wind_speed_10m", DoubleType()), ("day_of_week", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "counter_readings": COUNTER_READINGS,
    "counter_sites": COUNTER_SITES,
    "counter_directions": COUNTER_DIRECTIONS,
    "weather_payloads": WEATHER_PAYLOADS,
    "whatif_requests": WHATIF_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
