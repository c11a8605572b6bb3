"""Cleaning of raw count lines: road-user type selection and time parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CYCLISTS = "FIETSERS"


def filter_type(lines: DataFrame, road_user_type: str = CYCLISTS) -> DataFrame:
    """Keep lines whose ``voertuig_type`` equals the type exactly (case and spaces matter)."""
    return lines.filter(F.col("voertuig_type") == F.lit(road_user_type))


def start_time(text: Column) -> Column:
    """Naive wall-clock time of a text; null for junk, impossible dates and year 0."""
    started = text.try_cast("timestamp_ntz")
    return F.when(F.year(started) >= 1, started)


def parse_readings(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``van`` as a naive wall-clock timestamp; drop lines without time or count.

    Junk text (empty, ``NULL``, ``n/a``, impossible dates) counts as no time instead of failing
    the job.  Zero, negative and repeated readings are kept.  ``keep`` names extra columns to carry along.
    """
    return (lines
            .select("site_id", "richting",
                    start_time(F.col("van")).alias("van"),
                    F.col("aantal").cast("bigint").alias("aantal"), *(keep or []))
            .dropna(subset=["van", "aantal"]))
