"""Coverage of the monthly count files: which expected months have not landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

DEFAULT_RANGE = ("2019-08", "2026-04")


def expected_file_name(month: F.Column) -> F.Column:
    """``data-YYYY-MM.csv`` for the first day of a month, zero-padded."""
    return F.concat(F.lit("data-"), F.date_format(month, "yyyy-MM"), F.lit(".csv"))


def missing_months(landed: DataFrame, first_month: str = DEFAULT_RANGE[0],
                   last_month: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Months of the inclusive range whose count file has not landed.

    A file counts as landed when it holds at least one line, whatever its
    content.  Files outside the range are ignored.
    """
    start = dt.date.fromisoformat(f"{first_month}-01")
    end = dt.date.fromisoformat(f"{last_month}-01")
    spark = landed.sparkSession
    months = (spark.range(1)
              .select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
                      .alias("month"))
              .withColumn("file_name", expected_file_name(F.col("month"))))
    present = landed.select(F.col("source_file").alias("file_name")).distinct()
    return months.join(present, "file_name", "left_anti").select("month", "file_name")
