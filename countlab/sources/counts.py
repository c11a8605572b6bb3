"""Readers of the landed count lines, site list and direction list.

Two forms exist for each input: the landing table (one Parquet table holding
every landed line with its ``source_file``) and the raw headerless CSV files
as the counter network publishes them.  Both are read with declared schemas.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.sources.tables import COUNT_FILE, COUNTER_SITES

COUNT_FILE_PATTERN = "data-*.csv"
RAW_COLUMNS = ["site_id", "richting", "voertuig_type", "van", "tot", "aantal", "source_file"]


class NoCountFilesError(FileNotFoundError):
    """No landed count file matches the expected name pattern."""


def _glob_to_like(pattern: str) -> str:
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%").replace("?", "_")


def read_counts(landed: DataFrame, pattern: str = COUNT_FILE_PATTERN) -> DataFrame:
    """Every landed line of every count file matching ``pattern``, unchanged.

    Text columns stay as landed (no trimming, no parsing).  Fails when no
    landed file matches, instead of returning an empty table.
    """
    lines = landed.filter(F.col("source_file").like(_glob_to_like(pattern))).select(*RAW_COLUMNS)
    if lines.limit(1).count() == 0:
        raise NoCountFilesError(f"no landed count file matches {pattern!r}")
    return lines


def read_count_files(spark: SparkSession, directory: str,
                     pattern: str = COUNT_FILE_PATTERN) -> DataFrame:
    """Read headerless monthly CSV count files with a declared schema.

    ``source_file`` is the file name each line came from.  Raises when no
    file matches the pattern.
    """
    path = f"{directory.rstrip('/')}/{pattern}"
    try:
        df = (spark.read.schema(COUNT_FILE).option("header", "false").option("mode", "PERMISSIVE")
              .csv(path))
    except AnalysisException as exc:
        raise NoCountFilesError(f"no count file matches {path}") from exc
    return df.withColumn("source_file", F.col("_metadata.file_name")).select(*RAW_COLUMNS)


def read_sites(sites: DataFrame) -> DataFrame:
    """The site list with its eleven columns in source order; id as text."""
    return sites.select(F.col("site_id").cast("string").alias("site_id"),
                        *[c for c in COUNTER_SITES.fieldNames() if c != "site_id"])


def read_sites_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless eleven-column site CSV with a declared schema."""
    return read_sites(spark.read.schema(COUNTER_SITES).option("header", "false").csv(path))


def read_directions(directions: DataFrame) -> DataFrame:
    """The per-site direction list, every line kept."""
    return directions.select("site_id", "richting", "omschrijving")


def read_directions_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the direction CSV, taking the column names from its header line."""
    # Without type inference every column is text, as landed.
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
