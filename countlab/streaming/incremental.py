"""Incremental hourly table: keep the hourly cyclist counts current as count files land.

A Structured Streaming file source reads newly landed ``data-*.csv`` files
with a declared schema; its checkpoint records which files were processed,
so a stop and restart never reads a file twice or skips one.  Each
micro-batch (``foreachBatch``):

1. cleans the batch's lines and sums them per (site, direction, hour, file);
2. overwrites those per-file partial sums, partitioned by the hour's month
   and the file, so replaying a batch rewrites the same partitions instead of
   adding to them;
3. recomputes only the months the batch touched, summing the partial sums of
   every file for those hours (a late line in a later file merges into the
   same hour), and overwrites just those month partitions of the hourly table.

Run it with ``trigger(availableNow=True)`` from a scheduler, or continuously.
Times are naive wall-clock (TIMESTAMP_NTZ), so no watermark is involved: the
state lives in the partitioned tables, not in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from countlab.functions.calendar import wall_clock_hour
from countlab.operators.cleaning import filter_type, parse_readings
from countlab.sources.counts import COUNT_FILE_PATTERN
from countlab.sources.tables import COUNT_FILE

HOURLY_COLUMNS = ["site_id", "richting", "timestamp", "count"]


def _paths(state_dir: str) -> dict[str, str]:
    root = state_dir.rstrip("/")
    return {"checkpoint": f"{root}/checkpoint", "partials": f"{root}/partials",
            "hourly": f"{root}/hourly"}


def _month_key(ts: F.Column) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def process_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> list[str]:
    """Fold one batch of landed lines into the partial sums and the hourly table.

    Returns the months whose hourly rows were rewritten.
    """
    paths = _paths(state_dir)
    partial = partial_sums(batch)
    # The months a batch touches are few (its files' own months plus late lines).
    months = [r[0] for r in partial.select("hour_month").distinct().collect()]
    if not months:
        return []
    (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_month", "source_file").parquet(paths["partials"]))
    affected = spark.read.parquet(paths["partials"]).filter(F.col("hour_month").isin(months))
    merged = (affected.groupBy("hour_month", "site_id", "richting", "timestamp")
              .agg(F.sum("count").cast("int").alias("count")))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_month").parquet(paths["hourly"]))
    return sorted(months)


def partial_sums(lines: DataFrame) -> DataFrame:
    """Cleaned cyclist counts summed per (site, direction, hour, source file)."""
    parsed = parse_readings(filter_type(lines), keep=["source_file"])
    return (parsed.groupBy("site_id", "richting", wall_clock_hour(F.col("van")).alias("timestamp"),
                           "source_file")
            .agg(F.sum("aantal").alias("count"))
            .withColumn("hour_month", _month_key(F.col("timestamp"))))


def start_incremental_hourly(spark: SparkSession, landing_dir: str, state_dir: str,
                             pattern: str = COUNT_FILE_PATTERN, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over ``landing_dir``; its checkpoint and tables live in ``state_dir``.

    A count file is a file of its own, or a folder ``source_file=NAME`` of part
    files as Spark writes them.
    """
    paths = _paths(state_dir)
    reader = (spark.readStream.schema(COUNT_FILE).option("header", "false")
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
              # Late files keep old dates; the checkpoint alone says what was read.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The path below the landing folder names a file, so equal names in subfolders stay apart.
    name = F.regexp_replace(F.regexp_replace("_metadata.file_path", r"^.*/source_file=", ""), r"^.*:/.*/", "")
    lines = reader.csv(landing_dir).withColumn("source_file", F.regexp_replace(name, "/", "__"))
    writer = (lines.writeStream.foreachBatch(lambda df, _id: process_batch(spark, df, state_dir))
              .option("checkpointLocation", paths["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_incremental_hourly(spark: SparkSession, landing_dir: str, state_dir: str,
                           pattern: str = COUNT_FILE_PATTERN) -> DataFrame:
    """Process every file landed so far (once), wait, and return the hourly table."""
    query = start_incremental_hourly(spark, landing_dir, state_dir, pattern, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"incremental hourly stream failed: {query.exception()}")
    return read_incremental_hourly(spark, state_dir)


def read_incremental_hourly(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current hourly table kept by the stream."""
    return spark.read.parquet(_paths(state_dir)["hourly"]).select(*HOURLY_COLUMNS)
