"""Intermediate tables that survive lost executors, and their size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.session import scratch_dir


# Texts are long, and a task holds several copies of the batch that it sends to Python.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 500,
           "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}
# A writing task holds a row group of long texts in memory until it is full.
ROW_GROUP = 32 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside send rows to Python in batches of the sizes in ``BATCHES``."""
    before = {setting: spark.conf.get(setting) for setting in BATCHES}
    for setting, size in BATCHES.items():
        spark.conf.set(setting, size)
    try:
        yield
    finally:
        for setting, size in before.items():
            spark.conf.set(setting, size)


def keep_batches_small(spark: SparkSession) -> None:
    """From now on, all jobs of the session send rows to Python in such batches."""
    for setting, size in BATCHES.items():
        spark.conf.set(setting, size)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage, and later steps that lose an executor reread the
    files instead of repeating the work.
    """
    path = scratch_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Hint a broadcast of a narrow table only if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
