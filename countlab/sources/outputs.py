"""Written outputs of the preparation and training jobs, and their reader.

Four tables: ``hourly`` (partitioned by year), ``daily``, ``importance`` and
``pdp``.  Each write replaces the table entirely; the reader tolerates absent
``importance`` and ``pdp`` tables by returning empty typed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OPTIONAL_SCHEMAS = {
    "importance": "feature string, importance double",
    "pdp": "feature string, grid_value double, prediction double",
}
TABLES = ["hourly", "daily", "importance", "pdp"]


def write_outputs(spark: SparkSession, output_dir: str, hourly: DataFrame, daily: DataFrame,
                  importance: DataFrame | None = None, pdp: DataFrame | None = None) -> DataFrame:
    """Overwrite the output tables; return (table_name, n_rows) as read back."""
    root = output_dir.rstrip("/")
    hourly_rows = hourly if "year" in hourly.columns else hourly.selectExpr(
        "*", "CAST(year(`timestamp`) AS INT) AS year")
    hourly_rows.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("year").parquet(f"{root}/hourly")
    daily.write.mode("overwrite").parquet(f"{root}/daily")
    if importance is not None:
        imp = importance.withColumnRenamed("importance_mean", "importance") \
            if "importance_mean" in importance.columns else importance
        imp.write.mode("overwrite").parquet(f"{root}/importance")
    if pdp is not None:
        pdp.write.mode("overwrite").parquet(f"{root}/pdp")
    written = [t for t, df in zip(TABLES, [hourly, daily, importance, pdp]) if df is not None]
    counts = [(t, spark.read.parquet(f"{root}/{t}").count()) for t in written]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


@dataclass
class Outputs:
    tables: dict[str, DataFrame]
    present: dict[str, bool]

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(t, self.present[t], self.tables[t].count() if self.present[t] else 0) for t in TABLES]
        return spark.createDataFrame(rows, "table_name string, present boolean, n_rows bigint")


def read_outputs(spark: SparkSession, output_dir: str) -> Outputs:
    """Read the four tables; fail without hourly or daily, tolerate absent optional ones."""
    root = output_dir.rstrip("/")
    tables, present = {}, {}
    for t in TABLES:
        try:
            df = spark.read.parquet(f"{root}/{t}")
            tables[t], present[t] = df, True
        except AnalysisException as exc:
            if t not in OPTIONAL_SCHEMAS:
                raise FileNotFoundError(f"required output table {t!r} is absent under {root}") from exc
            tables[t], present[t] = spark.createDataFrame([], OPTIONAL_SCHEMAS[t]), False
    return Outputs(tables, present)
