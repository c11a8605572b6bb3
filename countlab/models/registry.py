"""Run table and versioned model store on shared storage.

Every training run adds one row per model family to the run table, with new,
increasing version numbers; earlier rows are never rewritten.  A saved model is
one folder, ``models/v<version>``, with the model, its metadata and the tables
that explain it.  Rows and models are written aside first and then renamed to the
next free version, so jobs may run at the same time, and a reader never sees half
a version or tables of two models.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.sources.publish import publish

FAMILY_ORDER = ["ridge", "random_forest", "hist_gradient_boosting"]
RUN_SCHEMA = ("run_id string, model_family string, params map<string,string>, cv_mae double, "
              "test_mae double, test_rmse double, test_r2 double, n_train_rows bigint, version int")
META_SCHEMA = ("model_name string, version int, best_params map<string,string>, "
               "test_metrics struct<MAE:double,RMSE:double,R2:double>, features array<string>, "
               "cutoff_date string, n_train bigint, n_test bigint, test_mae double, "
               "saved_at timestamp_ntz, path string")
EXPLANATIONS = ["importance", "pdp"]


def _read_or_none(spark: SparkSession, path: str, fmt: str, schema: str | None = None):
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.format(fmt).load(path)
        df.limit(1).count()
        return df
    except AnalysisException:
        return None


def runs(spark: SparkSession, store: str) -> DataFrame:
    """Every recorded run row, ordered by test MAE (empty when nothing is recorded)."""
    df = _read_or_none(spark, f"{store}/runs", "parquet")
    if df is None:
        df = spark.createDataFrame([], RUN_SCHEMA)
    else:
        df = df.withColumn("version", (F.col("first_version") + F.col("place")).cast("int"))
    return df.select(*[c.split(" ")[0] for c in RUN_SCHEMA.split(", ")]).orderBy("test_mae", "version")


def _max_version(df: DataFrame | None) -> int:
    if df is None:
        return 0
    v = df.agg(F.max("version")).first()[0]
    return int(v or 0)


def record_runs(spark: SparkSession, store: str, comparison_table: DataFrame,
                n_train_rows: int, run_id: str | None = None) -> str:
    """Append one row per family of a comparison; versions continue the table's sequence.

    Each row's id is the returned run id followed by the family.
    """
    run_id = run_id or uuid.uuid4().hex
    rows = sorted(comparison_table.collect(), key=lambda r: (
        FAMILY_ORDER.index(r["model_family"]) if r["model_family"] in FAMILY_ORDER else len(FAMILY_ORDER),
        r["model_family"]))
    data = [(f"{run_id}-{r['model_family']}", r["model_family"], dict(r["best_params"]), r["cv_mae"], r["test_mae"],
             r["test_rmse"], r["test_r2"], int(n_train_rows), place)
            for place, r in enumerate(rows)]
    written = f"{store}/unpublished/{uuid.uuid4().hex}"
    spark.createDataFrame(data, RUN_SCHEMA.replace("version", "place")).coalesce(1).write.parquet(written)
    # The folder's name holds the first row's version; the next free one follows from the rows there are.
    while not publish(spark, written, f"{store}/runs/first_version={_max_version(runs(spark, store)) + 1}"):
        pass
    return run_id


def save_model(spark: SparkSession, store: str, model: PipelineModel, model_name: str,
               best_params: dict, metrics: dict, features: list[str], cutoff: dt.date,
               n_train: int, n_test: int, importance: DataFrame | None = None, pdp: DataFrame | None = None) -> int:
    """Save a fitted model as a new version, with its metadata and explanation tables; return the version."""
    written = f"{store}/unpublished/{uuid.uuid4().hex}"
    model.save(f"{written}/model")
    meta = [(model_name, None, {k: str(v) for k, v in best_params.items()},
             (float(metrics["mae"]), float(metrics["rmse"]), float(metrics["r2"])), list(features),
             cutoff.isoformat(), int(n_train), int(n_test), float(metrics["mae"]), dt.datetime.now(), None)]
    spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.json(f"{written}/metadata")
    for name, table in zip(EXPLANATIONS, (importance, pdp)):
        if table is not None:
            table.write.parquet(f"{written}/{name}")
    version = _max_version(model_versions(spark, store)) + 1
    while not publish(spark, written, f"{store}/models/v{version}"):
        version += 1
    return version


def model_versions(spark: SparkSession, store: str) -> DataFrame:
    """Metadata of every saved version."""
    df = _read_or_none(spark, f"{store}/models/*/metadata", "json", META_SCHEMA)
    if df is None:
        return spark.createDataFrame([], META_SCHEMA)
    version = F.regexp_extract(F.col("_metadata.file_path"), r"/models/v(\d+)/metadata/", 1).cast("int")
    return df.withColumn("version", version).withColumn(
        "path", F.format_string("%s/models/v%d/model", F.lit(store), version))


def load_explanations(spark: SparkSession, store: str, version: int) -> dict[str, DataFrame]:
    """The importance and partial dependence tables that were saved with a version."""
    return {name: spark.read.parquet(f"{store}/models/v{version}/{name}") for name in EXPLANATIONS}


def load_model(spark: SparkSession, store: str, choice: str | int = "best") -> tuple[PipelineModel, dict]:
    """Load the best (lowest test MAE), the latest (highest version) or a numbered saved model."""
    versions = model_versions(spark, store)
    if choice == "best":
        pick = versions.orderBy(F.col("test_mae").asc(), F.col("version").desc()).limit(1).collect()
    elif choice == "latest":
        pick = versions.orderBy(F.col("version").desc()).limit(1).collect()
    elif isinstance(choice, int):
        pick = versions.where(F.col("version") == choice).collect()
    else:
        raise ValueError("choice must be 'best', 'latest' or a version number")
    if not pick:
        raise FileNotFoundError(f"no saved model under {store}/models")
    meta = pick[0].asDict(recursive=True)
    return PipelineModel.load(meta["path"]), meta
