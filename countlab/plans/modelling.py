"""Named modelling queries over a data folder: splits, fits, tuning, explanation, scenarios.

Each function takes ``(spark, data_dir)``.  The daily modelling table is
computed from the landed tables and checkpointed to the shared checkpoint
folder once per query, because model fitting reads it many times.  Queries
that explain or score a model take any fitted one; by default they load the
best saved version, and if nothing has been saved yet, they first tune all
families and save the winner.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from countlab.models import (encoding, explain, hourly as hour_models, local_weather, monthly, new_locations,
                             registry, scenarios, sensitivity, splits, tuning)
from countlab.models.fitting import BOOSTED_DEFAULT, FOREST_DEFAULT, RIDGE_DEFAULT, fit_model
from countlab.models.ledger import FitLedger
from countlab.models.metrics import regression_metrics as metrics_table
from countlab.operators import profiles
from countlab.operators.features import local_hourly_features
from countlab.operators.rollup import daily_rollup
from countlab.plans import queries as q
from countlab.plans.prepare import daily_table, hourly_feature_table, joined_hourly, prepare
from countlab.session import checkpoint_root, scratch_dir, stable_dir
from countlab.sources import outputs
from countlab.sources.tables import load_table
from countlab.sources.weather import read_weather

log = logging.getLogger(__name__)

KEYS = ["date", "site_id", "gemeente"]
DEFAULTS = {"ridge": RIDGE_DEFAULT, "random_forest": FOREST_DEFAULT, "hist_gradient_boosting": BOOSTED_DEFAULT}

def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table, checkpointed (lineage cut) because fits read it repeatedly."""
    checkpoint_root(spark)
    return daily_table(spark, data_dir).checkpoint(eager=True)


def model_store(spark: SparkSession, data_dir: str) -> str:
    """The run table and model versions of one data folder, kept across runs."""
    return stable_dir(spark, "model-store", data_dir)


def split_tables(spark: SparkSession, data_dir: str, drop_nulls: bool = True):
    """The daily table, the cutoff date, training and test rows.

    A counter's first or last day may have a single hour, for which the weather
    service gave no wind or no clouds.  Such rows take no part in training and
    test, and their number is logged; without ``drop_nulls`` they are an error
    that names the columns.
    """
    daily = modelling_table(spark, data_dir)
    cutoff = splits.cutoff_date(daily)
    labelled = encoding.check_nulls(splits.time_split(daily, cutoff), drop_nulls)
    return daily, cutoff, splits.train_rows(labelled), splits.test_rows(labelled)


def saved_model(spark: SparkSession, data_dir: str, daily: DataFrame,
                choice: str | int = "best") -> tuple[PipelineModel, dict]:
    """A saved model and its metadata; if there is none, all families are tuned and the best is saved."""
    store = model_store(spark, data_dir)
    if registry.model_versions(spark, store).isEmpty():
        cutoff = splits.cutoff_date(daily)
        labelled = encoding.check_nulls(splits.time_split(daily, cutoff), drop=True)
        _save_best(spark, data_dir, cutoff, splits.train_rows(labelled), splits.test_rows(labelled))
    return registry.load_model(spark, store, choice)


# ---------------------------------------------------------------- end-to-end jobs

def prepare_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed inputs to the written hourly and daily tables, outlier hours removed."""
    prepared = prepare(spark, data_dir, scratch_dir(spark, "prepared"))
    log.info("preparation report: %s", prepared.report)
    return prepared.daily.select(*daily_table_columns())


def daily_table_columns() -> list[str]:
    return ["date", "site_id", "gemeente", "count", "temperature_2m", "precipitation",
            "wind_speed_10m", "cloud_cover", "day_of_week", "month", "year", "is_weekend",
            "is_holiday", "covid_period", "day_of_week_sin", "day_of_week_cos", "month_sin",
            "month_cos", "lat", "lon"]


def _explanations(test: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    return explain.permutation_importance(model, test), explain.partial_dependence(model, test)


def output_dir(spark: SparkSession, data_dir: str) -> str:
    """Where one data folder's output tables stay for later jobs and the dashboard."""
    return stable_dir(spark, "outputs", data_dir)


def write_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly, daily, importance and pdp tables, replacing earlier versions."""
    daily, _, _, test = split_tables(spark, data_dir)
    hourly = q.join_weather(spark, data_dir)
    importance, pdp = _explanations(test, saved_model(spark, data_dir, daily)[0])
    return outputs.write_outputs(spark, output_dir(spark, data_dir), hourly, daily, importance, pdp)


def read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables that ``write_outputs`` left, as the dashboard does, and report what was read."""
    return outputs.read_outputs(spark, output_dir(spark, data_dir)).summary(spark)


def _compared(spark: SparkSession, data_dir: str, train: DataFrame, test: DataFrame) -> tuning.Comparison:
    """Every family tuned over its whole grid; fits that the store's ledger knows are not repeated."""
    return tuning.compare_models(train, test, ledger=FitLedger(model_store(spark, data_dir), train))


def _save_best(spark: SparkSession, data_dir: str, cutoff, train: DataFrame, test: DataFrame,
               explained: bool = False) -> tuning.Comparison:
    """Compare the families and save the best model as a new version, on request with its explanations."""
    comparison = _compared(spark, data_dir, train, test)
    best = comparison.searches[comparison.best_family].model
    tables = _explanations(test, best.model) if explained else (None, None)
    comparison.version = registry.save_model(
        spark, model_store(spark, data_dir), best.model, comparison.best_family, best.params,
        comparison.metrics[comparison.best_family], encoding.MODEL_INPUTS, cutoff, train.count(), test.count(), *tables)
    return comparison


def train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune all families, record the runs, and publish the best model with its explanations.

    Returns the comparison; ``version`` is that of the published model.
    """
    _, cutoff, train, test = split_tables(spark, data_dir)
    comparison = _save_best(spark, data_dir, cutoff, train, test, explained=True)
    registry.record_runs(spark, model_store(spark, data_dir), comparison.table, train.count())
    return comparison.table.withColumn("version", F.when(F.col("is_best"), F.lit(comparison.version)))


# ---------------------------------------------------------------- splits

def quantile_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.quantile_cutoff(daily_table(spark, data_dir))


def approx_quantile_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.approx_quantile_cutoff(daily_table(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = modelling_table(spark, data_dir)
    labelled = splits.time_split(daily, splits.cutoff_date(daily))
    return labelled.select(*KEYS, "count", "split")


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = modelling_table(spark, data_dir)
    return splits.time_span(daily, splits.cutoff_date(daily))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = modelling_table(spark, data_dir)
    return splits.fold_summary(splits.train_rows(splits.time_split(daily, splits.cutoff_date(daily))))


# ---------------------------------------------------------------- encoding and fits

def preprocess(spark: SparkSession, data_dir: str, drop_nulls: bool = False) -> DataFrame:
    """Encoded inputs of all rows; a null input is an error unless such rows are to be dropped."""
    _, _, train, test = split_tables(spark, data_dir, drop_nulls)
    encoder = encoding.fit_encoder(train)
    return (encoding.encode_long(encoder, train.withColumn("split", F.lit("train")), KEYS + ["split"])
            .unionByName(encoding.encode_long(encoder, test.withColumn("split", F.lit("test")),
                                              KEYS + ["split"]))
            .select(*KEYS, "split", "feature", "value"))


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, train, _ = split_tables(spark, data_dir)
    fitted = fit_model("ridge", RIDGE_DEFAULT, train).model
    reg = fitted.stages[-1]
    rows = [(name, float(c)) for name, c in
            zip(encoding.encoded_names(fitted), reg.coefficients.toArray())]
    rows.append(("intercept", float(reg.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _fit_and_predict(spark, data_dir, family, params) -> DataFrame:
    _, _, train, test = split_tables(spark, data_dir)
    fitted = fit_model(family, params, train)
    return fitted.transform(test).select(
        *KEYS, F.col("count").alias("actual"), F.col("prediction").alias("predicted"))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "random_forest", FOREST_DEFAULT)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "hist_gradient_boosting", BOOSTED_DEFAULT)


def predict(spark: SparkSession, data_dir: str, model: PipelineModel | None = None,
            drop_nulls: bool = False) -> DataFrame:
    """Actual and predicted counts of the test rows.

    Where a model input is null, so is the prediction; ``drop_nulls`` leaves such rows out.
    """
    daily, cutoff, _, test = split_tables(spark, data_dir)
    encoding.require_inputs(test)
    columns = [*KEYS, F.col("count").alias("actual"), F.col("prediction").alias("predicted"), "is_weekend"]
    known = (model or saved_model(spark, data_dir, daily)[0]).transform(test).select(*columns)
    if drop_nulls:
        return known
    unknown = daily.where((F.col("date") >= F.lit(cutoff)) & encoding.has_null_input())
    return known.unionByName(unknown.withColumn("prediction", F.lit(None).cast("double")).select(*columns))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_table(predict(spark, data_dir, drop_nulls=True))


def native_importance(spark: SparkSession, data_dir: str, family: str = "ridge",
                      params: dict | None = None) -> DataFrame:
    """Importance of each encoded input as a model of the family reports it."""
    _, _, train, _ = split_tables(spark, data_dir)
    fitted = fit_model(family, params or DEFAULTS[family], train)
    return spark.createDataFrame(explain.native_importance(fitted), "feature string, importance double")


# ---------------------------------------------------------------- tuning

def ridge_time_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, train, _ = split_tables(spark, data_dir)
    return tuning.ridge_time_cv(train)


def grid_search(spark: SparkSession, data_dir: str, family: str = "ridge") -> DataFrame:
    """Tune one family over its whole grid (for ridge, the values equal ridge_time_cv's)."""
    _, _, train, _ = split_tables(spark, data_dir)
    return tuning.grid_search(train, family).table


def tune_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every forest and boosted candidate on every fold."""
    _, _, train, _ = split_tables(spark, data_dir)
    return tuning.tree_time_cv(train, ledger=FitLedger(model_store(spark, data_dir), train))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of each family's best candidate, and which family wins."""
    _, _, train, test = split_tables(spark, data_dir)
    return _compared(spark, data_dir, train, test).table


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a training run in the run table and list all runs by test error."""
    _, _, train, test = split_tables(spark, data_dir)
    store = model_store(spark, data_dir)
    registry.record_runs(spark, store, _compared(spark, data_dir, train, test).table, train.count())
    return registry.runs(spark, store)


def save_load_model(spark: SparkSession, data_dir: str, choice: str | int = "best") -> DataFrame:
    """Save the best family's model as a new version and load the best version back."""
    _, cutoff, train, test = split_tables(spark, data_dir)
    _save_best(spark, data_dir, cutoff, train, test)
    _, meta = registry.load_model(spark, model_store(spark, data_dir), choice)
    return spark.createDataFrame(
        [(meta["model_name"], meta["version"], meta["features"], meta["cutoff_date"],
          meta["n_train"], meta["n_test"], meta["test_mae"])],
        "model_name string, version int, features array<string>, cutoff_date string, "
        "n_train bigint, n_test bigint, test_mae double")


def score_saved_best(spark: SparkSession, data_dir: str, choice: str | int = "best") -> DataFrame:
    """Predictions of the test rows by a saved model, as it was saved; trains and saves one if there is none."""
    daily, _, _, test = split_tables(spark, data_dir)
    encoding.require_inputs(test)
    model, meta = saved_model(spark, data_dir, daily, choice)
    return model.transform(test).select(
        *KEYS, F.col("count").alias("actual"), F.col("prediction").alias("predicted"),
        F.lit(meta["model_name"]).alias("model_name"), F.lit(meta["version"]).cast("int").alias("version"))


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encoded input's share of the split gain, in the forest and in the boosted trees."""
    _, _, train, _ = split_tables(spark, data_dir)
    rows = [(family, feature, share) for family in ("random_forest", "hist_gradient_boosting")
            for feature, share in explain.native_importance(fit_model(family, DEFAULTS[family], train))]
    return spark.createDataFrame(rows, "model_family string, feature string, importance double")


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each month under the model of all earlier months; keeps the model of all months."""
    scored, learned, _ = monthly.monthly_retraining(modelling_table(spark, data_dir))
    path = scratch_dir(spark, "monthly-model")
    learned.write.parquet(path)
    log.info("the model of all months is in %s", path)
    return scored


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each weather value on a site's daily count, by municipality; rain counts once an hour."""
    daily = daily_rollup(hourly_feature_table(spark, data_dir), rain_once_per_hour=True)
    return sensitivity.weather_sensitivity(daily)


def new_location_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the daily model in municipalities that it has not seen."""
    return new_locations.new_location_error(modelling_table(spark, data_dir))


def local_weather_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the daily model with regional and with nearest-point weather; writes the latter's table."""
    weather = read_weather(load_table(spark, data_dir, "weather_payloads"))
    path = scratch_dir(spark, "daily-nearest-weather")
    daily_rollup(local_hourly_features(joined_hourly(spark, data_dir), weather)).write.parquet(path)
    return local_weather.local_weather_benefit(modelling_table(spark, data_dir), spark.read.parquet(path))


def hourly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted counts per site, direction and hour after the cutoff of the daily table."""
    checkpoint_root(spark)
    rows = hourly_feature_table(spark, data_dir).checkpoint()
    return hour_models.hourly_model(rows, splits.cutoff_date(daily_rollup(rows)))[0]


# ---------------------------------------------------------------- explanation

def permutation_importance(spark: SparkSession, data_dir: str,
                           model: PipelineModel | None = None) -> DataFrame:
    daily, _, _, test = split_tables(spark, data_dir)
    return explain.permutation_importance(model or saved_model(spark, data_dir, daily)[0], test)


def partial_dependence(spark: SparkSession, data_dir: str,
                       model: PipelineModel | None = None) -> DataFrame:
    daily, _, _, test = split_tables(spark, data_dir)
    return explain.partial_dependence(model or saved_model(spark, data_dir, daily)[0], test)


def pdp_relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.pdp_relative_change(partial_dependence(spark, data_dir))


def pdp_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.pdp_slope(partial_dependence(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.top_features(permutation_importance(spark, data_dir), column="importance_mean")


# ---------------------------------------------------------------- scenarios

def _scenario_dimensions(spark, data_dir):
    checkpoint_root(spark)
    hourly = hourly_feature_table(spark, data_dir).checkpoint()
    daily = daily_rollup(hourly).checkpoint()
    municipalities = hourly.select("gemeente").filter(F.col("gemeente").isNotNull()).distinct()
    return municipalities, profiles.municipality_centroids(daily), daily


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    municipalities, centroids, _ = _scenario_dimensions(spark, data_dir)
    return scenarios.scenario_rows(municipalities, centroids)


def scenario_prediction(spark: SparkSession, data_dir: str,
                        model: PipelineModel | None = None) -> DataFrame:
    municipalities, centroids, daily = _scenario_dimensions(spark, data_dir)
    return scenarios.scenario_prediction(model or saved_model(spark, data_dir, daily)[0],
                                         scenarios.scenario_rows(municipalities, centroids))


def scenario_sweep(spark: SparkSession, data_dir: str,
                   model: PipelineModel | None = None) -> DataFrame:
    municipalities, centroids, daily = _scenario_dimensions(spark, data_dir)
    return scenarios.scenario_sweep(model or saved_model(spark, data_dir, daily)[0],
                                    scenarios.scenario_rows(municipalities, centroids))


def scenario_requests_batch(spark: SparkSession, data_dir: str,
                            model: PipelineModel | None = None) -> DataFrame:
    municipalities, centroids, daily = _scenario_dimensions(spark, data_dir)
    requests = load_table(spark, data_dir, "whatif_requests")
    return scenarios.scenario_requests_batch(model or saved_model(spark, data_dir, daily)[0], requests,
                                             municipalities, centroids)
