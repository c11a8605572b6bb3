"""The modelling queries on the landed tables, with a fixed model and with the saved one."""

import datetime as dt

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from countlab.models import tuning
from countlab.models.encoding import MissingInputError, NullInputError
from countlab.plans import modelling
from countlab.plans.prepare import regional_weather
from countlab.sources.tables import SCHEMAS, load_table
from synthetic import FORMULA


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_fixed_model_through_the_queries(spark, data_dir):
    model = SQLTransformer(statement=FORMULA)
    daily, _, _, test = modelling.split_tables(spark, data_dir)
    scored = modelling.predict(spark, data_dir, model).join(test.select("date", "site_id", "temperature_2m", "precipitation"),
                                                            ["date", "site_id"])
    assert scored.where(F.abs(F.expr("100 + 10 * temperature_2m - 4 * precipitation - predicted")) > 1e-9).isEmpty()
    scenario = modelling.scenario_prediction(spark, data_dir, model).first()
    rows = modelling.scenario_rows(spark, data_dir)
    expected = model.transform(rows).agg(F.avg("prediction"), F.count("*")).first()
    assert tuple(scenario) == pytest.approx(tuple(expected))


def test_training_run_is_saved_explained_and_reused(spark, data_dir):
    """Tunes the whole grid of every family once; everything after loads what it saved."""
    table = modelling.train_and_explain(spark, data_dir)
    best = table.where("is_best").first()
    again = modelling.compare_models(spark, data_dir)
    assert sorted(map(str, again.collect())) == sorted(map(str, table.drop("version").collect()))
    scored = modelling.score_saved_best(spark, data_dir)
    assert {(r.model_name, r.version) for r in scored.select("model_name", "version").distinct().collect()} == {
        (best.model_family, best.version)}
    assert scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0] == pytest.approx(best.test_mae)
    assert modelling.tune_tree_models(spark, data_dir).count() == 65
    before = modelling.run_leaderboard(spark, data_dir).count()
    assert modelling.run_leaderboard(spark, data_dir).count() == before + 3


def test_a_missing_input_is_named(spark, data_dir, monkeypatch):
    whole = modelling.split_tables

    def without_wind(*args):
        daily, cutoff, train, test = whole(*args)
        return daily, cutoff, train, test.drop("wind_speed_10m")
    monkeypatch.setattr(modelling, "split_tables", without_wind)
    with pytest.raises(MissingInputError, match="wind_speed_10m"):
        modelling.score_saved_best(spark, data_dir)


def test_hours_are_predicted_where_inputs_are_complete(spark, data_dir):
    found = modelling.hourly_model(spark, data_dir).withColumn("hour", F.hour("timestamp"))
    known = found.where("predicted is not null")
    error, spread = known.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))), F.stddev("actual")).first()
    assert error < 0.8 * spread
    day, night = (known.where(h).agg(F.avg("predicted")).first()[0] for h in ("hour between 7 and 18", "hour < 5"))
    assert day > night
    assert found.where("predicted is null").count() > 0  # hours after the landed weather ends


@pytest.fixture(scope="module")
def windless(spark, data_dir, tmp_path_factory):
    """The landed tables plus made-up readings: two days of a new counter with one hour each, without a wind value."""
    path = f"file://{tmp_path_factory.mktemp('windless')}"
    hours = regional_weather(spark, data_dir).where("temperature_2m is not null and wind_speed_10m is null").agg(
        F.min("timestamp"), F.max("timestamp")).first()
    for name in SCHEMAS:
        rows = load_table(spark, data_dir, name)
        if name == "counter_readings":
            made = [("new", "IN", "FIETSERS", str(at), None, 3, f"data-{at:%Y-%m}.csv", dt.datetime(2026, 6, 1))
                    for at in hours]
            rows = rows.union(spark.createDataFrame(made, SCHEMAS[name]))
        if name == "counter_sites":
            known = rows.where("gemeente is not null and lat is not null and lon is not null").limit(1)
            rows = rows.union(known.withColumn("site_id", F.lit("new")).select(*rows.columns))
        rows.write.parquet(f"{path}/{name}.parquet")
    return path


def test_days_without_a_model_input_take_no_part(spark, windless):
    daily, _, train, test = modelling.split_tables(spark, windless)
    assert [rows.where("site_id = 'new'").count() for rows in (daily, train, test)] == [2, 0, 0]


SMALL = {"ridge": {"alpha": 1.0}, "random_forest": {"n_estimators": 2, "max_depth": 3, "min_samples_leaf": 5},
         "hist_gradient_boosting": {"learning_rate": 0.1, "max_depth": 3, "max_iter": 5}}


@pytest.mark.parametrize("name", [
    "compare_models",
    "partial_dependence",
    "tree_importance",
    "run_leaderboard",
    "regression_metrics",
    "save_load_model",
    "scenario_requests_batch",
    "scenario_prediction",
    "scenario_sweep",
    "top_features",
    "score_saved_best",
    "fit_random_forest",
    "train_and_explain",
    "expanding_folds",
    "fit_boosted_trees",
    "write_outputs",
    "tune_tree_models",
    "fit_ridge",
    "native_importance",
    "pdp_relative_change",
    "permutation_importance",
    "grid_search",
    "pdp_slope",
])
def test_query_works_on_days_without_a_model_input(spark, windless, monkeypatch, name):
    monkeypatch.setattr(tuning, "GRIDS", {family: [params] for family, params in SMALL.items()})
    monkeypatch.setattr(modelling, "DEFAULTS", SMALL)
    monkeypatch.setattr(modelling, "FOREST_DEFAULT", SMALL["random_forest"])
    monkeypatch.setattr(modelling, "BOOSTED_DEFAULT", SMALL["hist_gradient_boosting"])
    assert getattr(modelling, name)(spark, windless).collect()


def test_every_day_is_split_and_predicted_but_not_encoded(spark, data_dir, windless):
    folds = modelling.expanding_folds(spark, windless).agg(F.max(F.expr("n_train + n_test"))).first()[0]
    assert folds == modelling.time_split(spark, windless).where("split = 'train'").count()
    scored = modelling.predict(spark, windless, SQLTransformer(statement=FORMULA))
    assert [(r.site_id, r.actual) for r in scored.where("predicted is null").collect()] == [("new", 3)]
    with pytest.raises(NullInputError, match="wind_speed_10m"):
        modelling.preprocess(spark, windless)


def test_a_first_model_is_trained_on_complete_days(spark, windless, monkeypatch, tmp_path):
    seen = []
    monkeypatch.setattr(modelling, "model_store", lambda *args: f"file://{tmp_path}/empty")
    monkeypatch.setattr(modelling, "_save_best", lambda *args: seen.extend(args[3:5]))
    with pytest.raises(FileNotFoundError):
        modelling.saved_model(spark, windless, modelling.modelling_table(spark, windless))
    assert [part.where("site_id = 'new'").count() for part in seen] == [0, 0]
